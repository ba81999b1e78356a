"""Jobs for CSV feature tables with a header, numeric feature columns and a trailing label column."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.operators.clustering import features
from lodeworks.operators.clustering.centroids import Centroids
from lodeworks.operators.clustering.fitting import fit_random_init_kmeans
from lodeworks.operators.clustering.kmeans import (
    DEFAULT_CLUSTERS,
    MAX_ITERATIONS,
    fit_kmeans,
)
from lodeworks.operators.clustering.model import ClusterModel
from lodeworks.operators.clustering.pca import fit_pca
from lodeworks.operators.ranking import with_row_index
from lodeworks.sources.filesystem import publishing, require_path_available
from lodeworks.sources.sizing import repartition_scan
from lodeworks.sources.stored import publish_table
from lodeworks.sources.text import file_split_key, read_feature_csv
from lodeworks.sources.workspace import materialize, temporary_tables

ID_COLUMN = "point_id"


class ClusterProjection(NamedTuple):
    """Clustered ``points`` and their ``centroids``, projected to three dimensions for plotting."""

    points: DataFrame
    centroids: DataFrame


def ingest_features(
    spark: SparkSession, input_path: str, output: str, multiline: bool = False
) -> DataFrame:
    """Ingest a feature file as unlabelled vectors and return the stored points.

    Valid rows are written to ``sink=points``. Rows with a non-numeric or non-finite feature go to ``sink=quarantine``.
    """
    require_path_available(spark, output)
    df = _read_with_ids(spark, input_path, multiline)
    routed_df = features.route_feature_rows(
        df, ID_COLUMN, features.get_feature_columns(df, ID_COLUMN)
    )
    published_df = publish_table(routed_df, output, partition_by=["sink"])
    return published_df.filter(F.col("sink") == features.POINTS_SINK).select(
        ID_COLUMN, "features"
    )


def cluster_features(
    spark: SparkSession,
    input_path: str,
    output: str,
    clusters: int = DEFAULT_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
    multiline: bool = False,
    start: Centroids | None = None,
) -> ClusterProjection:
    """Run k-means on a feature file and project the points and centroids to three dimensions with PCA.

    The output contains both tables and a ``model.json`` for scoring new points. Centroids are
    initialised from ``start`` if provided, and randomly otherwise.
    """
    with publishing(spark, output) as staging_path, temporary_tables():
        df = _read_with_ids(spark, input_path, multiline)
        feature_cols = features.get_feature_columns(df, ID_COLUMN)
        points_df = materialize(_assemble_points(df, feature_cols))
        if start:
            kmeans_result = fit_kmeans(points_df, start, max_iterations)
        else:
            kmeans_result = fit_random_init_kmeans(
                points_df, ID_COLUMN, clusters, max_iterations, seed
            )
        model = ClusterModel(
            kmeans_result.centroids,
            fit_pca(points_df, len(feature_cols)),
            tuple(feature_cols),
        )
        publish_table(model.score(points_df), f"{staging_path}/points")
        publish_table(model.placed_centroids(spark), f"{staging_path}/centroids")
        model.save(spark, f"{staging_path}/model.json")
    return ClusterProjection(
        spark.read.parquet(f"{output}/points"),
        spark.read.parquet(f"{output}/centroids"),
    )


def score_features(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Score a feature file with a saved model and write each point's cluster and coordinates.

    The file must contain the model's feature columns, in any order. No label is required; other columns are ignored.
    """
    require_path_available(spark, output)
    model = ClusterModel.load(spark, model_path)
    df = _read_with_ids(spark, input_path, multiline)
    if missing_cols := [name for name in model.features if name not in df.columns]:
        raise ValueError(
            f"{input_path} lacks the model's features {', '.join(missing_cols)}"
        )
    return publish_table(model.score(_assemble_points(df, model.features)), output)


def _read_with_ids(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read a feature CSV, generating ids in file order if absent so seeded sampling is independent of input splits."""
    df = read_feature_csv(spark, path, multiline)
    if ID_COLUMN not in df.columns:
        return with_row_index(df, ID_COLUMN, file_split_key())
    return repartition_scan(
        df.withColumn(ID_COLUMN, F.col(ID_COLUMN).cast("bigint")), ID_COLUMN
    )


def _assemble_points(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return features.assemble_features(df, feature_cols).select(ID_COLUMN, "features")
