"""PCA queries that reduce the measurements, their centroids and the embeddings to three dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.operators.clustering import pca
from lodeworks.operators.clustering.pca import (
    PcaModel,
    get_component_names,
    pca_project,
)
from lodeworks.plans import inputs
from lodeworks.plans.clusters import fitted_centroids
from lodeworks.sources.filesystem import write_json
from lodeworks.sources.tables import create_local_table
from lodeworks.sources.workspace import new_output_path


def fit_measurements_pca(spark: SparkSession, data_dir: str) -> PcaModel | None:
    """Fit a PCA model to the measurements."""
    return pca.fit_pca(inputs.points(spark, data_dir), len(inputs.FEATURES))


def pca_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the three-component PCA model and return each component's weights and explained variance."""
    model = fit_measurements_pca(spark, data_dir)
    rows = []
    if model:
        write_json(
            spark, output or new_output_path(spark, "pca-model"), model.to_document()
        )
        for i, (weights, variance) in enumerate(
            zip(model.components.tolist(), model.variances.tolist())
        ):
            variance_ratio = (
                variance / model.total_variance if model.total_variance else None
            )
            rows.append((i + 1, *weights, variance, variance_ratio))
    weight_columns = ", ".join(f"w{i} double" for i in range(len(inputs.FEATURES)))
    schema = f"component int, {weight_columns}, variance double, variance_share double"
    return create_local_table(spark, rows, schema)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each point onto the three principal components."""
    projected_df = pca_project(
        inputs.points(spark, data_dir), fit_measurements_pca(spark, data_dir)
    )
    return projected_df.select("point_id", *get_component_names())


def pca_centroid_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the fitted centroids onto two PCA bases: one fitted to the ``points``, one to the ``centroids``."""
    centroids = fitted_centroids(spark, data_dir)

    def project_centroids(basis: str, model: PcaModel | None) -> DataFrame:
        projected_df = pca_project(centroids.to_table(spark), model)
        return projected_df.select(
            F.lit(basis).alias("basis"), "cluster_no", *get_component_names()
        )

    points_basis_df = project_centroids("points", fit_measurements_pca(spark, data_dir))
    return points_basis_df.unionByName(
        project_centroids("centroids", pca.fit_centroid_pca(centroids))
    )


def embedding_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's projection onto the three principal components, with its residual."""
    embeddings_df = inputs.read_embeddings(spark, data_dir)
    projected_df = pca_project(
        embeddings_df, pca.fit_pca(embeddings_df, inputs.EMBEDDING_DIM)
    )
    return projected_df.select("vec_id", *get_component_names(), "residual")
