"""A clustering model bundled with the PCA projection used to plot it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodeworks.operators.clustering.centroids import Centroids, assign_clusters
from lodeworks.operators.clustering.pca import PcaModel, pca_project
from lodeworks.sources.filesystem import read_json, write_json


@dataclass(frozen=True)
class ClusterModel:
    """Fitted ``centroids`` and a PCA ``projection`` of the named ``features``, stored as one JSON document."""

    centroids: Centroids
    projection: PcaModel
    features: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.projection is None:
            raise ValueError("a projection needs at least two points to be fitted on")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Read a saved model."""
        document = read_json(spark, path)
        centroids = Centroids.from_document(document["centroids"])
        return cls(
            centroids,
            PcaModel.from_document(document["projection"]),
            tuple(document["features"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        document = {
            "centroids": self.centroids.to_document(),
            "projection": self.projection.to_document(),
        }
        write_json(spark, path, document | {"features": self.features})

    def score(self, points: DataFrame) -> DataFrame:
        """Replace each point's ``features`` with its ``cluster_no``, ``sq_dist`` and PCA coordinates."""
        assignments = assign_clusters(points, self.centroids)
        return pca_project(assignments, self.projection).drop("features", "residual")

    def placed_centroids(self, spark: SparkSession) -> DataFrame:
        """Return the centroids projected into the same PCA space as the points."""
        return pca_project(self.centroids.to_table(spark), self.projection).drop(
            "residual"
        )
