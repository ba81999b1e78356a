"""Cluster centroids, point-to-centroid distances and cluster assignment.

Centroids are small enough to embed in the query plan, so scoring needs no join or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.functions.vectors import squared_distances
from lodeworks.sources.tables import create_local_table

MAX_CENTROIDS = 10_000


@dataclass(frozen=True, eq=False)
class Centroids:
    """Cluster ``numbers`` in ascending order, with one row of ``positions`` per cluster."""

    numbers: tuple[int, ...]
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: Sequence[Sequence[float]]) -> "Centroids":
        """Create centroids at the given positions, numbered from 0."""
        return cls(tuple(range(len(positions))), np.array(positions, dtype=float))

    @classmethod
    def from_document(cls, document: dict) -> "Centroids":
        """Deserialize centroids from the output of :meth:`to_document`."""
        return cls(
            tuple(document["numbers"]), np.array(document["positions"], dtype=float)
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return self.positions.shape[1]

    def moved_to(self, positions: np.ndarray) -> "Centroids":
        """Return centroids with the same cluster numbers and new positions."""
        return Centroids(self.numbers, positions)

    def to_document(self) -> dict:
        """Serialize to a dict that round-trips losslessly through JSON."""
        return {"numbers": list(self.numbers), "positions": self.positions.tolist()}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame of ``cluster_no, features``."""
        rows = zip(self.numbers, self.positions.tolist())
        return create_local_table(
            spark, rows, "cluster_no bigint, features array<double>"
        )


def load_centroid_sets(df: DataFrame, set_column: str) -> dict[str, Centroids]:
    """Collect ``cluster_no, features`` rows into one set of centroids per value of ``set_column``."""
    rows = sorted(
        df.select(set_column, "cluster_no", "features").take(MAX_CENTROIDS + 1)
    )
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"cannot hold more than {MAX_CENTROIDS} centroids")
    centroid_sets = {}
    for name, group in groupby(rows, key=lambda row: row[0]):
        _, numbers, positions = zip(*group)
        centroid_sets[name] = Centroids(numbers, np.array(positions))
    return centroid_sets


def compute_centroid_distances(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per point-centroid pair, with ``cluster_no`` and the squared distance ``sq_dist``."""
    distances = F.posexplode(squared_distances("features", centroids.positions)).alias(
        "at", "sq_dist"
    )
    return (
        points.select("*", distances)
        .withColumn("cluster_no", _cluster_numbers_array(centroids)[F.col("at")])
        .drop("at")
    )


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's ``cluster_no`` and ``sq_dist``, breaking ties by lowest cluster number."""
    min_distance = F.array_min("distances")
    cluster_no = F.element_at(
        _cluster_numbers_array(centroids),
        F.array_position("distances", min_distance).cast("int"),
    )
    with_distances = points.withColumn(
        "distances", squared_distances("features", centroids.positions)
    )
    return with_distances.withColumns(
        {"cluster_no": cluster_no, "sq_dist": min_distance}
    ).drop("distances")


def sq_dist_to_assigned_centroid(centroids: Centroids) -> Column:
    """Return the squared distance from each point to the centroid of its ``cluster_no``."""
    return get_cluster_value(
        centroids, squared_distances("features", centroids.positions)
    )


def get_cluster_value(centroids: Centroids, values: Column) -> Column:
    """Look up the value for each row's ``cluster_no`` in an array with one value per centroid."""
    return F.element_at(
        values,
        F.array_position(_cluster_numbers_array(centroids), F.col("cluster_no")).cast(
            "int"
        ),
    )


def compute_cluster_costs(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``cluster_no, features, points, cost`` per centroid. Empty clusters have 0 points and cost."""
    totals = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("points"), F.sum("sq_dist").alias("cost")
    )
    return (
        centroids.to_table(assignments.sparkSession)
        .join(totals, "cluster_no", "left")
        .fillna(0)
    )


def update_centroids(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Recompute each centroid as its cluster's mean and return ``cluster_no, points, features, shift``.

    Centroids of empty clusters are unchanged.
    """
    mean = F.array(*[F.avg(F.col("features")[i]) for i in range(centroids.width)])
    means = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("points"), mean.alias("mean")
    )
    return (
        centroids.to_table(assignments.sparkSession)
        .join(means, "cluster_no", "left")
        .fillna({"points": 0})
        .select(
            "cluster_no", "points", F.coalesce("mean", "features").alias("features")
        )
        .withColumn("shift", F.sqrt(sq_dist_to_assigned_centroid(centroids)))
    )


def _cluster_numbers_array(centroids: Centroids) -> Column:
    return F.lit(list(centroids.numbers)).cast("array<bigint>")
