"""Streaming clustering of measurements.

Both jobs take a stream of points with ``point_id``, ``file_date`` and ``features``. The source may
redeliver a point at any time as an exact duplicate.
"""

import datetime
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lodeworks.operators.clustering.blocks import VectorBlocks
from lodeworks.operators.clustering.centroids import Centroids
from lodeworks.operators.clustering.kmeans import Fit, run_iteration
from lodeworks.operators.clustering.model import ClusterModel
from lodeworks.operators.clustering.pca import get_component_names
from lodeworks.sources.filesystem import list_suffixes, read_json, write_json
from lodeworks.sources.stored import DeduplicatedTable
from lodeworks.sources.tables import create_local_table
from lodeworks.streaming.live_table import StreamingTable

_STEP_PREFIX = "step-"


class ScoredPoints(StreamingTable):
    """Deduplicated points with cluster assignments and PCA coordinates from the model at ``model_path``."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = ClusterModel.load(spark, model_path)
        component_names = get_component_names(len(self.model.projection.components))
        component_columns = ", ".join(f"{name} double" for name in component_names)
        schema = f"point_id bigint, file_date date, cluster_no bigint, sq_dist double, {component_columns}"
        self.table = DeduplicatedTable(
            spark, self.table_path, schema, "point_id", "file_date"
        )

    def read(self) -> DataFrame:
        """Return the scored points."""
        return self.table.read().drop("file_date")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.model.score(stream_df).writeStream.foreachBatch(self._store)

    def _store(self, scored_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_id, scored_df)


class WeightedCentroids(NamedTuple):
    """Centroids weighted by the number of points assigned to each."""

    centroids: Centroids
    weights: list[int]

    def after_learning(self, points_df: DataFrame) -> "WeightedCentroids":
        """Return updated centroids, each the weighted mean of its previous position and its new points."""
        [fit] = run_iteration(
            VectorBlocks(points_df.select("features"), self.centroids.width),
            [Fit(self.centroids)],
        )
        weights = np.add(self.weights, fit.sizes)
        learning_rates = np.divide(fit.sizes, np.maximum(weights, 1))[:, None]
        positions = (
            1 - learning_rates
        ) * self.centroids.positions + learning_rates * fit.centroids.positions
        return WeightedCentroids(self.centroids.moved_to(positions), weights.tolist())


class IncrementalCentroids(StreamingTable):
    """Centroids updated once per date to the running mean of all points assigned to them.

    Each date's points are assigned using the centroids from before that date, so an update needs only
    those centroids and their weights. Points are never reassigned. Points that arrive after their date's
    update trigger an additional update of the latest centroids and count towards the latest date.
    """

    def __init__(self, spark: SparkSession, folder: str, start: Centroids):
        super().__init__(spark, folder)
        schema = "point_id bigint, file_date date, features array<double>"
        self.points = DeduplicatedTable(
            spark, self.table_path, schema, "point_id", "file_date"
        )
        self._untrained = WeightedCentroids(start, [0] * len(start.numbers))
        self._steps_path = f"{folder}/steps"

    def read(self) -> DataFrame:
        """Return ``file_date, cluster_no, weight, features`` for the centroids after each date's update."""
        rows = []
        for date, batch_id in self._steps().items():
            centroids, weights = self._load(date, batch_id)
            clusters = zip(centroids.numbers, weights, centroids.positions.tolist())
            rows += [(date, *cluster) for cluster in clusters]
        schema = (
            "file_date date, cluster_no bigint, weight bigint, features array<double>"
        )
        return create_local_table(self.spark, rows, schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(
            "point_id", "file_date", "features"
        ).writeStream.foreachBatch(self._learn)

    def _learn(self, points_df: DataFrame, batch_id: int) -> None:
        self.points.add(batch_id, points_df)
        previous_steps = self._steps(before=batch_id)
        saved_steps = self._steps()
        latest_date = max(previous_steps, default=None)
        model = (
            self._load(latest_date, previous_steps[latest_date])
            if latest_date
            else self._untrained
        )
        new_points_df = self.points.added_by(batch_id).withColumn(
            "step", F.greatest("file_date", F.lit(latest_date))
        )
        for (date,) in sorted(new_points_df.select("step").distinct().collect()):
            if saved_steps.get(date) == batch_id:
                # An interrupted attempt of this batch already saved this update.
                model = self._load(date, batch_id)
            else:
                model = model.after_learning(
                    new_points_df.filter(F.col("step") == date)
                )
                self._save(date, batch_id, model)

    def _steps(self, before: float = math.inf) -> dict[datetime.date, int]:
        """Map each date to the latest batch ID below ``before`` that saved an update for it."""
        step_keys = (
            suffix.split("_")
            for suffix in list_suffixes(self.spark, self._steps_path, _STEP_PREFIX)
        )
        return {
            datetime.date.fromisoformat(date): int(batch_id)
            for date, batch_id in step_keys
            if int(batch_id) < before
        }

    def _step_path(self, date: datetime.date, batch_id: int) -> str:
        return f"{self._steps_path}/{_STEP_PREFIX}{date.isoformat()}_{batch_id:010d}"

    def _save(
        self, date: datetime.date, batch_id: int, model: WeightedCentroids
    ) -> None:
        document = {
            "centroids": model.centroids.to_document(),
            "weights": model.weights,
        }
        write_json(self.spark, self._step_path(date, batch_id), document)

    def _load(self, date: datetime.date, batch_id: int) -> WeightedCentroids:
        document = read_json(self.spark, self._step_path(date, batch_id))
        return WeightedCentroids(
            Centroids.from_document(document["centroids"]), document["weights"]
        )
