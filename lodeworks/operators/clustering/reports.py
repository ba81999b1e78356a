"""Clustering quality metrics. Each report takes points with ``cluster_no`` and ``sq_dist`` columns."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lodeworks.functions.vectors import squared_distances
from lodeworks.operators.clustering.centroids import Centroids, get_cluster_value
from lodeworks.operators.ranking import first_per_group, top_k_per_group
from lodeworks.sources.workspace import materialize

_RADIUS_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MAX_QUANTILE_SUMMARIES = 10_000


def compute_silhouette_scores(
    assignments: DataFrame, centroids: Centroids
) -> DataFrame:
    """Return ``cluster_no, points, silhouette``: the exact mean silhouette under squared Euclidean distance.

    The mean squared distance from a point to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so two passes suffice and no pairwise distances are needed.
    """
    features = [F.col("features")[i] for i in range(centroids.width)]
    moments = assignments.groupBy("cluster_no").agg(
        F.count("*"), F.array(*map(F.avg, features)), F.array(*map(F.var_pop, features))
    )
    cluster_stats = sorted(moments.collect())
    score = F.lit(0.0)
    if len(cluster_stats) > 1:
        assignments = _with_mean_distances(assignments, cluster_stats)
        score = F.coalesce(
            F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other")),
            score,
        )
    return assignments.groupBy("cluster_no").agg(
        F.count("*").alias("points"), F.avg(score).alias("silhouette")
    )


def compute_label_agreement(assignments: DataFrame) -> DataFrame:
    """Count labelled points per cluster and ``label``, with each label's ``share`` and a ``majority`` flag."""
    labelled = assignments.dropna(subset=["label"])
    counts = materialize(
        labelled.groupBy("cluster_no", "label").agg(F.count("*").alias("points"))
    )
    totals = counts.groupBy("cluster_no").agg(F.sum("points").alias("labelled"))
    majority_labels = first_per_group(
        counts, ["cluster_no"], [F.desc("points"), "label"]
    )
    majority_labels = majority_labels.select(
        "cluster_no", F.col("label").alias("leader")
    )
    cluster_summary = totals.join(majority_labels, "cluster_no")
    return counts.join(F.broadcast(cluster_summary), "cluster_no").select(
        *counts.columns,
        (F.col("points") / F.col("labelled")).alias("share"),
        (F.col("label") == F.col("leader")).alias("majority"),
    )


def find_outliers(assignments: DataFrame, id_column: str, k: int = 20) -> DataFrame:
    """Return each cluster's ``k`` points farthest from its centroid, breaking ties (to six decimals) by id."""
    order_by = [F.round("sq_dist", 6).desc(), id_column]
    ranked = top_k_per_group(
        assignments.select("cluster_no", id_column, "sq_dist"),
        ["cluster_no"],
        order_by,
        k,
    )
    return ranked.select("cluster_no", "place", id_column, "sq_dist")


def compute_radius_quantiles(
    assignments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return each cluster's size and p50, p90 and p99 of ``sq_dist``, with relative rank error ``1 / accuracy``.

    Every task emits one quantile sketch per cluster, so the input is coalesced to limit how many are merged.
    """
    quantiles = F.percentile_approx(
        "sq_dist", list(_RADIUS_QUANTILES.values()), accuracy
    ).alias("quantiles")
    quantile_columns = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_RADIUS_QUANTILES)
    ]
    return (
        assignments.coalesce(_MAX_QUANTILE_SUMMARIES)
        .groupBy("cluster_no")
        .agg(F.count("*").alias("points"), quantiles)
        .select("cluster_no", "points", *quantile_columns)
    )


def _with_mean_distances(assignments: DataFrame, cluster_stats: list[Row]) -> DataFrame:
    """Add each point's mean squared distance to its ``own`` cluster and to the nearest ``other`` cluster.

    A point's distance to itself is excluded, so ``own`` is null for singleton clusters.
    """
    numbers, sizes, positions, variances = zip(*cluster_stats)
    means = Centroids(numbers, np.array(positions))
    mean_dists = [
        F.col("to_means")[i] + sum(variance) for i, variance in enumerate(variances)
    ]
    intra_cluster = [
        F.try_divide(dist * size, F.lit(size - 1))
        for dist, size in zip(mean_dists, sizes)
    ]
    inter_cluster = [
        F.when(F.col("cluster_no") != number, dist)
        for number, dist in zip(numbers, mean_dists)
    ]
    return assignments.withColumn(
        "to_means", squared_distances("features", means.positions)
    ).withColumns(
        {
            "own": get_cluster_value(means, F.array(*intra_cluster)),
            "other": F.least(*inter_cluster),
        }
    )
