"""k-means over the L2-normalised rows of a sparse matrix with any number of columns.

A centroid is as wide as the matrix, so centroids stay in a distributed DataFrame with one row per matrix
column. Only cluster sizes and centroid norms are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_if
from lodeworks.operators.clustering.kmeans import DEFAULT_CLUSTERS, MAX_ITERATIONS
from lodeworks.operators.matrices.linear_maps import SparseMap
from lodeworks.operators.matrices.rows import Rows
from lodeworks.sources.workspace import IterationState, stored_result

_DISTANCE_TOLERANCE = 1e-13


@stored_result
def cluster_rows(
    cells: DataFrame,
    k: int = DEFAULT_CLUSTERS,
    seed: int = 0,
    unsettled_share: float = 0.01,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster non-empty rows by direction, returning ``i, cluster_no, sq_dist`` (squared distance to the centroid).

    The fit converges when the number of rows closer to another centroid is at most ``unsettled_share`` times
    the number outside the largest cluster, which in a sparse matrix often holds nearly all rows. An empty
    cluster is reseeded with the row farthest from its centroid, so all ``k`` are used if the data allows.
    Raises ``RuntimeError`` if the fit does not converge within ``max_iterations``.
    """
    if k < 1 or max_iterations < 1:
        raise ValueError("there must be at least one cluster and one iteration")
    unit_cells = Rows.of(cells).unit_cells()
    state = IterationState()
    assignments = state.advance(_init_assignments(unit_cells, k, seed))
    with SparseMap(unit_cells, "i", "j") as to_columns, SparseMap(
        unit_cells, "j", "i"
    ) as to_rows:
        for _ in range(max_iterations):
            cluster_sums = to_columns.apply(_build_indicator_vectors(assignments, k))
            scored_rows = _assign_rows(
                to_rows.apply(cluster_sums, beside=assignments), k, state
            )
            next_assignment = _get_next_assignment(scored_rows, k, unsettled_share)
            if next_assignment is None:
                return scored_rows.select(
                    F.col("idx").alias("i"), "cluster_no", "sq_dist"
                )
            assignments = scored_rows.select("idx", next_assignment.alias("cluster_no"))
    raise RuntimeError(f"the clusters did not settle in {max_iterations} iterations")


def _init_assignments(unit_cells: DataFrame, k: int, seed: int) -> DataFrame:
    """Return initial ``idx, cluster_no``: one cluster for each of ``k - 1`` anchor columns, other rows in cluster 0.

    Most sparse rows share no columns, so centroids sampled from the rows would attract very few others.
    The anchors are the columns that reduce the k-means cost most when their rows are grouped together.
    """
    cost_reduction = (
        (F.pow(F.sum("weight"), 2) / F.count("*")).cast("float").alias("saving")
    )
    ranked_columns = (
        unit_cells.groupBy("j")
        .agg(cost_reduction)
        .orderBy(F.desc("saving"), F.xxhash64(F.lit(seed), "j"))
    )
    anchors = F.lit([row.j for row in ranked_columns.take(k - 1)]).cast("array<bigint>")
    return unit_cells.groupBy(F.col("i").alias("idx")).agg(
        F.max(F.array_position(anchors, F.col("j"))).alias("cluster_no")
    )


def _build_indicator_vectors(assignments: DataFrame, k: int) -> DataFrame:
    """One-hot encode the assignments. Columns are named for the dot products they hold after two multiplications."""
    return assignments.selectExpr(
        "idx",
        *[f"double(cluster_no = {cluster}) AS dot_{cluster}" for cluster in range(k)],
    )


def _assign_rows(dot_products: DataFrame, k: int, state: IterationState) -> DataFrame:
    """Compute each row's ``sq_dist`` to its current centroid, and its nearest cluster as ``next_cluster``.

    ``dot_<c>`` is a row's dot product with the sum of the rows in cluster ``c``. Summing it over that
    cluster's own rows gives the squared norm of the cluster sum.
    """
    in_cluster = [F.col("cluster_no") == cluster for cluster in range(k)]
    sizes = F.array(*map(F.count_if, in_cluster)).alias("sizes")
    squared_norms = F.array(
        *[sum_if(in_cluster[cluster], f"dot_{cluster}") for cluster in range(k)]
    ).alias("squared_lengths")
    cluster_stats = Observation()
    dot_products = state.advance(
        dot_products.observe(cluster_stats, sizes, squared_norms)
    )

    distances = [
        (
            (1 + squared_norm / size**2) - F.col(f"dot_{cluster}") * 2 / size
            if size
            else F.lit(None).cast("double")
        )
        for cluster, (size, squared_norm) in enumerate(zip(*cluster_stats.get.values()))
    ]
    current_dist = F.col("distances")[F.col("cluster_no").cast("int")]
    min_dist = F.array_min("distances")
    closer_cluster = F.when(
        current_dist - min_dist > _DISTANCE_TOLERANCE,
        F.array_position("distances", min_dist) - 1,
    )
    return dot_products.withColumn("distances", F.array(*distances)).select(
        "idx",
        "cluster_no",
        F.greatest(current_dist, F.lit(0.0)).alias("sq_dist"),
        F.coalesce(closer_cluster, "cluster_no").alias("next_cluster"),
    )


def _get_next_assignment(
    scored_rows: DataFrame, k: int, max_reassigned_fraction: float
) -> Column | None:
    """Return an expression for each row's cluster in the next iteration, or None if the fit has converged."""
    stats_df = scored_rows.groupBy("cluster_no").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("next_cluster") != F.col("cluster_no")).alias("leaving"),
    )
    cluster_stats = stats_df.collect()
    num_outside_largest = sum(sorted(row.size for row in cluster_stats)[:-1])
    if (
        sum(row.leaving for row in cluster_stats)
        > max_reassigned_fraction * num_outside_largest
    ):
        return F.col("next_cluster")

    empty_clusters = set(range(k)) - {row.cluster_no for row in cluster_stats}
    reseed_candidates = scored_rows.filter(F.col("sq_dist") > _DISTANCE_TOLERANCE)
    # Sort in single precision so that rounding noise does not break ties between equidistant rows.
    if empty_clusters and (
        farthest := reseed_candidates.orderBy(
            F.col("sq_dist").cast("float").desc(), "idx"
        ).first()
    ):
        return F.when(F.col("idx") == farthest.idx, min(empty_clusters)).otherwise(
            F.col("cluster_no")
        )
    return None
