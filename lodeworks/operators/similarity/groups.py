"""Group rows into connected components of the cosine similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.operators.graphs import connected_components
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.matrices.rows import Rows
from lodeworks.operators.ranking import first_per_group
from lodeworks.operators.similarity import pruning
from lodeworks.operators.similarity.dots import (
    DEFAULT_THRESHOLD,
    validate_threshold,
    filter_by_threshold,
)
from lodeworks.operators.similarity.pruning import PAIRS_PER_CELL, SplitRows
from lodeworks.sources.workspace import materialize, stored_result

_INITIAL_LEADER_COUNT = 4


@stored_result
def similarity_groups(
    cells: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    pairs_per_cell: float = PAIRS_PER_CELL,
) -> DataFrame:
    """Group rows that are transitively connected by cosines at or above a positive threshold.

    Returns ``i, group_id, group_size``, where ``group_id`` is the smallest row id in the group.
    """
    validate_threshold(threshold)
    rows = Rows.of(cells)
    split = SplitRows(rows, pairs_per_cell)
    edges = filter_by_threshold(split.rare_cosines(threshold), threshold)
    if split.has_popular:
        edges = _find_spanning_edges(split, edges, threshold)
    components = connected_components(edges).withColumnRenamed("node", "i")
    group_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        (F.count("*") + 1).alias("size")
    )
    assignments = rows.norms.join(components, "i", "left").select(
        "i", F.coalesce("component", "i").alias("group_id")
    )
    with_sizes = skew_aware_join(
        assignments, materialize(group_sizes), ["group_id"], "left"
    )
    return with_sizes.select(
        "i", "group_id", F.coalesce("size", F.lit(1)).alias("group_size")
    )


def _find_spanning_edges(
    split: SplitRows, rare_edges: DataFrame, threshold: float
) -> DataFrame:
    """Find enough edges ``(i, j)`` to connect every group, avoiding all-pairs comparison in large groups.

    1. Link positive scalar multiples of a row to their representative and exclude them from the search.
    2. Compare the remaining rows with a few leaders per column, which connects most near-duplicates.
    3. Run an exact search for the missing edges between the resulting components.
    """

    def compute_popular_edges(pairs: DataFrame) -> DataFrame:
        return split.without_rare_pairs(
            filter_by_threshold(split.popular_cosines(pairs), threshold), threshold
        )

    is_multiple = F.col("only_popular") & (F.col("i") != F.col("first"))
    duplicate_edges = split.twins.filter(is_multiple).select("i", "first")

    cells = split.seekers(split.twins.filter(~is_multiple), threshold)
    leader_pairs = pruning.pair_with_leaders(
        cells, cells, F.xxhash64("i", "j"), _INITIAL_LEADER_COUNT
    )
    components = connected_components(
        compute_popular_edges(leader_pairs).unionByName(rare_edges)
    )

    missing_edges = compute_popular_edges(
        _find_cross_component_pairs(cells, components)
    )
    return missing_edges.select("i", "j").union(components).union(duplicate_edges)


def _find_cross_component_pairs(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Find candidate pairs whose rows belong to different components.

    At least one row of each such pair is outside the column's largest component, so only those rows are
    used as queries.
    """
    labeled_cells = skew_aware_join(
        cells, components.withColumnRenamed("node", "i"), ["i"], "left"
    )
    labeled_cells = materialize(
        labeled_cells.withColumn("component", F.coalesce("component", "i"))
    )
    largest = first_per_group(
        labeled_cells.groupBy("j", "component").count(),
        ["j"],
        [F.desc("count"), "component"],
    )
    largest = materialize(largest.select("j", F.col("component").alias("largest")))
    query_cells = skew_aware_join(labeled_cells, largest, ["j"]).filter(
        F.col("component") != F.col("largest")
    )
    return pruning.find_candidate_pairs(query_cells, labeled_cells).filter(
        F.col("component") != F.col("other_component")
    )
