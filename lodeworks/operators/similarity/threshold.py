"""All-pairs similarity search with a cosine threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.operators.joins import tiled_join
from lodeworks.operators.matrices.rows import Rows
from lodeworks.operators.similarity import pruning
from lodeworks.operators.similarity.dots import (
    DEFAULT_THRESHOLD,
    symmetrize_pairs,
    validate_threshold,
    filter_by_threshold,
)
from lodeworks.operators.similarity.pruning import PAIRS_PER_CELL, SplitRows
from lodeworks.sources.workspace import materialize, stored_result


@stored_result
def similar_pairs(
    cells: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    pairs_per_cell: float = PAIRS_PER_CELL,
) -> DataFrame:
    """Return ``i, j, cosine`` for all row pairs ``i < j`` with a cosine at or above a positive threshold."""
    validate_threshold(threshold)
    split = SplitRows(Rows.of(cells), pairs_per_cell)
    rare_pairs = filter_by_threshold(split.rare_cosines(threshold), threshold)
    return (
        rare_pairs.unionByName(_find_popular_pairs(split, threshold))
        if split.has_popular
        else rare_pairs
    )


def _find_popular_pairs(split: SplitRows, threshold: float) -> DataFrame:
    """Find the similar pairs that share no rare column."""
    query_cells = split.seekers(split.first_twins(), threshold)
    candidates = pruning.find_candidate_pairs(query_cells, query_cells).filter(
        F.col("i") <= F.col("other")
    )
    representative_pairs = materialize(
        symmetrize_pairs(
            filter_by_threshold(split.popular_cosines(candidates), threshold)
        )
    )
    left_expanded = pruning.expand_to_duplicates(
        representative_pairs, "i", split.twins
    ).withColumnRenamed("j", "first")
    # Two large duplicate groups produce a large output, so tile this join even if one side could be broadcast.
    pairs = tiled_join(
        left_expanded, split.twins.select("first", F.col("i").alias("j")), ["first"]
    )
    return split.without_rare_pairs(
        pairs.filter(F.col("i") < F.col("j")).drop("first"), threshold
    )
