"""Exact k-nearest-neighbour search by cosine similarity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.matrices.rows import Rows
from lodeworks.operators.ranking import top_k_per_group
from lodeworks.operators.similarity import pruning
from lodeworks.operators.similarity.dots import symmetrize_pairs, rounded_cosine
from lodeworks.operators.similarity.pruning import (
    PAIRS_PER_CELL,
    PRUNING_TOLERANCE,
    SplitRows,
)
from lodeworks.operators.similarity.row_blocks import CELLS_PER_BLOCK, RowBlocks
from lodeworks.sources.workspace import materialize, stored_result

_SHORTLIST_GROWTH = 4


@stored_result
def nearest_rows(
    cells: DataFrame,
    k: int = 10,
    pairs_per_cell: float = PAIRS_PER_CELL,
    block_cells: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Return ``i, place, j, cosine, shared`` for each row's ``k`` nearest other rows with a positive cosine.

    Ties are broken by the smallest ``j``. ``shared`` counts the columns present in both rows.
    ``pairs_per_cell`` and ``block_cells`` only tune performance and never change the result.
    """
    split = SplitRows(Rows.of(cells), pairs_per_cell)
    candidate_dfs = [symmetrize_pairs(split.rare_cosines(floor=0))]
    if split.has_popular:
        candidate_dfs += _find_popular_neighbours(
            split, RowBlocks(split, block_cells), k
        )
    return _select_top_neighbours(reduce(DataFrame.unionByName, candidate_dfs), k)


def _select_top_neighbours(cosines: DataFrame, k: int) -> DataFrame:
    positive = cosines.filter(F.col("cosine") > 0).withColumn(
        "rounded", rounded_cosine()
    )
    ranked = top_k_per_group(positive, ["i"], [F.desc("rounded"), "j"], k)
    return ranked.select("i", "place", "j", "cosine", "shared")


def _find_popular_neighbours(
    split: SplitRows, blocks: RowBlocks, k: int
) -> list[DataFrame]:
    """Find all of each row's top-``k`` candidates that share no rare column with it.

    On the popular columns, every row outside a shortlist ranks below every row on it. A row is therefore
    resolved once ``k`` shortlist entries remain after discounting those whose cosine the rare columns lower.
    Only unresolved rows are retried with a longer shortlist.
    """
    results = []
    pending_rows = split.twins
    length = k + 1 + k // 2
    while not pending_rows.isEmpty():
        candidates = materialize(
            pruning.expand_to_duplicates(
                _build_shortlists(split, blocks, pending_rows, length),
                "i",
                pending_rows,
            )
        )
        lowered_counts = split.opposed_pairs(candidates).groupBy("i").count()
        pending_rows = materialize(
            pending_rows.join(
                lowered_counts.filter(F.col("count") >= length - k), "i", "left_semi"
            )
        )
        resolved_pairs = candidates.filter(F.col("i") != F.col("j")).join(
            pending_rows, "i", "left_anti"
        )
        results.append(split.without_rare_pairs(resolved_pairs, floor=0))
        length *= _SHORTLIST_GROWTH
    return results


@stored_result
def _build_shortlists(
    split: SplitRows, blocks: RowBlocks, twins: DataFrame, length: int
) -> DataFrame:
    """Return the top ``length`` rows for each representative in ``twins``, scored on popular columns only.

    Each row first probes its most promising blocks. The lowest cosine on that provisional shortlist is a
    lower bound for the final one, and is used to prune the rest of the search.
    """
    cells = skew_aware_join(
        blocks.cells,
        materialize(twins.select(F.col("first").alias("i")).distinct()),
        ["i"],
    )
    initial_probes = materialize(blocks.first_visits(cells))
    provisional = materialize(
        _select_top_neighbours(blocks.search(initial_probes, length), length)
    )
    lower_bounds = provisional.filter(F.col("place") == length).select(
        "i", (F.col("cosine") - PRUNING_TOLERANCE).alias("floor")
    )
    query_cells = skew_aware_join(cells, lower_bounds, ["i"], "left").fillna(
        {"floor": -PRUNING_TOLERANCE}
    )

    candidates = provisional.drop("place")
    remaining_probes = materialize(
        blocks.needed_visits(query_cells).join(
            initial_probes, ["i", "block"], "left_anti"
        )
    )
    if not remaining_probes.isEmpty():
        candidates = candidates.unionByName(blocks.search(remaining_probes, length))
    if not blocks.long_rows.isEmpty():
        candidates = candidates.unionByName(
            split.popular_cosines(
                pruning.find_candidate_pairs(query_cells, blocks.long_rows)
            )
        )

    lowest_id_duplicates = materialize(
        top_k_per_group(split.twins, ["first"], ["i"], length)
    )
    return _select_top_neighbours(
        pruning.expand_to_duplicates(
            materialize(_select_top_neighbours(candidates, length)),
            "j",
            lowest_id_duplicates,
        ),
        length,
    ).drop("place")
