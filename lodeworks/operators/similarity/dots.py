"""Exact dot products and cosine similarities, the building blocks of every similarity operator.

A *dots* DataFrame has the row ids ``i`` and ``other``, the ``ExactDot`` columns, the number of ``shared``
columns, and ``scale``, the product of both rows' squared norms. Partial dot products over disjoint columns
can be summed. A *cosines* DataFrame has the columns ``i, j, cosine, shared``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.integers import ExactDot
from lodeworks.operators.joins import skew_aware_join, join_lookups, tiled_join

DEFAULT_THRESHOLD = 0.8
DECIMALS = 9


def with_other_prefix(df: DataFrame, *exclude_cols: str) -> DataFrame:
    """Rename columns for the right side of a self-join: ``i`` to ``other``, ``v`` to ``other_v`` and so on."""
    renames = {name: f"other_{name}" for name in df.columns if name not in exclude_cols}
    return df.withColumnsRenamed({**renames, "i": "other"})


def compute_shared_column_dots(
    left: DataFrame,
    right: DataFrame,
    dot: ExactDot,
    pair_filter: Column,
    product_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute dot products for the left/right row pairs that share a column and match ``pair_filter``.

    Each per-row column in ``product_cols`` is returned as the product of both rows' values.
    """
    partial_dots = (
        tiled_join(left, with_other_prefix(right, "j"), ["j"])
        .filter(pair_filter)
        .select(
            *_partial_dot_columns(dot),
            (F.col("squares") * F.col("other_squares")).alias("scale"),
            *[
                (F.col(name) * F.col(f"other_{name}")).alias(name)
                for name in product_cols
            ],
        )
    )
    return sum_partial_dots(partial_dots, dot, product_cols)


def probe_partial_dots(
    pairs: DataFrame, cells: DataFrame, norms: DataFrame, dot: ExactDot
) -> DataFrame:
    """Return one partial dot product per pair and shared column, as input to :func:`sum_partial_dots`.

    ``pairs`` must be distinct. The shorter row's cells are looked up in the longer row, so the cost of a pair
    is bounded by its shorter row.
    """
    norms = norms.select("i", "length", "squares")
    pairs_with_norms = join_lookups(
        pairs, (norms, ["i"]), (with_other_prefix(norms), ["other"])
    )
    first_is_shorter = F.col("length") <= F.col("other_length")
    oriented_pairs = pairs_with_norms.select(
        "i",
        "other",
        F.when(first_is_shorter, F.col("i")).otherwise(F.col("other")).alias("short"),
        F.when(first_is_shorter, F.col("other")).otherwise(F.col("i")).alias("long"),
        (F.col("squares") * F.col("other_squares")).alias("scale"),
    )
    short_cells = cells.select(F.col("i").alias("short"), "j", "v")
    long_cells = cells.select(
        F.col("i").alias("long"), "j", F.col("v").alias("other_v")
    )
    return (
        skew_aware_join(oriented_pairs, short_cells, ["short"])
        .join(long_cells, ["long", "j"])
        .select(*_partial_dot_columns(dot), "scale")
    )


def sum_partial_dots(
    partial_dots: DataFrame, dot: ExactDot, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the partial dot products of each pair."""
    pair_constants = [F.max(name).alias(name) for name in ("scale", *passthrough_cols)]
    return partial_dots.groupBy("i", "other").agg(
        *dot.sums(), F.sum("shared").alias("shared"), *pair_constants
    )


def cosine_from_dot(dot: ExactDot) -> Column:
    """Return an expression that normalizes a dot product to a cosine similarity."""
    return dot.value() / F.sqrt("scale")


def compute_cosines(dots: DataFrame, dot: ExactDot) -> DataFrame:
    """Compute the cosine similarity of each pair with a nonzero dot product."""
    cosines = dots.select(
        "i", F.col("other").alias("j"), cosine_from_dot(dot).alias("cosine"), "shared"
    )
    return cosines.filter(F.col("cosine") != 0)


def rounded_cosine() -> Column:
    """Round ``cosine`` to nine decimals so that floating-point noise does not affect comparisons."""
    return F.floor(F.col("cosine") * 10**DECIMALS + 0.5) / 10**DECIMALS


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` unless the threshold is in (0, 1].

    A lower threshold would match rows with no shared column, and a higher one would match nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")


def filter_by_threshold(cosines: DataFrame, threshold: float) -> DataFrame:
    """Return ``i, j, cosine`` for the pairs whose rounded cosine is at least ``threshold``."""
    return cosines.filter(rounded_cosine() >= threshold).select("i", "j", "cosine")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit both ``(i, j)`` and ``(j, i)`` for each pair. Self-pairs are emitted once."""
    i = F.col("i")
    j = F.col("j")
    mirrored = F.col("mirrored")
    return (
        pairs.withColumn("mirrored", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(~mirrored | (i != j))
        .withColumns(
            {
                "i": F.when(mirrored, j).otherwise(i),
                "j": F.when(mirrored, i).otherwise(j),
            }
        )
        .drop("mirrored")
    )


def _partial_dot_columns(dot: ExactDot) -> list[Column | str]:
    """Return the select list for a pair's partial dot product over one shared column, excluding ``scale``."""
    return [
        "i",
        "other",
        *dot.terms(F.col("v"), F.col("other_v")),
        F.lit(1).alias("shared"),
    ]
