"""Top-k selection per group and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.sources.tables import create_local_table
from lodeworks.sources.workspace import materialize


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed group shuffles only
    ``k`` rows per task. This holds for ``k`` up to ``windowGroupLimitThreshold`` (1000).
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_k_per_group(df, group_cols, order_by, 1).drop("place")


def with_row_index(df: DataFrame, index_col: str, segment_key: Column) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by ``segment_key`` and then by the current row order.

    A segment is a contiguous run of rows within one partition, such as a sorted range or a file split. Only
    per-segment statistics are collected to the driver, to compute each segment's index offset.
    """
    position = F.struct(
        segment_key.alias("stretch"), F.monotonically_increasing_id().alias("serial")
    )
    indexed_df = materialize(df.withColumn(index_col, position))
    position = F.col(index_col)
    segments = indexed_df.groupBy(position["stretch"], F.xxhash64(position["stretch"]))
    segments = sorted(segments.agg(F.min(position["serial"]), F.count("*")).collect())
    start_indexes = accumulate((size for *_, size in segments), initial=0)
    offsets = [
        ({"key": key, "by": start - min_id},)
        for (_, key, min_id, _), start in zip(segments, start_indexes)
    ]
    offsets_df = create_local_table(
        df.sparkSession, offsets, f"{index_col}_shift struct<key: bigint, by: bigint>"
    )
    offset = F.col(f"{index_col}_shift")
    joined = indexed_df.join(
        F.broadcast(offsets_df), F.xxhash64(position["stretch"]) == offset["key"]
    )
    return joined.withColumn(index_col, position["serial"] + offset["by"]).drop(
        f"{index_col}_shift"
    )
