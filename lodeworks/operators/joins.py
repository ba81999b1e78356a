"""Equi-joins that handle skewed join keys.

Adaptive query execution splits partitions by join input size in bytes. It cannot detect two small
groups producing a huge output, and it skips joins where one side comes directly from an aggregate. These
joins count the output rows per key and use salting to split hot keys into tiles.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lodeworks.functions.aggregates import sum_or_zero
from lodeworks.sources.sizing import (
    MIN_ROWS_PER_TASK,
    fits_broadcast,
    get_full_parallelism,
    estimate_num_tasks,
)
from lodeworks.sources.tables import create_local_table

# Hashing several tiles to each task balances the load across tasks.
TILES_PER_TASK = 4


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough, otherwise fall back to :func:`tiled_join`.

    Size is only known for file-backed tables, so materialize a computed DataFrame first.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(on), how)
    return tiled_join(left, right, on, how)


def join_lookups(df: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Inner join each ``(right, on)`` lookup in turn, like chained :func:`skew_aware_join` calls.

    Lookups must have one row per key. Hot keys are counted in ``df`` itself, so no join is recomputed to
    get key counts for the next one.
    """
    joined = df
    for right, on in lookups:
        if fits_broadcast(right):
            joined = joined.join(F.broadcast(right), list(on))
        else:
            joined = tiled_join(joined, right, on, count_left_in=df)
    return joined


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    smallest_tile: int = MIN_ROWS_PER_TASK,
    count_left_in: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``inner`` or ``left`` join in which every task produces about the same number of rows.

    Each hot key is salted over a grid: left rows are hashed to a grid row and replicated along it, and right
    rows likewise to a grid column. Each pair matches in exactly one tile, so the result equals a plain join.
    Counting keys takes an extra scan of both sides; ``count_left_in`` can supply a cheaper DataFrame with
    the same keys as ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot tile a {how} join")
    spark, keys = left.sparkSession, list(on)
    key_counts = _count_rows_per_key(
        left if count_left_in is None else count_left_in, right, keys
    )
    hot_keys, total_work = find_hot_keys(
        key_counts.dropna(subset=keys) if how == "inner" else key_counts
    )
    num_tasks = estimate_num_tasks(spark, total_work)
    tile_size = max(smallest_tile, total_work / (num_tasks * TILES_PER_TASK))

    shapes = [
        (*row[: len(keys)], *_choose_grid_shape(row, tile_size, how))
        for row in hot_keys
        if row.work > tile_size
    ]
    if shapes:
        schema = StructType(key_counts.schema.fields[: len(keys)])
        grids = create_local_table(
            spark, shapes, schema.add("tile_rows", "long").add("tile_columns", "long")
        )
        left = _salt_and_replicate(
            left, grids, keys, hashed="tile_row", copied="tile_column"
        )
        right = _salt_and_replicate(
            right, grids, keys, hashed="tile_column", copied="tile_row"
        )
        keys = [*keys, "tile_row", "tile_column"]
    joined = left.repartition(num_tasks, *keys).join(
        right.repartition(num_tasks, *keys).hint("merge"), keys, how
    )
    return joined.drop("tile_row", "tile_column")


def find_hot_keys(key_counts: DataFrame) -> tuple[list[Row], float]:
    """Return the rows whose ``work`` could cause straggler tasks, and the total work, using a single shuffle.

    Fewer than n rows can each have over 1/n of the work, so only a few rows per core are ever collected.
    """
    threshold = key_counts.agg(F.sum("work")).scalar() / (
        get_full_parallelism(key_counts.sparkSession) * TILES_PER_TASK
    )
    flagged = key_counts.withColumn(
        "if_busy", F.when(F.col("work") > threshold, F.struct(*key_counts.columns))
    )
    hot_keys, total_work = flagged.agg(
        F.collect_list("if_busy"), sum_or_zero("work")
    ).first()
    return hot_keys, total_work


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each join key's row counts, ``on_left`` and ``on_right``, and their product as ``work``.

    A side without rows counts as one row, since the other side still has to be shuffled.
    """
    return (
        left.select(*keys, F.lit(True).alias("is_left"))
        .unionByName(right.select(*keys, F.lit(False).alias("is_left")))
        .groupBy(*keys)
        .agg(
            F.greatest(F.count_if("is_left"), F.lit(1)).alias("on_left"),
            F.greatest(F.count_if(~F.col("is_left")), F.lit(1)).alias("on_right"),
        )
        .withColumn("work", F.col("on_left").cast("double") * F.col("on_right"))
    )


def _choose_grid_shape(key_stats: Row, tile_size: float, how: str) -> tuple[int, int]:
    """Return the grid's (rows, columns) that minimize replication. A left join must never replicate left rows."""
    num_tiles = math.ceil(key_stats.work / tile_size)
    if how == "left":
        return min(num_tiles, key_stats.on_left), 1
    rows = min(
        num_tiles,
        key_stats.on_left,
        math.ceil(math.sqrt(num_tiles * key_stats.on_left / key_stats.on_right)),
    )
    return rows, math.ceil(num_tiles / rows)


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, keys: list[str], hashed: str, copied: str
) -> DataFrame:
    """Salt each row on the ``hashed`` axis of its key's grid and replicate it along the ``copied`` axis.

    The hash includes the partition ID, so even exact duplicates are spread out. Unlike a random salt, it is
    deterministic across task retries.
    """
    grids = grids.withColumnsRenamed({key: f"busy_{key}" for key in keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"busy_{key}")) for key in keys]
    num_salts, num_replicas = (
        F.coalesce(f"{axis}s", F.lit(1)) for axis in (hashed, copied)
    )
    hash_inputs = [
        part
        for field in df.schema
        for part in _extract_hashable_parts(F.col(field.name), field.dataType)
    ]
    return df.join(F.broadcast(grids), join_condition, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hash_inputs), num_salts).alias(
            hashed
        ),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(copied),
    )


def _extract_hashable_parts(column: Column, data_type: DataType) -> Iterator[Column]:
    """Yield the parts of a column that Spark can hash, skipping maps and variants."""
    if _is_hashable(data_type):
        yield column
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _extract_hashable_parts(column[field.name], field.dataType)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
