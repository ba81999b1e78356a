"""Partition similar rows into blocks so tasks can find nearest neighbours without shuffling or storing all pairs.

Each row belongs to one block of bounded size. A query row probes the blocks that its bounds cannot prune, and
each block returns only its top matches. With tight bounds that is a block or two. With loose bounds a query is
shuffled once per block rather than once per candidate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodeworks.functions.sparse_kernels import top_k_cosine_in_tile
from lodeworks.operators.joins import skew_aware_join, tiled_join
from lodeworks.operators.similarity.dots import DECIMALS
from lodeworks.operators.similarity.pruning import PRUNING_TOLERANCE, SplitRows
from lodeworks.sources.sizing import get_full_parallelism
from lodeworks.sources.workspace import materialize

CELLS_PER_BLOCK = 1 << 16

_MAX_ROWS_PER_BLOCK = 2048


class RowBlocks:
    """The popular cells of the representative rows, partitioned into blocks of about ``block_cells`` cells.

    ``cells`` holds all of them, with their row's ``length`` and ``block``. A row too long to fit has a null
    ``block``, and its cells are exposed as ``long_rows``. A *probe* (or visit) is a record
    ``i, length, floor, block`` that requests a search of one block for one query row.
    """

    def __init__(self, split: SplitRows, block_cells: int = CELLS_PER_BLOCK):
        self._block_cells = block_cells
        cells = skew_aware_join(split.popular, split.first_twins().select("i"), ["i"])
        self.cells = materialize(
            skew_aware_join(
                cells, materialize(_assign_rows_to_blocks(cells, block_cells)), ["i"]
            )
        )
        self.long_rows = self.cells.filter(F.col("block").isNull())
        self._members = self.cells.filter(F.col("block").isNotNull())
        self._extents = materialize(
            self._members.groupBy("block", "j", "positive").agg(
                F.max("tail").alias("best_tail"),
                F.min("angle").alias("low"),
                F.max("angle").alias("high"),
            )
        )

    def first_visits(self, query_cells: DataFrame) -> DataFrame:
        """Return each query row's initial probes: its own block and the block with the highest upper bound."""
        best_block = F.max(F.struct("bound", "block"))["block"]
        blocks = F.array_distinct(
            F.array_compact(F.array(F.max("own_block"), best_block))
        )
        blocks_by_row = (
            self._bounds(query_cells).groupBy("i", "length").agg(blocks.alias("blocks"))
        )
        return blocks_by_row.select(
            "i", "length", F.lit(0.0).alias("floor"), F.explode("blocks").alias("block")
        )

    def needed_visits(self, query_cells: DataFrame) -> DataFrame:
        """Return probes for all blocks that could contain a match at or above the query's ``floor``."""
        candidates = self._bounds(
            query_cells.filter(F.col("tail") >= F.col("floor"))
        ).filter("bound >= floor")
        return candidates.select("i", "length", "floor", "block").distinct()

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` positive cosines for each materialized probe, scored on popular columns only.

        Queries against a hot block are split into slices. Only query cells in the block's columns are sent.
        """
        query_load = F.sum(F.least("length", F.lit(self._block_cells)))
        slice_counts = materialize(
            probes.groupBy("block").agg(
                F.ceil(query_load / self._block_cells).alias("slices")
            )
        )
        block_columns = materialize(
            self._extents.join(slice_counts, "block")
            .select("block", "j", "slices")
            .distinct()
        )
        cell_cols = ["i", "j", "v", "squares"]

        probe_cells = skew_aware_join(
            probes.drop("length"), self.cells.select(cell_cols), ["i"]
        )
        query_cells = skew_aware_join(
            probe_cells, block_columns, ["block", "j"]
        ).withColumn("slice", F.pmod(F.hash("i"), "slices"))
        slices = slice_counts.select(
            "block", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
        )
        target_cells = tiled_join(
            slices, self._members.select("block", *cell_cols), ["block"]
        )
        tiles = query_cells.drop("slices").unionByName(
            target_cells, allowMissingColumns=True
        )

        id_type = self.cells.schema["i"].dataType
        schema = (
            StructType()
            .add("i", id_type)
            .add("j", id_type)
            .add("cosine", "double")
            .add("shared", "long")
        )
        grouped_tiles = tiles.repartition(
            get_full_parallelism(tiles.sparkSession), "block", "slice"
        ).groupBy("block", "slice")
        return grouped_tiles.applyInArrow(
            lambda tile: top_k_cosine_in_tile(tile, k, DECIMALS), schema
        )

    def _bounds(self, query_cells: DataFrame) -> DataFrame:
        """Compute an upper ``bound`` on the cosine for each query cell and block.

        The bound applies to the matches whose least popular shared column is that cell's column.
        """
        angle_gap = (
            F.greatest(
                F.col("low") - F.col("angle"),
                F.col("angle") - F.col("high"),
                F.lit(PRUNING_TOLERANCE),
            )
            - PRUNING_TOLERANCE
        )
        joined = skew_aware_join(
            query_cells.withColumnRenamed("block", "own_block"),
            self._extents.drop("positive"),
            ["j"],
        )
        return joined.withColumn(
            "bound", F.col("tail") * F.col("best_tail") * F.cos(angle_gap)
        )


def _assign_rows_to_blocks(cells: DataFrame, block_cells: int) -> DataFrame:
    """Sort rows by their dominant column and its weight, split them into blocks, and return ``i, length, block``."""
    dominant_cell = F.max(F.struct(F.abs("weight"), "j", "weight"))
    row_stats = cells.groupBy("i").agg(
        F.count("*").alias("length"),
        *[dominant_cell[field].alias(field) for field in ("j", "weight")]
    )
    sort_cols = ["j", "weight", "i"]
    fits_in_block = F.col("length") <= block_cells
    padded_length = F.when(
        fits_in_block, F.greatest("length", F.lit(block_cells // _MAX_ROWS_PER_BLOCK))
    )
    offset = (
        F.sum(padded_length).over(Window.partitionBy("stretch").orderBy(*sort_cols))
        - padded_length
    )
    block_id = F.shiftleft("stretch", 32) + F.floor(offset / block_cells)
    partitioned = row_stats.repartitionByRange(*sort_cols).withColumn(
        "stretch", F.spark_partition_id().cast("bigint")
    )
    return partitioned.select("i", "length", block_id.alias("block"))
