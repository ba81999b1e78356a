"""Exact pruning bounds that avoid generating every pair of rows in a popular column.

Columns are split into *rare* and *popular* ones. Few pairs share a rare column, so all of those are generated.
For any other pair, take the least popular column that both rows have. Their cosine is at most the product
of their *suffix norms* (``tail``) there: the norm of each normalized row over that column and all more popular
ones. For example, two rows with suffix norms of 0.9 and 0.5 cannot reach 0.8, so the pair is pruned. This is
prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search") with Euclidean bounds.

Bounds cannot separate identical rows. Rows with the same weights in all popular columns are therefore treated
as *duplicates* (``twins``), and only their *representative*, the row with the smallest id, is used as a query.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.functions.integers import ExactDot
from lodeworks.operators.joins import skew_aware_join, tiled_join
from lodeworks.operators.matrices.rows import Rows
from lodeworks.operators.ranking import top_k_per_group
from lodeworks.operators.similarity import dots
from lodeworks.sources.workspace import materialize

# Bounds are relaxed by this much to absorb rounding error in the square roots and cosines.
PRUNING_TOLERANCE = 1e-7
# Generating this many pairs per cell costs about as much as the shuffles that pruning adds.
PAIRS_PER_CELL = 32

_GRADES_PER_DOUBLING = 8
_LEVELS_PER_GRADE = 16
_RARE_LEVEL = -1
_BANDS_PER_HALVING = 2
_MIN_BAND_GAP = 2.0**-24
_ANGLES_PER_SECTOR = 8
_COLUMN_AND_SIGN = ["j", "positive"]


class SplitRows:
    """A matrix split into rare columns, which together fit the ``pairs_per_cell`` budget, and popular ones.

    The split depends on the shape of the matrix, not its size. If ``has_popular`` is true, these attributes
    are available:

    ``popular``
        The cells of popular columns, with their normalized ``weight``, whether it is ``positive``, the
        row's squared norm (``squares``), the suffix norm including the cell (``tail``) and excluding it
        (``beyond``), and the ``angle`` between the suffix vector and the column's axis.
    ``twins``
        Each row ``i`` with popular cells, the representative of its duplicates (``first``), and whether it
        has ``only_popular`` cells.
    """

    def __init__(self, rows: Rows, pairs_per_cell: float):
        column_levels = _find_popular_columns(rows, pairs_per_cell)
        self.has_popular = column_levels is not None
        self._dot = ExactDot.for_vectors(rows.largest_squares)
        if self.has_popular:
            self._rare_dots = materialize(
                self._dots_of(self._split_off(rows.cells, column_levels))
            )
        else:
            self._rare_dots = self._dots_of(rows.cells.withColumn("reach", F.lit(0.0)))

    def first_twins(self) -> DataFrame:
        """Return the representative row of each duplicate group."""
        return self.twins.filter(F.col("i") == F.col("first"))

    def seekers(self, rows: DataFrame, floor: float) -> DataFrame:
        """Return the query cells for the materialized ``rows``, with a ``floor`` column added.

        These are the popular cells whose suffix norm is large enough to reach the minimum cosine ``floor``.
        """
        cells = self.popular.withColumn(
            "floor", F.lit(floor - PRUNING_TOLERANCE)
        ).filter(F.col("tail") >= F.col("floor"))
        return materialize(skew_aware_join(cells, rows.select("i"), ["i"]))

    def rare_cosines(self, floor: float) -> DataFrame:
        """Compute full cosines for the pairs ``i < j`` that share a rare column and might reach ``floor``."""
        if not self.has_popular:
            return dots.compute_cosines(self._rare_dots, self._dot)
        candidates = self._rare_dots.filter(
            dots.cosine_from_dot(self._dot) + F.col("reach")
            >= floor - PRUNING_TOLERANCE
        )
        popular_dots = self._popular_terms(
            candidates.filter(F.col("reach") > 0).select("i", "other")
        )
        return self._cosines(popular_dots.unionByName(candidates.drop("reach")))

    def popular_cosines(self, pairs: DataFrame) -> DataFrame:
        """Compute the popular columns' contribution to the cosine of each pair ``(i, other)``.

        For rows that share no rare column this is the full cosine. It is the same for all their duplicates.
        """
        return self._cosines(
            self._popular_terms(materialize(pairs.select("i", "other").distinct()))
        )

    def without_rare_pairs(self, popular_cosines: DataFrame, floor: float) -> DataFrame:
        """Drop the pairs that share a rare column. All ``popular_cosines`` must be at least ``floor``."""
        rare_pairs = self._rare_pairs(
            (F.col("reach") > 0) & (F.col("reach") >= floor - PRUNING_TOLERANCE)
        )
        return popular_cosines.join(rare_pairs, _is_same_pair(), "left_anti")

    def opposed_pairs(self, popular_cosines: DataFrame) -> DataFrame:
        """Keep the pairs whose rare columns contribute negatively to their cosine."""
        negative_pairs = self._rare_pairs(
            (F.col("reach") > 0) & (self._dot.value() < 0)
        )
        return popular_cosines.join(negative_pairs, _is_same_pair(), "left_semi")

    def _split_off(self, all_cells: DataFrame, column_levels: DataFrame) -> DataFrame:
        """Prepare the popular cells for search, and return the rare cells with each row's ``reach``."""
        cells_with_levels = materialize(
            skew_aware_join(all_cells, column_levels, ["j"], "left").fillna(
                {"level": _RARE_LEVEL}
            )
        )
        row_levels = materialize(_compute_row_levels(cells_with_levels))
        cells = materialize(
            skew_aware_join(
                cells_with_levels,
                row_levels.select("i", "level", "tail", "reach"),
                ["i", "level"],
            )
        )
        is_rare = F.col("level") == _RARE_LEVEL
        weight = F.col("v") / F.sqrt("squares")
        suffix_norm = F.col("tail")
        residual_norm = F.sqrt(
            F.greatest(suffix_norm * suffix_norm - weight * weight, F.lit(0.0))
        )
        self.popular = cells.filter(~is_rare).select(
            "i",
            "j",
            "v",
            "squares",
            weight.alias("weight"),
            (F.col("v") > 0).alias("positive"),
            suffix_norm,
            residual_norm.alias("beyond"),
            F.atan2(residual_norm, weight).alias("angle"),
        )
        self._popular_rows = row_levels.filter(F.col("is_top") & ~is_rare)
        self.twins = materialize(_find_duplicate_rows(self._popular_rows))
        return cells.filter(is_rare).select("i", "j", "v", "squares", "reach")

    def _dots_of(self, rare_cells: DataFrame) -> DataFrame:
        return dots.compute_shared_column_dots(
            rare_cells, rare_cells, self._dot, F.col("i") < F.col("other"), ["reach"]
        )

    def _rare_pairs(self, condition: Column) -> DataFrame:
        return self._rare_dots.filter(condition).select(
            F.col("i").alias("low"), F.col("other").alias("high")
        )

    def _popular_terms(self, pairs: DataFrame) -> DataFrame:
        return dots.probe_partial_dots(
            pairs, self.popular, self._popular_rows, self._dot
        )

    def _cosines(self, partial_dots: DataFrame) -> DataFrame:
        return dots.compute_cosines(
            dots.sum_partial_dots(partial_dots, self._dot), self._dot
        )


def expand_to_duplicates(
    cosines: DataFrame, id_col: str, duplicates: DataFrame
) -> DataFrame:
    """Repeat each pair for all given duplicates of the representative in ``id_col`` (``i`` or ``j``)."""
    members = duplicates.select("first", F.col("i").alias(id_col))
    return skew_aware_join(
        cosines.withColumnRenamed(id_col, "first"), members, ["first"]
    ).drop("first")


def pair_with_leaders(
    query_cells: DataFrame, target_cells: DataFrame, order_by: Column, num_leaders: int
) -> DataFrame:
    """Pair each query cell with the first ``num_leaders`` targets, by ``order_by``, of the same column and sign.

    These pairs are only a heuristic first pass that makes the subsequent exact search cheaper.
    """
    join_keys = _COLUMN_AND_SIGN
    leaders = top_k_per_group(
        target_cells, join_keys, [order_by, "i"], num_leaders
    ).select(*join_keys, F.col("i").alias("other"))
    return skew_aware_join(
        query_cells.select("i", *join_keys), materialize(leaders), join_keys
    )


def find_candidate_pairs(query_cells: DataFrame, target_cells: DataFrame) -> DataFrame:
    """Pair each popular query cell with the targets in its column that could reach the query's ``floor``.

    A pair's upper bound is the product of both suffix norms and the cosine of their angle difference. Each
    column's targets are bucketed into bands by suffix norm, then into sectors by angle. A query is joined
    only to the sectors where the band's largest suffix norm could reach its ``floor``.
    """
    band_keys = [*_COLUMN_AND_SIGN, "band"]
    angle = F.col("angle")
    banded_targets = materialize(_with_band(target_cells).drop("v", "squares", "floor"))
    band_stats = materialize(
        banded_targets.groupBy(*band_keys).agg(
            F.max("tail").alias("best_tail"),
            F.min(angle).alias("low"),
            (F.max(angle) + PRUNING_TOLERANCE).alias("high"),
            F.ceil(
                F.approx_count_distinct(F.round(angle, 4)) / _ANGLES_PER_SECTOR
            ).alias("sectors"),
        )
    )

    def angle_to_sector(theta: Column) -> Column:
        clamped = F.least(F.greatest(theta, "low"), "high")
        return F.floor(
            (clamped - F.col("low")) / (F.col("high") - F.col("low")) * F.col("sectors")
        )

    bucketed_targets = skew_aware_join(banded_targets, band_stats, band_keys).select(
        *banded_targets.columns, angle_to_sector(angle).alias("sector")
    )
    min_angle_cos = F.greatest("floor", F.lit(0.0)) / (
        F.col("tail") * F.col("best_tail")
    )
    start_angle = angle - F.acos(min_angle_cos) - PRUNING_TOLERANCE
    end_angle = angle + F.acos(min_angle_cos) + PRUNING_TOLERANCE
    probes = (
        skew_aware_join(
            query_cells,
            band_stats.withColumnRenamed("positive", "other_positive"),
            ["j"],
        )
        .filter(
            (min_angle_cos <= 1)
            & (start_angle <= F.col("high"))
            & (end_angle >= F.col("low"))
        )
        .withColumn(
            "sector",
            F.explode(
                F.sequence(angle_to_sector(start_angle), angle_to_sector(end_angle))
            ),
        )
        .select(
            *query_cells.drop("v", "squares").columns,
            "other_positive",
            "band",
            "sector"
        )
    )
    pairs = tiled_join(
        probes,
        dots.with_other_prefix(bucketed_targets, "j", "band", "sector"),
        ["j", "other_positive", "band", "sector"],
    )
    upper_bound = F.col("weight") * F.col("other_weight") + F.col("beyond") * F.col(
        "other_beyond"
    )
    return pairs.filter(upper_bound >= F.col("floor"))


def _is_same_pair() -> Column:
    return (F.least("i", "j") == F.col("low")) & (F.greatest("i", "j") == F.col("high"))


def _with_band(cells: DataFrame) -> DataFrame:
    """Add ``band``, a log-scale bucket of the gap to the column's largest suffix norm, finest for small gaps."""
    max_norms = materialize(
        cells.groupBy(*_COLUMN_AND_SIGN).agg(F.max("tail").alias("longest"))
    )
    gap = F.greatest(F.col("longest") - F.col("tail"), F.lit(_MIN_BAND_GAP))
    band = F.floor(F.log2(gap) * _BANDS_PER_HALVING)
    return (
        skew_aware_join(cells, max_norms, _COLUMN_AND_SIGN)
        .withColumn("band", band)
        .drop("longest")
    )


def _find_popular_columns(rows: Rows, pairs_per_cell: float) -> DataFrame | None:
    """Return ``j, level`` for the columns left after rarer ones use up the pair budget, or None if all fit.

    The level increases with popularity. Columns of similar popularity are ordered by hash, because fewer
    columns per level give smaller suffix norms. Only one total per popularity grade is collected to the
    driver, so a few hundred rows at most.
    """
    size = F.col("count").cast("double")
    column_counts = (
        rows.cells.groupBy("j")
        .count()
        .withColumn("grade", F.floor(F.log2(size) * _GRADES_PER_DOUBLING))
    )
    pairs_by_grade = sorted(
        column_counts.groupBy("grade").agg(F.sum(size * (size - 1) / 2)).collect()
    )
    for (grade, _), cumulative_pairs in zip(
        pairs_by_grade, accumulate(num_pairs for _, num_pairs in pairs_by_grade)
    ):
        if cumulative_pairs > pairs_per_cell * rows.cell_count:
            level = F.col("grade") * _LEVELS_PER_GRADE + F.pmod(
                F.hash("j"), F.lit(_LEVELS_PER_GRADE)
            )
            return materialize(
                column_counts.filter(F.col("grade") >= grade).select(
                    "j", level.alias("level")
                )
            )
    return None


def _compute_row_levels(cells: DataFrame) -> DataFrame:
    """Return one record per matrix row and level, with its suffix norm (``tail``) and an ``is_top`` flag.

    The other columns describe all the row's popular cells: their count (``length``), their norm (``reach``)
    and a 128-bit ``signature`` of their weights. The windows run over a row's levels, of which there are a
    few thousand at most, never over its cells.
    """
    value = F.col("v").cast("double")
    # Unlike the normalized weight, this ratio is bit-identical for all positive multiples of a row.
    signed_share = value * F.abs(value) / F.col("squares")
    level_stats = cells.groupBy("i", "level").agg(
        F.max("squares").alias("squares"),
        F.count("*").alias("cells"),
        F.sum(F.abs(signed_share)).alias("share"),
        F.bit_xor(F.xxhash64("j", signed_share)).alias("first_hash"),
        F.bit_xor(F.xxhash64(signed_share, "j")).alias("second_hash"),
    )
    suffix_window = Window.partitionBy("i").orderBy(F.desc("level"))
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def null_if_rare(name: str) -> Column:
        return F.when(F.col("level") != _RARE_LEVEL, F.col(name))

    hashes = [
        F.bit_xor(null_if_rare(name)).over(full_window).alias(name)
        for name in ("first_hash", "second_hash")
    ]
    return level_stats.select(
        "i",
        "level",
        "squares",
        F.sqrt(F.sum("share").over(suffix_window)).alias("tail"),
        (F.row_number().over(suffix_window) == 1).alias("is_top"),
        F.sqrt(
            F.coalesce(F.sum(null_if_rare("share")).over(full_window), F.lit(0.0))
        ).alias("reach"),
        F.sum(null_if_rare("cells")).over(full_window).alias("length"),
        (F.min("level").over(full_window) != _RARE_LEVEL).alias("only_popular"),
        F.struct(*hashes).alias("signature"),
    )


def _find_duplicate_rows(popular_rows: DataFrame) -> DataFrame:
    rows = popular_rows.select("i", "signature", "only_popular")
    representatives = materialize(
        rows.groupBy("signature").agg(F.min("i").alias("first"))
    )
    return skew_aware_join(rows, representatives, ["signature"]).drop("signature")
