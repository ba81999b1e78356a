"""Mixing sources to target weights by capped water-filling, with built-in functions only.

All planning is done on the sizes of the documents. Their texts are read twice and, unless there are too many
sources to broadcast a row for each, never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_if
from lodeworks.llm.columns import join_lookup
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.text import build_vocabulary
from lodeworks.sources.sizing import repartition_scan
from lodeworks.sources.workspace import materialize, stored_result

MAX_EPOCHS = 2.0

# A source is cut into 2 ** _SLICE_BITS slices by the leading bits of its documents' draws.
_SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")).cast(
        "bigint"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source, weight``: the sources by code point, null last, with the weights of the cycle in turn."""
    numbered = build_vocabulary(docs.select(_source_key().alias("word")))
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        F.when(F.col("word") != "null", F.substr("word", F.lit(2))).alias("source"),
        weights[F.col("number") % len(cycle)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, repeats`` for every row of ``doc_id, source, text``.

    The sources share ``scale`` times the words of the corpus in proportion to ``weights`` (``source, weight``).
    A ``target`` stops at ``max_epochs`` times its source's size, and the excess is shared out again until none
    is above. If all sources reach their cap, the mix stays below its budget.

    Every document gets the whole epochs of its source. For the fraction, whole documents are taken in a seeded
    order for as long as that brings the source closer to its target, so it ends within half a document of it.

    A null source is a source like any other. One without a positive weight gets nothing; repeated weights add
    up. A null text has size 0. Repeated rows each count, and rows that share an id are taken together.
    """
    sizes = _document_sizes(docs)
    quotas = _compute_quotas(sizes, weights, scale, max_epochs, seed)
    quota = F.col("quota")
    return skew_aware_join(sizes, quotas, ["key"]).select(
        "doc_id",
        "source",
        "size",
        "quota.source_size",
        "quota.target",
        _repeat_count(quota, seed).alias("repeats"),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Every row as often as :func:`plan_mix` repeats it, with the number of its ``epoch`` from 1."""
    planned, quota = join_lookup(
        docs,
        _source_key(),
        _compute_quotas(_document_sizes(docs), weights, scale, max_epochs, seed),
    )
    repeats = _repeat_count(F.col(quota), seed)
    return (
        planned.filter(repeats > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), repeats)))
        .drop(quota)
    )


def water_fill(sources: DataFrame, budget: float) -> DataFrame:
    """Add to rows with a ``weight`` and a ``cap`` their ``target``: a share of the budget, within the cap.

    Each round clamps the rows that the current level overfills, and spreads the rest of the budget over the
    others. A round is one aggregate, however many rows there are.
    """
    level, clamped = 0.0, -1
    while True:
        is_clamped = F.col("weight") * level >= F.col("cap")
        now_clamped, spent, open_weight = sources.agg(
            F.count_if(is_clamped),
            sum_if(is_clamped, "cap"),
            sum_if(~is_clamped, "weight"),
        ).first()
        if now_clamped == clamped or not open_weight:
            return sources.withColumn("target", F.least("cap", F.col("weight") * level))
        level = max(level, (budget - spent) / open_weight)
        clamped = now_clamped


def _document_sizes(docs: DataFrame) -> DataFrame:
    texts = repartition_scan(docs.select("doc_id", "source", "text"), "doc_id")
    size = word_count(F.col("text")).alias("size")
    return materialize(
        texts.select("doc_id", "source", _source_key().alias("key"), size)
    )


@stored_result
def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int
) -> DataFrame:
    """``key, quota``: each source's size, target, whole epochs, and the last draw that gets one more."""
    if scale < 0 or max_epochs <= 0:
        raise ValueError(
            "the scale must not be negative, and max_epochs must be positive"
        )
    given = (
        weights.filter("weight > 0")
        .groupBy(_source_key().alias("key"))
        .agg(F.sum("weight").alias("weight"))
    )
    totals = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(given, "key", "left")
    )
    weight = F.coalesce("weight", F.lit(0)).cast("double")
    cap = F.col("source_size") * float(max_epochs)
    sources = materialize(totals.withColumns({"weight": weight, "cap": cap}))
    filled = water_fill(
        sources, scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    targets = materialize(filled.withColumns({"epochs": epochs, "rest": rest}))
    last_draws = _find_sampling_cutoffs(
        sizes.select("key", "size", _sampling_hash(seed).alias("draw")),
        targets.select("key", "rest"),
    )
    quota = F.struct("source_size", "target", "epochs", "last_draw")
    return targets.join(last_draws, "key", "left").select("key", quota.alias("quota"))


def _find_sampling_cutoffs(draws: DataFrame, rests: DataFrame) -> DataFrame:
    """``key, last_draw``: up to which draw the documents of a source add up closest to its ``rest``.

    A running total over the slices finds the one in which the rest is reached. Only that slice is then
    totalled document by document, so no task sees more than a sliver of a large source.
    """
    sliced = draws.withColumn("slice", F.shiftright("draw", 63 - _SLICE_BITS))
    slices = sliced.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("key").orderBy("slice")) - F.col(
        "size"
    )
    missing = (
        slices.withColumn("before", before)
        .join(rests, "key")
        .selectExpr("key", "slice", "size", "rest - before AS missing")
    )
    deciding = materialize(
        missing.filter("missing > 0 AND missing <= size").drop("size")
    )

    in_slice = skew_aware_join(sliced, deciding, ["key", "slice"])
    steps = in_slice.groupBy("key", "slice", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    middle = (
        F.sum("size").over(Window.partitionBy("key").orderBy("draw"))
        - F.col("size") / 2
    )
    before_slice = F.shiftleft("slice", 63 - _SLICE_BITS) - 1
    reach = F.when(middle <= F.col("missing"), F.col("draw")).otherwise(before_slice)
    return (
        steps.withColumn("reach", reach)
        .groupBy("key")
        .agg(F.max("reach").alias("last_draw"))
    )


def _repeat_count(quota: Column, seed: int) -> Column:
    return quota["epochs"] + F.when(
        _sampling_hash(seed) <= quota["last_draw"], 1
    ).otherwise(0)


def _sampling_hash(seed: int) -> Column:
    """63 bits that depend only on the seed and the document's id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def _source_key() -> Column:
    """A join key that is never null, and sorts like the sources with null last."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
