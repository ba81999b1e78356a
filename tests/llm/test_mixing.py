import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodeworks.llm import mixing
from lodeworks.sources.tables import create_local_table
from tests.support import rows


def make_corpus(spark, data):
    return create_local_table(spark, data, "doc_id bigint, source string, text string")


def weights(spark, data):
    return create_local_table(spark, data, "source string, weight double")


def test_water_fill_redistributes_excess_within_source_caps(spark):
    sources_df = create_local_table(
        spark,
        [(3.0, 10.0), (2.0, 44.0), (1.0, 500.0), (2.0, 500.0)],
        "weight double, cap double",
    )
    assert rows(mixing.water_fill(sources_df, 144), "target") == [
        (10,),
        (30,),
        (44,),
        (60,),
    ]
    assert rows(mixing.water_fill(sources_df, 5000), "target") == rows(
        sources_df, "cap"
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus(
        spark, [(0, source, "") for source in ["é", None, "b", "B", "", "null", "b"]]
    )
    expected = {"": 3, "B": 1, "b": 2, "null": 3, "é": 1, None: 2}
    assert dict(mixing.assign_cyclic_weights(docs_df, [3, 1, 2]).collect()) == expected


def test_source_sizes_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    sources = ["hot"] * 20_000 + ["small"] * 20 + [None] * 5000 + ["unwanted"] * 10
    data = [
        (doc_id, source, "w\t " * rng.randint(0, 20))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_corpus(spark, [*data, (-1, "blank", None)])
    weights_df = weights(
        spark,
        [("hot", 5.0), ("small", 3.0), (None, 1.0), ("blank", 1.0), ("absent", 9.0)],
    )
    plan_df = mixing.plan_mix(docs_df, weights_df, scale=1.5)
    totals = (
        plan_df.groupBy("source", "source_size", "target")
        .agg(F.sum(F.col("size") * F.col("repeats")))
        .collect()
    )

    sizes, targets = (
        {row.source: row[name] for row in totals} for name in ("source_size", "target")
    )
    assert sum(sizes.values()) == sum(len(text.split()) for _, _, text in data)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert (targets["small"], targets["unwanted"], targets["blank"]) == (
        2 * sizes["small"],
        0,
        0,
    )
    assert targets["hot"] == pytest.approx(5 * targets[None])
    assert all(
        abs(sampled_size - target) <= 10 for _, _, target, sampled_size in totals
    )

    repeats = dict(plan_df.select("doc_id", "repeats").collect())
    assert set(repeats.values()) == {0, 1, 2}
    mixed_df = mixing.mix(docs_df.repartition(3), weights_df, scale=1.5)
    assert Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id")) == Counter(repeats)


def test_mix_handles_column_name_collisions_and_duplicates_without_python_udfs(
    spark, no_broadcast
):
    docs_df = make_corpus(
        spark, [(1, None, "a b"), (1, None, "a b"), (None, None, "c")]
    )
    conflicting_df = docs_df.withColumns(
        {"key": F.lit("k"), "quota": F.lit("q"), "epoch": F.lit("old")}
    )
    mixed_df = mixing.mix(conflicting_df, weights(spark, [(None, 1.0)]), scale=2)
    assert rows(mixed_df, "text", "key", "quota", "epoch") == sorted(
        (text, "k", "q", epoch) for text in ("a b", "a b", "c") for epoch in (1, 2)
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_mix_splits_skewed_source_across_partitions_and_preserves_extra_columns(
    spark, no_broadcast
):
    extra_columns = ["id AS tile_row", "id AS `a.b`", "map('id', id) AS tags"]
    docs_df = spark.range(150_001).selectExpr(
        "id AS doc_id",
        "if(id > 0, 'hot', 'rare') AS source",
        "'w' AS text",
        *extra_columns,
    )
    mixed_df = mixing.mix(docs_df, weights(spark, [("hot", 1.0)]))
    preserved_df = mixed_df.filter(
        "doc_id = tile_row AND doc_id = `a.b` AND doc_id = tags['id']"
    )
    partition_sizes = [
        count
        for _, count in preserved_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == docs_df.count()
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_empty_corpus_produces_empty_mix_plan(spark):
    docs_df = make_corpus(spark, [])
    assert (
        rows(mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, [1]))) == []
    )
