"""Tests for skew-aware joins and graph operators."""

import random

import pytest
from pyspark.sql import functions as F

from lodeworks.operators.graphs import connected_components, find_roots
from lodeworks.operators.joins import find_hot_keys, join_lookups, tiled_join
from lodeworks.sources.tables import create_local_table
from tests import brute_force
from tests.support import rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_regular_join(spark, how):
    left_keys = (
        ["busy"] * 60 + ["left only"] * 50 + [None] * 50 + ["a", "b", "b", "wide"]
    )
    right_keys = ["busy"] * 40 + ["wide"] * 70 + [None] * 5 + ["b", "b", "c"]
    left_df = create_local_table(
        spark, [(key, i // 2) for i, key in enumerate(left_keys)], "key string, x int"
    )
    right_df = create_local_table(
        spark, [(key, i // 2) for i, key in enumerate(right_keys)], "key string, y int"
    )
    assert rows(tiled_join(left_df, right_df, ["key"], how, smallest_tile=10)) == rows(
        left_df.join(right_df, "key", how)
    )
    assert rows(tiled_join(left_df.limit(0), right_df, ["key"], how)) == []


def test_tiled_joins_can_be_chained(spark):
    skewed_df = spark.range(300).selectExpr("if(id < 9, id, 0) AS key", "id")
    keys_df = spark.range(9).toDF("key")
    joined_df = tiled_join(skewed_df, keys_df, ["key"], smallest_tile=10)
    assert rows(tiled_join(joined_df, keys_df, ["key"], smallest_tile=10)) == rows(
        skewed_df
    )


def test_tiled_join_handles_hot_key_with_unhashable_columns(spark):
    skewed_df = spark.range(300).selectExpr(
        "0L AS key", "id", "array(struct(map('id', id) AS tags)) AS extra"
    )
    joined_df = tiled_join(
        skewed_df, spark.range(1).toDF("key"), ["key"], smallest_tile=10
    )
    assert rows(joined_df.selectExpr("id", "extra[0].tags['id']")) == [
        (i, i) for i in range(300)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_joins_with_hot_keys_preserve_row_count(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS a", "if(id % 3 = 1, 7, id) AS b"
    )
    lookup_df = spark.range(90_000).selectExpr("id", "2 * id")
    joined_df = join_lookups(
        skewed_df,
        (lookup_df.toDF("a", "of_a"), ["a"]),
        (lookup_df.toDF("b", "of_b"), ["b"]),
    )
    assert rows(
        joined_df.selectExpr("count(*)", "count_if(of_a = 2 * a AND of_b = 2 * b)")
    ) == [(90_000, 90_000)]


def test_tiled_join_balances_partitions_when_both_sides_are_skewed(spark):
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = tiled_join(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), ["key"]
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 1000 + 2000
    assert max(partition_sizes) < 2.5 * sum(partition_sizes) / 8


def test_collects_only_hot_keys(spark):
    key_sizes_df = spark.range(10_000).selectExpr(
        "id AS key", "if(id < 2, 5000, 1) AS work"
    )
    hot_keys, total = find_hot_keys(key_sizes_df)
    assert (sorted(hot_keys), total) == ([(0, 5000), (1, 5000)], 19_998)
    assert find_hot_keys(key_sizes_df.filter("work = 0")) == ([], 0)


def test_tiled_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 600_000, numPartitions=24).selectExpr(
        "id div 600000 AS key"
    )
    joined_df = tiled_join(duplicates_df, spark.range(1).toDF("key"), ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_find_roots_handles_deep_chain_star_and_cycles(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    parents = {0: None, **{node: node - 1 for node in range(1, 40)}}
    parents |= {100: 999, **dict.fromkeys(range(101, 130), 100)}
    parents |= {200: 200, 201: 200, 300: 301, 301: 302, 302: 300, 303: 302}
    roots_df = find_roots(
        create_local_table(spark, parents.items(), "node bigint, parent bigint")
    )
    expected = [(node, 0, node) for node in range(40)] + [
        (node, 100, int(node > 100)) for node in range(100, 130)
    ]
    assert rows(roots_df, "node", "root", "depth") == expected


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(100)] + [
        (200, node) for node in range(200, 260)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_table(spark, edges, "i bigint, j bigint")
    )
    assert rows(components_df) == sorted(
        (node, min(group)) for node, group in expected.items() if node > min(group)
    )
