"""Tests that sketch estimates match exact results within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from lodeworks.functions.times import utc_date
from lodeworks.operators import sketches
from lodeworks.plans import corpus, inputs, logs
from tests.support import rows


def assert_frequent(estimates, exact_counts, min_support, error):
    total = sum(exact_counts.values())
    assert {
        item for item, count in exact_counts.items() if count >= min_support * total
    } <= {row[0] for row in estimates}
    for item, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[item] >= (min_support - error) * total
        assert abs(estimate - exact_counts[item]) <= error * total


def test_approx_top_repos_within_error_bounds(spark, data_dir):
    exact_counts = dict(rows(logs.repo_activity(spark, data_dir), "repo", "mentions"))
    assert_frequent(
        rows(logs.approx_top_repos(spark, data_dir)), exact_counts, 0.005, 0.001
    )


def test_approx_frequent_word_pairs_within_error_bounds(spark, data_dir):
    exact_counts = dict(rows(corpus.anchored_pair_counts(spark, data_dir)))
    assert_frequent(
        rows(corpus.approx_frequent_word_pairs(spark, data_dir)),
        exact_counts,
        0.001,
        0.0002,
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_col = F.expr(
        "CASE WHEN id < 3000 THEN 'early' WHEN id % 3 = 0 THEN 'spread' WHEN id % 7 > 0 THEN string(id) END"
    )
    items_df = spark.range(0, 60_000, numPartitions=6).select(item_col.alias("item"))
    estimates = rows(
        sketches.find_frequent_items(items_df, "item", share=0.05, error=0.02)
    )
    assert [row[0] for row in estimates] == ["early", "spread"]
    assert_frequent(
        estimates, dict(rows(items_df.dropna().groupBy("item").count())), 0.05, 0.02
    )
    assert (
        rows(
            sketches.find_frequent_items(
                items_df.filter("item = 'none'"), "item", share=0.05, error=0.02
            )
        )
        == []
    )


def test_distinct_repos_per_day_and_overall(spark, data_dir):
    mentions_df = inputs.read_mentions(spark, data_dir).dropna(subset=["repo"])
    period_col = F.explode(F.array(utc_date("logged_at").cast("string"), F.lit("all")))
    grouped = mentions_df.withColumn("period", period_col).groupBy(
        "download_id", "period"
    )
    exact_counts_df = grouped.agg(F.count("*"), F.count_distinct("repo"))
    assert rows(logs.approx_distinct_repos(spark, data_dir)) == rows(exact_counts_df)


def test_saturated_sketch_stays_within_tolerance_and_ignores_duplicates(spark):
    mentions_df = spark.range(100_000).selectExpr(
        "'c' AS download_id",
        "timestamp_seconds(id * 2) AS logged_at",
        "string(id) AS repo",
    )

    def estimate_cardinality(df):
        merged_df = sketches.merge_repo_sketches(
            sketches.build_daily_repo_sketches(df), "download_id"
        )
        return sketches.estimate_distinct_repos(merged_df).first().repos

    duplicated_df = mentions_df.union(mentions_df).repartition(5)
    assert (
        estimate_cardinality(mentions_df)
        == estimate_cardinality(duplicated_df)
        == pytest.approx(100_000, rel=0.05)
    )
