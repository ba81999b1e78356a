"""End-to-end tests for the corpus CLI with Parquet input and output. The password and all addresses are fake."""

import random

import pytest

from lodeworks.llm.cli import main
from lodeworks.sources.tables import create_local_table
from tests.llm.corpus import generate_text
from tests.support import rows


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a function that writes rows to a named Parquet dataset and returns its path."""

    def write_table(name, data, schema):
        create_local_table(spark, data, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def run(tmp_path):
    """Provide a function that runs a CLI command, asserts that it succeeds, and returns its output path."""

    def run_command(name, *inputs, options=""):
        assert main([name, *inputs, f"{tmp_path}/{name}", *options.split()]) == 0
        return f"{tmp_path}/{name}"

    return run_command


def test_keep_languages_filters_with_saved_model(spark, stored, run):
    rng = random.Random(0)
    docs_path = stored(
        "docs",
        [(generate_text(rng, 60, lang), lang) for lang in ["en", "de"] * 9],
        "text string, lang string",
    )
    model_path = run("train-languages", docs_path, options="--steps 60")
    filtered_path = run(
        "keep-languages", docs_path, model_path, options="--languages de"
    )
    assert rows(spark.read.parquet(filtered_path), "lang") == [("de",)] * 9


def test_cleaning_commands_can_be_chained(spark, stored, run):
    texts = [
        "a long opening, one",
        "A long opening, one",
        "a long opening, two",
        "The answer",
    ]
    texts += ["password=made-up-for-the-test", "jo@mail.example"]
    path = stored(
        "docs",
        [(*row, "web") for row in enumerate(texts)],
        "doc_id bigint, text string, source string",
    )
    path = run(
        "cut-repeats", run("drop-near-duplicates", path), options="--min-bytes 12"
    )
    path = run(
        "decontaminate",
        path,
        stored("items", [(0, "the answer")], "item_id bigint, text string"),
    )
    path = run("redact-personal-data", run("redact-secrets", path))
    path = run(
        "mix",
        path,
        stored("weights", [("web", 1.0)], "source string, weight double"),
        options="--scale 2",
    )
    expected = [(0, texts[0]), (2, "two"), (4, "<SECRET>"), (5, "<PERSONAL>")]
    assert rows(spark.read.parquet(path), "doc_id", "text") == sorted(expected * 2)


def test_url_rules_are_applied_and_archive_round_trips(spark, stored, run):
    pages = [(1, "http://a.test/", "é"), (2, "http://b.test/", None)]
    pages_path = stored("pages", pages, "page_id bigint, url string, html string")
    rules = [("test", "/", "allow"), ("b.test", "/", "block")]
    verdicts_path = run(
        "judge-urls",
        pages_path,
        stored("rules", rules, "host string, path string, verdict string"),
    )
    assert rows(spark.read.parquet(verdicts_path), "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]
    records_df = spark.read.parquet(run("unpack", run("archive", verdicts_path)))
    assert rows(records_df, "page_id", "payload") == [(1, "é".encode()), (2, b"")]


def test_search_writes_results_and_does_not_overwrite_output(spark, stored, run):
    vectors_path = stored(
        "vectors",
        [(0, [1.0]), (1, [0.5]), (2, [-1.0])],
        "vec_id bigint, embedding array<float>",
    )
    results_path = run("search", vectors_path, vectors_path, options="-k 1 --scale 2")
    assert main(["search", vectors_path, vectors_path, results_path]) == 1
    assert rows(spark.read.parquet(results_path)) == [
        (0, 1, 1, 2),
        (1, 1, 0, 2),
        (2, 1, 1, -2),
    ]
