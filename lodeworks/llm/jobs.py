"""Parquet-to-Parquet jobs for the corpus operators, which a scheduler can chain and retry independently.

Outputs are written atomically, and a job fails before doing any work if its output already exists.
"""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    secret_scan,
    threshold_search,
    url_filter,
    warc,
)
from lodeworks.sources.filesystem import require_path_available
from lodeworks.sources.stored import publish_table
from lodeworks.sources.workspace import temporary_tables


def _with_output_writer(step: Callable[..., DataFrame]) -> Callable[..., None]:
    """Wrap a step so that it writes its result to a new directory, given by the ``output`` keyword argument."""

    @functools.wraps(step)
    def job(spark: SparkSession, *, output: str, **options: object) -> None:
        require_path_available(spark, output)
        with temporary_tables():
            publish_table(step(spark, **options), output)

    return job


def train_languages(
    spark: SparkSession, labelled: str, model: str, units: int, steps: int
) -> None:
    """Train a language identification model on a ``text, lang`` table and save it."""
    require_path_available(spark, model)
    config = language_id.TrainingConfig(units=units, steps=steps)
    language_id.fit_language_model(spark.read.parquet(labelled), config).save(
        spark, model
    )


@_with_output_writer
def keep_languages(
    spark: SparkSession,
    documents: str,
    model: str,
    min_score: float,
    languages: Sequence[str] | None,
) -> DataFrame:
    """Filter documents by predicted language and minimum score, using a saved model."""
    language_model = language_id.LanguageModel.load(spark, model)
    return language_id.filter_by_language(
        spark.read.parquet(documents), language_model, min_score, languages
    )


@_with_output_writer
def drop_near_duplicates(
    spark: SparkSession, documents: str, shingle_words: int, threshold: float
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    similarity = near_duplicates.SimilarityConfig(shingle_words, threshold)
    return near_duplicates.drop_near_duplicates(
        spark.read.parquet(documents), similarity
    )


@_with_output_writer
def cut_repeats(spark: SparkSession, documents: str, min_bytes: int) -> DataFrame:
    """Deduplicate long passages, keeping only the first occurrence of each."""
    return repeated_passages.strip_repeats(spark.read.parquet(documents), min_bytes)


@_with_output_writer
def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, window: int, min_percent: float
) -> DataFrame:
    """Drop documents that overlap with a benchmark."""
    docs = spark.read.parquet(documents)
    benchmark_items = spark.read.parquet(benchmark)
    return decontamination.drop_contaminated(docs, benchmark_items, window, min_percent)


@_with_output_writer
def redact_secrets(spark: SparkSession, documents: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return secret_scan.redact_secrets(spark.read.parquet(documents))


@_with_output_writer
def redact_personal_data(
    spark: SparkSession, documents: str, examples: str | None
) -> DataFrame:
    """Replace personal data with a placeholder."""
    examples_df = spark.read.parquet(examples) if examples else None
    return personal_data.redact_personal_data(
        spark.read.parquet(documents), examples=examples_df
    )


@_with_output_writer
def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    scale: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Upsample and downsample documents to match a table of source weights."""
    return mixing.mix(
        spark.read.parquet(documents),
        spark.read.parquet(weights),
        scale,
        max_epochs,
        seed,
    )


@_with_output_writer
def judge_urls(
    spark: SparkSession, pages: str, rules: str, labelled: str | None
) -> DataFrame:
    """Classify pages by rule, falling back to a tree model trained on supplied labels or pseudo-labels."""
    model = url_filter.fit_url_model(spark.read.parquet(labelled)) if labelled else None
    return url_filter.filter_urls(
        spark.read.parquet(pages), spark.read.parquet(rules), model
    )


@_with_output_writer
def search(
    spark: SparkSession, queries: str, embeddings: str, k: int, scale: float
) -> DataFrame:
    """Find the top ``k`` embeddings for each query by quantised inner product."""
    vector = threshold_search.quantize(F.col("embedding"), scale).alias("vector")
    inputs = [
        spark.read.parquet(path).select("vec_id", vector)
        for path in (queries, embeddings)
    ]
    return threshold_search.top_inner_products(*inputs, k)


def archive(spark: SparkSession, pages: str, folder: str, date: str) -> None:
    """Write pages as a sharded WARC archive."""
    warc.write_warc(spark.read.parquet(pages), folder, warc.ArchiveLayout(date=date))


@_with_output_writer
def unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of a WARC archive and verify their digests."""
    return warc.read_warc(spark, folder)
