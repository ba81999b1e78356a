"""Training corpus pipeline: language filtering, deduplication, decontamination, redaction and source mixing.

Each stage takes the session, the previous stage's output and the data directory. Extra columns are passed through,
and empty input yields empty output. See the operators in ``lodeworks.llm`` for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    secret_scan,
)
from lodeworks.llm.columns import unique_column_name
from lodeworks.llm.queries import MAX_EPOCHS, MIX_SCALE, WEIGHT_CYCLE
from lodeworks.sources.tables import read_table
from lodeworks.sources.workspace import IterationState, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, uses an unsupported script or has no clear ``lang`` match."""
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in passages that match the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the redacted documents."""
    original_bytes_col = unique_column_name(docs, "bytes_before")
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_bytes_col, F.octet_length("text"))
    )
    n_chars = F.when(
        F.octet_length("text") != F.col(original_bytes_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_bytes_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each ``epoch`` in which it is sampled."""
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), MIX_SCALE, MAX_EPOCHS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        with temporary_tables():
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs
