"""Reports that run each operator on a full table in a data directory, with one row per input row or match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    secret_scan,
    spans,
    threshold_search,
    url_filter,
    warc,
)
from lodeworks.sources.tables import read_table, create_local_table
from lodeworks.sources.workspace import new_scratch_path

# Data mix settings: source weights (assigned round-robin), size relative to the corpus, and the epoch limit.
WEIGHT_CYCLE = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share 80% of their four-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=4, threshold=0.8)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), MIX_SCALE, MAX_EPOCHS
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and return each page's record metadata.

    Without ``output``, the archive is temporary and lasts for the lifetime of the application.
    """
    archive_dir = output or new_scratch_path(spark, "archive")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_warc(spark, archive_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    annotated = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return annotated.select(
        "doc_id", *_span_summary(F.col("secrets"), secret_scan.KNOWN_FORMATS)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on all but the 25% marked ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a tree model trained on pseudo-labels."""
    rules = create_local_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = url_filter.filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantizing to steps of 1/64."""
    quantized = threshold_search.quantize(F.col("embedding"), scale=64)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    return threshold_search.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating 100-byte substrings removes from each document, keeping first occurrences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.annotate_repeats(docs, min_bytes=100).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        spans.total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the benchmark items it matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) detected in each document."""
    annotated = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return annotated.select(
        "doc_id", *_span_summary(F.col("personal_data"), personal_data.KNOWN_FORMATS)
    )


def _span_summary(
    detected_spans: Column, detectors: Sequence[spans.Detector]
) -> list[Column]:
    """Build summary columns: a count per known format, a digest of those formats' spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(detected_spans, lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in detectors]
    return [
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(spans.format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        spans.format_spans(detected_spans).alias("spans"),
    ]
