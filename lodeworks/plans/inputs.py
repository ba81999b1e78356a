"""Readers that load and clean the query inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.operators import text
from lodeworks.operators.catalog.exports import catalog_entries
from lodeworks.operators.clustering import features
from lodeworks.operators.clustering.centroids import Centroids, load_centroid_sets
from lodeworks.operators.logs import parsing
from lodeworks.operators.matrices.triples import parse_matrix_cells
from lodeworks.sources.sizing import repartition_scan
from lodeworks.sources.tables import read_table
from lodeworks.sources.workspace import materialize

FEATURES = ("f0", "f1", "f2", "f3")
EMBEDDING_DIM = 64
MAIN_START_SET = "main"
WATCHED_CLIENT = "crawler-22"


def read_raw_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of raw lines with enough partitions to parse it on all cores."""
    return repartition_scan(read_table(spark, data_dir, table_name))


def read_delivered_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl log lines with their source ``machine`` and ``file_date``."""
    return repartition_scan(read_table(spark, data_dir, "crawl_log"), "line_id")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``line_id`` and ``line`` columns of the crawl log."""
    return read_delivered_log_lines(spark, data_dir).select("line_id", "line")


def records(
    spark: SparkSession, data_dir: str, containing: str | None = None
) -> DataFrame:
    """Read well-formed log records, optionally filtered to lines with the substring ``containing``."""
    lines = read_log_lines(spark, data_dir)
    return parsing.parse_log_records(
        parsing.filter_lines_containing(lines, containing) if containing else lines
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log records for HTTP requests."""
    return parsing.parse_log_requests(read_log_lines(spark, data_dir))


def read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log records that mention a repository, with their repository keys."""
    return parsing.parse_log_mentions(read_log_lines(spark, data_dir))


def read_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog entries with their repository keys."""
    return catalog_entries(read_raw_lines(spark, data_dir, "repo_catalog"))


def read_tokenized_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and tokenize the corpus sentences."""
    return text.tokenize(
        text.parse_sentences(read_raw_lines(spark, data_dir, "sentence_lines"))
    )


def cells(
    spark: SparkSession, data_dir: str, table_name: str = "matrix_lines"
) -> DataFrame:
    """Parse a matrix's cells once and materialize them for operators that read them repeatedly."""
    return materialize(parse_matrix_cells(read_raw_lines(spark, data_dir, table_name)))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid measurements as ``point_id, label, features``."""
    return features.assemble_features(
        read_table(spark, data_dir, "measurements"), FEATURES
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid embeddings as ``vec_id, features``."""
    return features.array_to_features(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIM
    )


def read_initial_centroid_sets(
    spark: SparkSession, data_dir: str
) -> dict[str, Centroids]:
    """Read all initial centroid sets, keyed by name."""
    centroids_df = read_table(spark, data_dir, "start_centroids")
    return load_centroid_sets(
        features.assemble_features(centroids_df, FEATURES), "start_set"
    )


def start(spark: SparkSession, data_dir: str, name: str = MAIN_START_SET) -> Centroids:
    """Read the initial centroid set with the given name."""
    centroid_sets = read_initial_centroid_sets(spark, data_dir)
    if name not in centroid_sets:
        raise ValueError(f"there are no starting centroids named {name!r}")
    return centroid_sets[name]


def unpack_features() -> list[Column]:
    """Expand the ``features`` vector into one column per feature."""
    return [F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)]
