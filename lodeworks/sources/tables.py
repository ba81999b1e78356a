"""Read Parquet tables from a data directory and create small DataFrames from fitted models."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FEATURES_SCHEMA = "f0 double, f1 double, f2 double, f3 double"

SCHEMAS = {
    "crawl_log": "line_id bigint, machine string, file_date date, line string",
    "worker_log": "line_id bigint, machine string, file_date date, line string",
    "repo_catalog": "line string",
    "repo_catalog_delta": "file_date date, line string",
    "sentence_lines": "line string",
    "matrix_lines": "line string",
    "matrix_b_lines": "line string",
    "measurements": f"point_id bigint, {_FEATURES_SCHEMA}, label string",
    "measurement_feed": f"point_id bigint, file_date date, {_FEATURES_SCHEMA}",
    "start_centroids": f"start_set string, cluster_no bigint, {_FEATURES_SCHEMA}",
    "embeddings": "vec_id bigint, embedding array<float>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
