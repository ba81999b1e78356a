"""Readers and writers for line-oriented text files: raw input, feature CSV and TSV results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.sources.filesystem import publishing
from lodeworks.sources.sizing import repartition_scan


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files into a ``line`` column, one row per line."""
    return repartition_scan(spark.read.text(path).toDF("line"))


def read_lines_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a ``line_id`` that sorts by file name, then position in the file."""
    line_id = F.struct(file_split_key(), F.monotonically_increasing_id())
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("line")
    )


def file_split_key() -> Column:
    """Return a struct of each row's file path and split offset, which sorts splits in input order."""
    return F.struct("_metadata.file_path", "_metadata.file_block_start")


def read_feature_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header row and infer the schema.

    ``multiline`` allows line breaks inside quoted fields, but makes files unsplittable (one task per file).
    """
    return spark.read.csv(
        path, header=True, inferSchema=True, escape='"', multiLine=multiline
    )


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_tsv`, failing on any malformed line."""
    return spark.read.csv(path, schema=schema, sep="\t", quote="", mode="FAILFAST")


def sort_by_key(
    df: DataFrame, keys: Sequence[str], across_files: bool = True
) -> DataFrame:
    """Sort a DataFrame for export, either globally or within partitions to avoid a shuffle."""
    return df.orderBy(*keys) if across_files else df.sortWithinPartitions(*keys)


def write_tsv(df: DataFrame, path: str) -> None:
    """Atomically write a DataFrame as TSV. Columns must be non-null. Doubles keep their full precision."""
    lines_df = df.select(
        F.concat_ws("\t", *[F.col(name).cast("string") for name in df.columns])
    )
    with publishing(df.sparkSession, path) as staging_path:
        lines_df.write.text(staging_path)


def write_pair_counts(
    counts_df: DataFrame, path: str, across_files: bool = False
) -> None:
    """Write ``pair<TAB>count`` lines sorted by pair within each file, or globally if ``across_files`` is set."""
    write_tsv(sort_by_key(counts_df.select("pair", "n"), ["pair"], across_files), path)


def read_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read pair counts written by :func:`write_pair_counts`."""
    return read_tsv(spark, path, "pair string, n bigint")


def write_matrix(
    cells_df: DataFrame, path: str, value: str = "v", ordered: bool = False
) -> None:
    """Write ``row<TAB>column<TAB>value`` lines, sorted numerically by row and column if ``ordered`` is set."""
    triples_df = cells_df.select("i", "j", value)
    write_tsv(sort_by_key(triples_df, ["i", "j"]) if ordered else triples_df, path)


def read_written_matrix(
    spark: SparkSession, path: str, value: str = "v bigint"
) -> DataFrame:
    """Read a matrix written by :func:`write_matrix`. The data needs no further cleaning."""
    return read_tsv(spark, path, f"i bigint, j bigint, {value}")
