"""Column utilities, mostly for avoiding name collisions with the caller's columns."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.operators.joins import skew_aware_join

_MAX_ID = (1 << 63) - 1


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it no longer collides with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    The struct is wrapped in a generator expression so it is evaluated once, however often its fields are referenced.
    """
    struct_col = unique_column_name(df, "fields")
    packed_df = df.select("*", F.explode(F.array(struct_expr)).alias(struct_col))
    fields = packed_df.schema[struct_col].dataType.names
    return packed_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a materialized ``key, value`` lookup table and return the result and the value column's name.

    Skewed keys are split. Each row is packed into a struct during the join to avoid column name collisions.
    """
    value_col = unique_column_name(df, "value")
    packed_df = df.select(join_key.alias("key"), F.struct("*").alias("row"))
    joined_df = skew_aware_join(
        packed_df, lookup_df.toDF("key", "value"), ["key"], "left"
    )
    return joined_df.select("row.*", F.col("value").alias(value_col)), value_col


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark skips subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> list[Column]:
    """Return the non-null composite key ``doc, variant``, which distinguishes texts that share a ``doc_id``.

    The key sorts by ``doc_id``, nulls last. Duplicate rows have the same key. The variant is a 64-bit hash because
    it alone must distinguish all texts with a null id.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("variant"),
    ]


def join_document_column(
    docs: DataFrame, lookup_df: DataFrame, col_name: str, default: Column
) -> DataFrame:
    """Left join ``col_name`` onto the documents from a table with at most one row per :func:`document_key`.

    Both sides grow with the corpus, so this uses a sort-merge join rather than a broadcast join.
    """
    key_col = unique_column_name(docs, "key")
    lookup_col = unique_column_name(docs, "found")
    packed_df = lookup_df.select(
        F.struct("doc", "variant", col_name).alias(lookup_col)
    ).hint("merge")
    join_condition = [
        F.col(key_col)[field] == F.col(lookup_col)[field]
        for field in ("doc", "variant")
    ]
    joined_df = docs.withColumn(key_col, F.struct(*document_key())).join(
        packed_df, join_condition, "left"
    )
    return joined_df.withColumn(
        col_name, F.coalesce(F.col(lookup_col)[col_name], default)
    ).drop(key_col, lookup_col)
