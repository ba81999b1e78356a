"""Parse the raw lines of a catalog export into typed entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.functions.strings import null_if_empty
from lodeworks.functions.times import parse_utc
from lodeworks.operators.columns import with_columns_no_pushdown
from lodeworks.operators.logs.parsing import (
    TOO_FEW_FIELDS,
    drop_empty_lines,
    with_repo_key,
)
from lodeworks.sources.stored import QUARANTINE

# The fields of a catalog line, in order, with their types.
_FIELD_TYPES = {
    "id": "string",
    "url": "string",
    "owner_id": "string",
    "name": "string",
    "language": "string",
    "created_at": "timestamp",
    "forked_from": "string",
    "deleted": "string",
    "updated_at": "timestamp",
}
ENTRY_FIELDS = tuple(_FIELD_TYPES)
ENTRY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _FIELD_TYPES.items()
)
ENTRIES_SINK = "entries"

_TIMESTAMP_PATTERN = r"\A\d+-\d+-\d+ \d+:\d+:\d+"


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line of an unquoted catalog CSV into typed columns.

    An invalid line, such as a header, gets nine null fields and a ``reason``. Timestamps are validated by format
    only: exports write unknown timestamps as zeros, which parse to null without invalidating the entry.
    """
    raw = {name: F.get("fields", idx) for idx, name in enumerate(ENTRY_FIELDS)}
    has_timestamps = raw["created_at"].rlike(_TIMESTAMP_PATTERN) & raw[
        "updated_at"
    ].rlike(_TIMESTAMP_PATTERN)
    reason = (
        F.when(F.size("fields") < len(ENTRY_FIELDS), TOO_FEW_FIELDS)
        .when(raw["id"] == "", "no_id")
        .when(~has_timestamps, "no_time")
    )
    is_valid = F.col("reason").isNull()
    typed_cols = {
        name: F.when(is_valid, _parse_field(name, raw_value))
        for name, raw_value in raw.items()
    }
    split_df = drop_empty_lines(lines).withColumn(
        "fields", F.split("line", ",", len(ENTRY_FIELDS) + 1)
    )
    return (
        with_columns_no_pushdown(split_df, reason=reason)
        .withColumns(typed_cols)
        .drop("fields")
    )


def filter_valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def catalog_entries(lines: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Return the valid catalog entries, each with its raw ``line`` and the ``repo`` key extracted from its URL."""
    return with_repo_key(filter_valid_entries(parse_catalog(lines)), "url", host)


def route_catalog_lines(lines: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Assign each non-empty line a ``sink``: entries if valid, otherwise quarantine with its raw text and reason."""
    is_valid = F.col("reason").isNull()
    return with_repo_key(parse_catalog(lines), "url", host).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "sink": F.when(is_valid, ENTRIES_SINK).otherwise(QUARANTINE),
        }
    )


def _parse_field(name: str, raw_value: Column) -> Column:
    return (
        parse_utc(raw_value)
        if _FIELD_TYPES[name] == "timestamp"
        else null_if_empty(raw_value)
    )
