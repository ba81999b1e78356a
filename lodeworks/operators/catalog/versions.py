"""Deduplicate repositories to their latest version and upsert daily exports into a stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodeworks.operators.catalog.exports import (
    ENTRY_FIELDS,
    ENTRY_SCHEMA,
    parse_catalog,
    filter_valid_entries,
)
from lodeworks.operators.ranking import first_per_group
from lodeworks.sources.stored import MergedTable


def get_latest_versions(entries: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest entry per id, ordering by ``updated_at``, ``tiebreakers`` and ``line`` descending.

    This is a total order, so the result does not depend on merge order or on repeated merges.
    """
    order_by = [
        F.desc_nulls_last(name) for name in ("updated_at", *tiebreakers, "line")
    ]
    return first_per_group(entries, ["id"], order_by)


class CurrentCatalog:
    """A stored table with the latest version of each repository id.

    A stale version never overwrites a newer one, so merges are idempotent and order-independent.
    Each merge is atomic and can be safely retried if interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{ENTRY_SCHEMA}, file_date date, line string"
        self._table = MergedTable(
            spark, path, schema, lambda df: get_latest_versions(df, "file_date")
        )

    def merge(self, lines: DataFrame) -> None:
        """Parse and upsert raw catalog lines. A missing ``file_date`` is treated as the earliest delivery."""
        if "file_date" not in lines.columns:
            lines = lines.withColumn("file_date", F.lit(None).cast("date"))
        versions = filter_valid_entries(parse_catalog(lines)).select(
            *ENTRY_FIELDS, "file_date", "line"
        )
        self._table.add(self._table.next_batch(), versions)

    def read(self) -> DataFrame:
        """Return one row per id, including the ``file_date`` of its source export."""
        return self._table.read().drop("line")
