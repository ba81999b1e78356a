"""Projections that use a generator, and stay within generated code."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(table: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that later filters read instead of recomputing.

    Catalyst pushes a filter below a projection by copying the projection's expressions into it, so a
    parsed line would be parsed again for each test on its fields. The output of a generator is never
    copied, while filters on the other columns still reach the scan.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return table.select("*", F.inline(F.array(row)))


def unpivot_values(values: Mapping[str, Column]) -> Column:
    """A generator of one row ``name, value`` for each named value."""
    rows = [
        F.struct(F.lit(name).alias("name"), value.alias("value"))
        for name, value in values.items()
    ]
    return F.inline(F.array(*rows))
