"""Sum aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(column)))


def sum_each(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]
