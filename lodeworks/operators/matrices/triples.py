"""Parse raw ``row<TAB>column<TAB>value`` lines into matrix cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.aggregates import sum_if, sum_or_zero
from lodeworks.operators.columns import with_columns_no_pushdown
from lodeworks.operators.matrices.algebra import drop_zero_cells

_EMPTY_LINE = "empty_line"
_TRIPLE_PATTERN = r"\A[+-]?\d+\t[+-]?\d+\t[+-]?\d+(?:\t|\z)"


def parse_triples(lines: DataFrame) -> DataFrame:
    """Add ``i, j, v`` to every line, and a rejection ``reason`` to invalid lines."""
    line = F.col("line")
    split_lines = lines.withColumns(
        {"fields": F.split(line, "\t", 4), "shaped": line.rlike(_TRIPLE_PATTERN)}
    )
    i, j, v = (F.get("fields", index).try_cast("bigint") for index in range(3))
    reason = (
        F.when(line.isNull() | (line == ""), _EMPTY_LINE)
        .when(F.size("fields") < 3, "too_few_fields")
        .when(~F.col("shaped"), "not_an_integer")
        .when(i.isNull() | j.isNull() | v.isNull(), "beyond_64_bits")
        .when((i < 0) | (j < 0), "negative_index")
    )
    return with_columns_no_pushdown(split_lines, i=i, j=j, v=v, reason=reason).drop(
        "fields", "shaped"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return ``line, reason`` for non-empty lines that are not valid triples."""
    return (
        parse_triples(lines)
        .filter(F.col("reason") != _EMPTY_LINE)
        .select("line", "reason")
    )


def parse_matrix_cells(lines: DataFrame, size: int | None = None) -> DataFrame:
    """Parse raw lines into cells, deduplicating positions by keeping the maximum value.

    Malformed lines are skipped. If ``size`` is given, an index at or above it fails the job.
    """
    triples = parse_triples(lines).filter(F.col("reason").isNull())
    if size is not None:
        error_message = F.format_string(
            f"position (%d, %d) is outside a matrix of size {size}", "i", "j"
        )
        triples = triples.withColumn(
            "v",
            F.when(F.greatest("i", "j") < size, F.col("v")).otherwise(
                F.raise_error(error_message)
            ),
        )
    return drop_zero_cells(triples.groupBy("i", "j").agg(F.max("v").alias("v")))


def validate_matrix(lines: DataFrame, size: int) -> DataFrame:
    """Return a one-row data quality report on malformed lines, duplicate positions and out-of-bounds cells."""
    reason = F.col("reason")
    larger_index = F.greatest("i", "j")
    is_valid = reason.isNull()
    is_nonzero_cell = is_valid & (F.col("v") != 0)
    position_stats = (
        parse_triples(lines)
        .groupBy(
            reason,
            F.when(is_valid, F.col("i")).alias("i"),
            F.when(is_valid, F.col("j")).alias("j"),
        )
        .agg(
            F.count("*").alias("n"), F.min("v").alias("smallest"), F.max("v").alias("v")
        )
    )
    return position_stats.agg(
        sum_or_zero("n").alias("n_lines"),
        sum_if(reason == _EMPTY_LINE, "n").alias("empty_lines"),
        sum_if(is_valid, "n").alias("good_lines"),
        sum_if(reason != _EMPTY_LINE, "n").alias("bad_lines"),
        F.count_if(is_valid & (F.col("n") > 1)).alias("repeated_positions"),
        F.count_if(is_valid & (F.col("smallest") != F.col("v"))).alias(
            "conflicting_positions"
        ),
        F.count_if(is_valid & ~is_nonzero_cell).alias("zero_positions"),
        F.count_if(is_nonzero_cell).alias("cells"),
        F.count_if(is_nonzero_cell & (larger_index >= size)).alias("outside_cells"),
        F.max(F.when(is_nonzero_cell, larger_index)).alias("max_index"),
    )
