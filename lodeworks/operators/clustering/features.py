"""Convert feature tables to points: an id and ``features``, an ``array<double>`` of finite values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions.vectors import is_finite
from lodeworks.sources.stored import QUARANTINE

POINTS_SINK = "points"


def get_feature_columns(df: DataFrame, id_column: str) -> list[str]:
    """Return all column names except the id and the label, which is the last non-id column."""
    feature_columns = [name for name in df.columns if name != id_column][:-1]
    if not feature_columns:
        raise ValueError(
            "a feature table needs at least one feature before its label column"
        )
    return feature_columns


def has_finite_features(feature_columns: Sequence[str]) -> Column:
    """Return a predicate that is true when every feature column holds a finite number."""
    finite_checks = [
        F.coalesce(is_finite(_try_cast_double(name)), F.lit(False))
        for name in feature_columns
    ]
    return F.least(*finite_checks, F.lit(True))


def assemble_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Assemble the given columns into ``features``, keeping only rows where all values are finite."""
    points = df.filter(has_finite_features(feature_columns)).withColumn(
        "features", _to_feature_array(feature_columns)
    )
    return points.drop(*set(feature_columns) - {"features"})


def route_feature_rows(
    df: DataFrame, id_column: str, feature_columns: Sequence[str]
) -> DataFrame:
    """Tag each row with its ``sink``: points for valid rows, quarantine otherwise.

    Valid rows get a ``features`` array. Invalid rows are preserved as JSON in ``rejected``.
    """
    is_valid = has_finite_features(feature_columns)
    return df.select(
        id_column,
        F.when(is_valid, _to_feature_array(feature_columns)).alias("features"),
        F.when(~is_valid, F.to_json(F.struct("*"))).alias("rejected"),
        F.when(is_valid, POINTS_SINK).otherwise(QUARANTINE).alias("sink"),
    )


def array_to_features(df: DataFrame, column: str, width: int) -> DataFrame:
    """Convert an array column to ``features``, keeping rows with exactly ``width`` values, all finite."""
    renamed = df.withColumnRenamed(column, "features")
    vectors = renamed.withColumn("features", F.col("features").cast("array<double>"))
    # NaN sorts above every number, so checking the min and max catches any non-finite value.
    extremes_finite = is_finite(F.array_min("features")) & is_finite(
        F.array_max("features")
    )
    # For an absent value, array_contains returns null if the array contains a null, and false otherwise.
    has_no_nulls = F.array_contains("features", float("inf")).isNotNull()
    return vectors.filter(
        (F.size("features") == width) & extremes_finite & has_no_nulls
    )


def _to_feature_array(feature_columns: Sequence[str]) -> Column:
    return F.array(*map(_try_cast_double, feature_columns))


def _try_cast_double(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`").try_cast("double")
