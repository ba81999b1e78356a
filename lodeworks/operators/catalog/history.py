"""Repository version history (SCD Type 2) and point-in-time joins with log records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodeworks.functions.times import DAY, HOUR, time_bucket
from lodeworks.operators.joins import skew_aware_join
from lodeworks.operators.logs.parsing import drop_null_repos
from lodeworks.operators.ranking import first_per_group
from lodeworks.sources.workspace import materialize, stored_result

_MIN_DAY = -(2**62)


def version_history(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by ``id`` and ``updated_at``, and add the validity interval ``valid_from, valid_to``.

    Duplicates are resolved by latest ``file_date``, then greatest ``line``. A null bound is open-ended. Timestamps
    are whole seconds, so each (id, day) window is bounded; a day's last version ends at the first one on a later day.
    """
    deduped_df = first_per_group(
        entries, ["id", "updated_at"], [F.desc_nulls_last("file_date"), F.desc("line")]
    )
    day = F.coalesce(time_bucket("updated_at", DAY), F.lit(_MIN_DAY))
    versions = materialize(deduped_df.drop("line").withColumn("day", day))
    days = versions.groupBy("id", "day").agg(F.min("updated_at").alias("first"))
    next_days = days.select(
        "id",
        "day",
        F.lead("first").over(Window.partitionBy("id").orderBy("day")).alias("next"),
    )
    next_same_day = F.lead("updated_at").over(
        Window.partitionBy("id", "day").orderBy("updated_at")
    )
    validity_cols = {
        "valid_from": F.col("updated_at"),
        "valid_to": F.coalesce(next_same_day, "next"),
    }
    return (
        versions.join(next_days, ["id", "day"])
        .withColumns(validity_cols)
        .drop("day", "next")
    )


@stored_result
def join_as_logged(mentions: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each mention to every version with the same ``repo`` that was valid at ``logged_at``.

    Versions are first joined to the hourly buckets in which their repository is mentioned. Each mention is then
    compared only with the versions valid in its hour, rather than the full history of a frequently updated repo.
    """
    mentions = materialize(
        drop_null_repos(mentions).withColumn("hour", time_bucket("logged_at", HOUR))
    )
    hours = mentions.groupBy("repo", "hour").agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )
    hourly_versions = skew_aware_join(
        materialize(hours), materialize(drop_null_repos(versions)), ["repo"]
    )
    hourly_versions = materialize(
        hourly_versions.filter(_is_valid_during("first", "last")).drop("first", "last")
    )
    joined_df = skew_aware_join(mentions, hourly_versions, ["repo", "hour"])
    return joined_df.filter(_is_valid_during("logged_at", "logged_at")).drop("hour")


def _is_valid_during(start_col: str, end_col: str) -> Column:
    return F.expr(f"(valid_from <= {end_col} AND valid_to > {start_col}) IS NOT FALSE")
