"""Parse raw crawler log lines into typed records, requests and repository mentions.

The line format is ``LEVEL, time, client -- stage: message``. Input DataFrames hold it in a ``line`` column;
other columns, such as a line number, are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.functions import messages
from lodeworks.functions.messages import DEFAULT_HOST
from lodeworks.functions.strings import substring_before, contains_any, skip_bytes
from lodeworks.functions.times import parse_instant, utc_date
from lodeworks.operators.columns import with_columns_no_pushdown
from lodeworks.sources.stored import QUARANTINE

RECORD_FIELDS = ("debug_level", "logged_at", "download_id", "retrieval_stage", "rest")
RECORD_SCHEMA = "debug_level string, logged_at timestamp, download_id string, retrieval_stage string, rest string"

RECORDS_SINK = "records"

# Rejection reasons for invalid lines.
EMPTY_LINE = "empty_line"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"

# Each of the first three fields is delimited by either a comma or dashes; a colon ends the stage.
_COMMA = ", "
_DASHES = " -- "
_COLON = ": "

_LEADING_FIELDS = ("level_piece", "time_piece", "client_piece")


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop null and zero-length lines. Whitespace-only lines are kept."""
    return lines.filter(F.col("line") != "")


def filter_lines_containing(lines: DataFrame, *substrings: str) -> DataFrame:
    """Return the lines that contain any of the substrings.

    A field can only contain a substring if its line does. Catalyst cannot infer that, so a selective query
    avoids most of the parsing by pre-filtering the raw lines.
    """
    return lines.filter(contains_any(F.col("line"), *substrings))


def with_log_fields(lines: DataFrame) -> DataFrame:
    """Add the five record fields to every line. Missing fields and invalid timestamps are null."""
    level, time, client, stage, tail = map(
        F.col, (*_LEADING_FIELDS, "stage_piece", "tail")
    )
    return with_columns_no_pushdown(
        _split_leading_fields(lines).withColumn(
            "stage_piece", substring_before(tail, _COLON)
        ),
        debug_level=level,
        logged_at=parse_instant(time),
        download_id=client,
        retrieval_stage=stage,
        rest=skip_bytes(tail, F.octet_length(stage) + len(_COLON)),
    ).select(*lines.columns, *RECORD_FIELDS)


def is_valid_record() -> Column:
    """Check whether a parsed line has all five fields and a valid timestamp."""
    return F.col("rest").isNotNull() & F.col("logged_at").isNotNull()


def rejection_reason() -> Column:
    """Return the rejection reason for a line parsed by :func:`with_log_fields`, or null if it is valid."""
    return (
        F.when(F.col("line").isNull() | (F.col("line") == ""), EMPTY_LINE)
        .when(F.col("rest").isNull(), TOO_FEW_FIELDS)
        .when(F.col("logged_at").isNull(), BAD_TIME)
    )


def parse_logs_lenient(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line, keeping any fields that can be extracted from malformed lines."""
    return with_log_fields(drop_empty_lines(lines)).drop("line")


def parse_logs(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line, setting all five fields to null for malformed lines."""
    return _nullify_malformed(parse_logs_lenient(lines))


def filter_valid_logs(logs: DataFrame) -> DataFrame:
    """Return the valid rows of a parsed log."""
    return logs.filter(is_valid_record())


def parse_log_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records, dropping invalid lines."""
    return filter_valid_logs(parse_logs_lenient(lines))


def parse_log_requests(lines: DataFrame) -> DataFrame:
    """Parse only the raw lines that may be requests, then apply :func:`filter_http_requests`."""
    return filter_http_requests(
        parse_log_records(filter_lines_containing(lines, messages.API_STAGE))
    )


def parse_log_failures(lines: DataFrame) -> DataFrame:
    """Parse only the raw lines that may be failures, then apply :func:`filter_failed_requests`."""
    return filter_failed_requests(
        parse_log_records(filter_lines_containing(lines, messages.FAILED_REQUEST))
    )


def parse_log_mentions(lines: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Parse only the raw lines that may mention a repository, then apply :func:`extract_repo_mentions`."""
    return extract_repo_mentions(
        parse_log_records(
            filter_lines_containing(lines, messages.REPO_PATH, messages.REPO_WORD)
        ),
        host,
    )


def route_log_lines(lines: DataFrame) -> DataFrame:
    """Assign every non-empty line a ``sink``: records or quarantine.

    Valid records have their five fields and a UTC ``log_date``. Malformed lines keep their raw ``line`` and get
    a ``reason`` instead. Keeping both in one DataFrame allows writing them in a single pass and commit.
    """
    parsed = with_log_fields(drop_empty_lines(lines)).withColumns(
        {
            "reason": rejection_reason(),
            "line": F.when(~is_valid_record(), F.col("line")),
            "sink": F.when(is_valid_record(), RECORDS_SINK).otherwise(QUARANTINE),
        }
    )
    return _nullify_malformed(parsed).withColumn("log_date", utc_date("logged_at"))


def filter_by_field(records: DataFrame, field: str, value: object) -> DataFrame:
    """Return the records where ``field``, which must be one of the five record fields, equals ``value``."""
    if field not in RECORD_FIELDS:
        raise ValueError(f"{field!r} is not one of {', '.join(RECORD_FIELDS)}")
    return records.filter(F.col(field) == value)


def filter_http_requests(records: DataFrame) -> DataFrame:
    """Return the records that are HTTP requests."""
    return records.filter(messages.is_request())


def filter_failed_requests(records: DataFrame) -> DataFrame:
    """Return the records that are failed HTTP requests."""
    return records.filter(messages.is_failed_request())


def with_repo_key(df: DataFrame, column: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Add ``repo``, the repository key extracted from a message or URL column."""
    return with_columns_no_pushdown(df, repo=messages.repo_key(F.col(column), host))


def extract_repo_mentions(records: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Return the records that mention a repository, with its key in ``repo`` if one can be extracted."""
    return with_repo_key(records.filter(messages.is_mention(host)), "rest", host)


def with_mentioned_repo(records: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Add ``repo`` to all records, leaving it null for those that do not mention a repository."""
    key = messages.repo_key(F.col("rest"), host)
    return with_columns_no_pushdown(
        records, repo=F.when(messages.is_mention(host), key)
    )


def drop_null_repos(mentions: DataFrame) -> DataFrame:
    """Drop rows with a null ``repo``."""
    return mentions.filter(F.col("repo").isNotNull())


def _split_leading_fields(lines: DataFrame) -> DataFrame:
    """Add the three fields before the stage and the remaining ``tail``, which is null if there are too few fields.

    Each split uses two literal searches, which is much faster than one regular expression.
    """
    tail = F.col("tail")
    to_comma = F.col("to_comma")
    field_length = F.octet_length("piece")
    delimiter_length = F.when(
        field_length < F.octet_length(to_comma), len(_DASHES)
    ).otherwise(len(_COMMA))
    before_comma = substring_before(tail, _COMMA)
    before_delimiter = substring_before(to_comma, _DASHES)
    after_delimiter = skip_bytes(tail, field_length + delimiter_length)

    parsed = lines.withColumn("tail", F.col("line"))
    for name in _LEADING_FIELDS:
        parsed = (
            parsed.withColumn("to_comma", before_comma)
            .withColumn("piece", before_delimiter)
            .withColumns({name: F.col("piece"), "tail": after_delimiter})
        )
    return parsed


def _nullify_malformed(parsed: DataFrame) -> DataFrame:
    is_valid = is_valid_record()
    return parsed.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in RECORD_FIELDS}
    )
