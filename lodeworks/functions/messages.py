"""Column expressions that identify requests, failures and repository mentions in crawler log records.

All matching is literal and case-sensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodeworks.functions.strings import (
    substring_after,
    substring_before,
    contains_any,
    null_if_empty,
)

DEFAULT_HOST = "forge.example"

# Literal strings the crawler writes to its log.
WARNING_LEVEL = "WARN"
API_STAGE = "api_client.rb"
FAILED_REQUEST = "Failed request"
FAILED = "Failed"
REPO_WORD = "Repo"
REPO_PATH = "repos"


def has_url() -> Column:
    """Return whether the message contains an HTTP or HTTPS URL."""
    return contains_any(F.col("rest"), "https://", "http://")


def is_warning() -> Column:
    """Return whether the record was logged at warning level."""
    return F.col("debug_level") == WARNING_LEVEL


def is_request() -> Column:
    """Return whether the record is an HTTP request made by the API stage."""
    return (F.col("retrieval_stage") == API_STAGE) & has_url()


def is_failed_request() -> Column:
    """Return whether the record is a failed HTTP request."""
    return is_request() & F.col("rest").contains(FAILED_REQUEST)


def reports_failure() -> Column:
    """Return whether the message reports a failure of any kind, in any stage."""
    return F.col("rest").contains(FAILED)


def has_repo_word() -> Column:
    """Return whether the message contains either repository keyword; broader than :func:`is_mention`."""
    return contains_any(F.col("rest"), REPO_PATH, REPO_WORD)


def is_mention(host: str = DEFAULT_HOST) -> Column:
    """Return whether the message mentions a repository, by API URL on ``host`` or by the ``Repo`` keyword."""
    has_repo_url = F.col("rest").contains(f"{host}/{REPO_PATH}") & has_url()
    return has_repo_url | F.col("rest").contains(REPO_WORD)


def request_counters() -> list[Column]:
    """Return the ``requests`` and ``failures`` count aggregates for log records."""
    return [
        F.count_if(is_request()).alias("requests"),
        F.count_if(is_failed_request()).alias("failures"),
    ]


def mention_counters() -> list[Column]:
    """Return the ``mentions`` and ``failed`` count aggregates for repository mentions."""
    return [
        F.count("*").alias("mentions"),
        F.count_if(reports_failure()).alias("failed"),
    ]


def repo_key(text: Column, host: str = DEFAULT_HOST) -> Column:
    """Extract the ``owner/name`` repository key from the text, or null if there is none.

    For an API URL, use the first two path segments after ``repos/``. Otherwise, use the word
    after ``Repo``, or the first word if ``Repo`` does not appear as a standalone word.
    """
    marker = f"{host}/{REPO_PATH}/"
    path = substring_before(
        substring_before(substring_after(text, marker), "?"), marker
    )
    key_from_url = F.substring_index(F.rtrim(path, F.lit("/")), "/", 2)
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    key_from_text = substring_before(
        F.coalesce(substring_after(padded, f" {REPO_WORD} "), text), " "
    )
    return null_if_empty(
        F.when(text.contains(marker), key_from_url).otherwise(key_from_text)
    )
