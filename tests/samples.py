"""Sample log and catalog data for tests. All lines are synthetic, and some are intentionally malformed."""

from tests.support import API, log_line


def _success_line(time, client, url):
    return log_line(
        time, client, f"Successful request. URL: {url}", "api_client.rb", "INFO"
    )


def _failure_line(time, client, url):
    return log_line(
        time, client, f"Failed request. URL: {url}", "api_client.rb", "WARN"
    )


_ISSUES_LINE = _success_line(
    "2017-03-23T10:00:01+00:00", "crawler-22", f"{API}ann/alpha/issues?n=1"
)

LOG = [
    _ISSUES_LINE,
    _ISSUES_LINE,
    _failure_line(
        "2017-03-23T10:15:00+00:00", "crawler-13", f"{API}ann/alpha?page=2, Status: 403"
    ),
    _failure_line(
        "2017-03-23T11:00:00+00:00", "crawler-13", f"{API}bob/beta, Status: 404"
    ),
    log_line(
        "2017-03-23T11:30:00+00:00", "crawler-22", "Repo bob/beta exists", level="DEBUG"
    ),
    _success_line(
        "2017-03-23T12:00:00+02:00", "crawler-22", "https://api.forge.example/users/ann"
    ),
    log_line(
        "2017-03-23T23:59:59Z",
        "crawler-7",
        "Failed to load Repo cy/gamma",
        "retriever.rb",
        "ERROR",
    ),
    log_line(
        "2017-03-24T00:00:00+00:00",
        "crawler-7",
        "Added Repository cy/gamma",
        level="DEBUG",
    ),
    log_line("2017-03-24T00:05:00+00:00", "crawler-22", "Unknown Repo", level="DEBUG"),
    _failure_line("yesterday", "crawler-13", f"{API}ann/alpha"),
    "WARN, 2017-03-24T01:00:00+00:00, crawler-7 -- no stage separator",
    "stack trace line",
    "",
]


def catalog_line(
    entry_id, repo, language="C", parent="NULL", updated="2016-01-01 00:00:00"
):
    """Build a well-formed catalog line."""
    return f"{entry_id},{API}{repo},10,name,{language},2012-01-01 00:00:00,{parent},0,{updated}"


CATALOG = [
    "id,url,owner_id,name,language,created_at,forked_from,deleted,updated_at",
    catalog_line(1, "ann/alpha", "Scala"),
    catalog_line(2, "bob/beta", "Java", parent=1),
    catalog_line(3, "cy/gamma", "") + ",extra",
    catalog_line(4, "dee/delta"),
    catalog_line(5, ""),
    "6,short,row",
    catalog_line(7, "eve/eps", "Go", updated="0000-00-00 00:00:00"),
]
