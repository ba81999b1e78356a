"""DuckDB SQL reference implementations of the catalog queries."""

from lodeworks.plans.inputs_sql import (
    CATALOG_CTE,
    ENTRY_COLUMNS,
    LOG_CTE,
    RECORD_COLUMNS,
    catalog_entries_cte,
)

_ALL_EXPORTS = "(SELECT NULL::DATE AS file_date, line FROM repo_catalog UNION ALL FROM repo_catalog_delta)"

LATEST_VERSIONS = f"""WITH {catalog_entries_cte(_ALL_EXPORTS)}
SELECT {ENTRY_COLUMNS}, file_date FROM entries
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, file_date DESC NULLS LAST, line DESC) = 1"""

CATALOGUED_MENTIONS = f"""WITH {LOG_CTE}, {CATALOG_CTE}
SELECT repo, {ENTRY_COLUMNS}, line_id, {RECORD_COLUMNS} FROM entries JOIN mentions USING (repo)"""

CATALOG_COVERAGE = f"""WITH {LOG_CTE}, {CATALOG_CTE},
listed AS (SELECT repo, count(*) AS n FROM entries WHERE repo IS NOT NULL GROUP BY repo),
crawled AS (SELECT repo, count(*) AS n FROM mentions WHERE repo IS NOT NULL GROUP BY repo)
SELECT repo, coalesce(listed.n, 0) AS entries, coalesce(crawled.n, 0) AS mentions,
    CASE WHEN crawled.n IS NULL THEN 'catalog_only'
        WHEN listed.n IS NULL THEN 'log_only' ELSE 'both' END AS coverage
FROM listed FULL JOIN crawled USING (repo)"""

LANGUAGE_ACTIVITY = f"""WITH {LOG_CTE}, {CATALOG_CTE}
SELECT language, count(DISTINCT entry_no) AS entries,
    count(DISTINCT entry_no) FILTER (line_id IS NOT NULL) AS crawled_entries,
    count(line_id) AS joined, count(*) FILTER (failed) AS joined_failed,
    count(DISTINCT download_id) AS clients
FROM (SELECT *, row_number() OVER () AS entry_no FROM entries) LEFT JOIN mentions USING (repo)
GROUP BY language"""

FORK_FAMILY_ACTIVITY = f"""WITH RECURSIVE {LOG_CTE}, {CATALOG_CTE},
kept AS (
    SELECT id, nullif(forked_from, 'NULL') AS parent, repo FROM entries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, line DESC) = 1
),
family AS (
    SELECT id AS root_id, id, repo, 0::BIGINT AS depth FROM kept
    WHERE parent IS NULL OR parent NOT IN (SELECT id FROM kept)
    UNION ALL
    SELECT root_id, kept.id, kept.repo, depth + 1 FROM family JOIN kept ON kept.parent = family.id
)
SELECT root_id, count(DISTINCT id) AS members, max(depth) AS max_depth, count(DISTINCT line_id) AS mentions
FROM family LEFT JOIN mentions USING (repo) GROUP BY root_id"""

MENTIONS_WITH_VERSIONS = f"""WITH {LOG_CTE}, {catalog_entries_cte(_ALL_EXPORTS)},
winners AS (
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY file_date DESC NULLS LAST, line DESC) = 1
),
versions AS (
    SELECT *, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS valid_to
    FROM winners
)
SELECT line_id, logged_at, repo, id, owner_id, name, language, forked_from, deleted, valid_from, valid_to
FROM mentions JOIN versions USING (repo)
WHERE coalesce(valid_from <= logged_at, true) AND coalesce(logged_at < valid_to, true)"""
