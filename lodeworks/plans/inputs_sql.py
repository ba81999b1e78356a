"""DuckDB common table expressions (CTEs) for the cleaned inputs."""

RECORD_COLUMNS = "debug_level, logged_at, download_id, retrieval_stage, rest"
ENTRY_COLUMNS = (
    "id, url, owner_id, name, language, created_at, forked_from, deleted, updated_at"
)


def repo_key_sql(column: str) -> str:
    """Build a SQL expression that extracts the repository key from a text column."""
    return rf"""nullif(CASE
        WHEN contains({column}, 'forge.example/repos/') THEN array_to_string(string_split(
            rtrim(string_split(string_split({column}, 'forge.example/repos/')[2], '?')[1], '/'), '/')[:2], '/')
        ELSE string_split({column}, ' ')[coalesce(list_position(string_split({column}, ' '), 'Repo'), 0) + 1]
    END, '')"""


def catalog_entries_cte(source: str) -> str:
    """Build the ``entries`` CTE, which parses catalog entries from the ``line`` column of a table or subquery."""
    strict_timestamp_regex = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"
    lenient_timestamp_regex = r"'^\d+-\d+-\d+ \d+:\d+:\d+'"
    return f"""
entries AS (
    SELECT * EXCLUDE (f),
        f[1] AS id, nullif(f[2], '') AS url, nullif(f[3], '') AS owner_id, nullif(f[4], '') AS name,
        nullif(f[5], '') AS language,
        CASE WHEN regexp_full_match(f[6], {strict_timestamp_regex}) THEN try_cast(f[6] AS TIMESTAMP) END AS created_at,
        nullif(f[7], '') AS forked_from, nullif(f[8], '') AS deleted,
        CASE WHEN regexp_full_match(f[9], {strict_timestamp_regex}) THEN try_cast(f[9] AS TIMESTAMP) END AS updated_at,
        {repo_key_sql("f[2]")} AS repo
    FROM (SELECT *, string_split(line, ',') AS f FROM {source})
    WHERE f[1] <> '' AND regexp_matches(f[6], {lenient_timestamp_regex}) AND regexp_matches(f[9], {lenient_timestamp_regex})
)"""


def matrix_cells_cte(source: str, name: str) -> str:
    """Build the ``<name>_triples`` (valid lines) and ``<name>`` (deduplicated nonzero cells) CTEs for a matrix."""
    return rf"""
{name}_triples AS (
    SELECT try_cast(f[1] AS BIGINT) AS i, try_cast(f[2] AS BIGINT) AS j, try_cast(f[3] AS BIGINT) AS v
    FROM (SELECT string_split(line, chr(9))[:3] AS f FROM {source})
    WHERE len(list_filter(f, lambda field: regexp_full_match(field, '[+-]?[0-9]+'))) = 3
        AND i >= 0 AND j >= 0 AND v IS NOT NULL
),
{name} AS (SELECT i, j, max(v) AS v FROM {name}_triples GROUP BY i, j HAVING max(v) <> 0)"""


LOG_CTE = rf"""
cut AS (
    SELECT *, string_split(
        regexp_replace(regexp_replace(regexp_replace(
            line, ', | -- ', chr(10)), ', | -- ', chr(10)), ', | -- ', chr(10)),
        chr(10)) AS piece
    FROM crawl_log
),
timed AS (
    SELECT *, regexp_extract(
        piece[2], '^(\d{{4}}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)$',
        ['clock', 'sign', 'hours', 'minutes']) AS stamp,
        60 * coalesce(try_cast(stamp['hours'] AS INT), 0)
            + coalesce(try_cast(stamp['minutes'] AS INT), 0) AS ahead
    FROM cut
),
parsed AS (
    SELECT line_id, machine, file_date, line,
        piece[1] AS debug_level,
        CASE WHEN ahead <= 18 * 60
            THEN try_cast(stamp.clock AS TIMESTAMP) - to_minutes(if(stamp.sign = '-', -ahead, ahead))
        END AS logged_at,
        piece[3] AS download_id,
        string_split(piece[4], ': ')[1] AS retrieval_stage,
        CASE WHEN contains(piece[4], ': ') THEN substr(piece[4], strpos(piece[4], ': ') + 2) END AS rest
    FROM timed
),
records AS (
    SELECT *,
        retrieval_stage = 'api_client.rb' AND regexp_matches(rest, 'https?://') AS is_request,
        is_request AND contains(rest, 'Failed request') AS is_failure,
        contains(rest, 'Repo')
            OR (contains(rest, 'forge.example/repos') AND regexp_matches(rest, 'https?://')) AS is_mention,
        CASE WHEN is_mention THEN {repo_key_sql("rest")} END AS repo
    FROM parsed
    WHERE logged_at IS NOT NULL AND rest IS NOT NULL
),
mentions AS (SELECT *, contains(rest, 'Failed') AS failed FROM records WHERE is_mention)"""

CATALOG_CTE = catalog_entries_cte("repo_catalog")

CORPUS_CTE = """
sentences AS (
    SELECT row_number() OVER () AS sentence, f[1] AS sentence_id,
        list_transform(regexp_extract_all(f[2], '[A-Za-z0-9]+'), lambda token: lower(token)) AS tokens
    FROM (SELECT string_split(line, chr(9)) AS f FROM sentence_lines)
    WHERE len(f) > 1
),
bigrams AS (
    SELECT word, next_word, count(*) AS n
    FROM (SELECT unnest(tokens[:-2]) AS word, unnest(tokens[2:]) AS next_word
        FROM sentences WHERE len(tokens) > 1)
    GROUP BY word, next_word
)"""

MATRIX_CTE = matrix_cells_cte("matrix_lines", "cells")

POINTS_CTE = """
points AS (
    SELECT * FROM measurements WHERE isfinite(f0) AND isfinite(f1) AND isfinite(f2) AND isfinite(f3)
)"""
