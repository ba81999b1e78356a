"""DuckDB reference SQL for the crawl log queries."""

from lodeworks.plans.inputs_sql import LOG_CTE, RECORD_COLUMNS

LOG_RECORDS = f"WITH {LOG_CTE} SELECT line_id, {RECORD_COLUMNS} FROM records"

PARSED_LINES = f"""WITH {LOG_CTE}
SELECT line_id, {RECORD_COLUMNS}
FROM crawl_log LEFT JOIN records USING (line_id) WHERE crawl_log.line <> ''"""

LENIENT_PARSED_LINES = (
    f"WITH {LOG_CTE} SELECT line_id, {RECORD_COLUMNS} FROM parsed WHERE line <> ''"
)

DELIVERY_QUALITY = f"""WITH {LOG_CTE},
judged AS (
    SELECT *, logged_at IS NOT NULL AND rest IS NOT NULL AS good,
        line_id > min(line_id) OVER (PARTITION BY line) AS seen_before
    FROM parsed
)
SELECT machine, file_date, count(*) AS n_lines,
    count(*) FILTER (coalesce(line, '') = '') AS empty_lines,
    count(*) FILTER (line <> '' AND rest IS NULL) AS short_lines,
    count(*) FILTER (rest IS NOT NULL AND logged_at IS NULL) AS bad_times,
    count(*) FILTER (good) AS records,
    count(*) FILTER (good AND logged_at::DATE < file_date) AS late_records,
    count(*) FILTER (good AND seen_before) AS repeated_records
FROM judged GROUP BY machine, file_date"""

REPO_MENTIONS = f"WITH {LOG_CTE} SELECT line_id, logged_at, download_id, retrieval_stage, repo FROM mentions"

HTTP_REQUESTS = f"{LOG_RECORDS} WHERE is_request"

FAILED_REQUESTS = f"{LOG_RECORDS} WHERE is_failure"

LINE_COUNT = "SELECT count(*) AS n FROM crawl_log WHERE line <> ''"

WARNING_COUNT = (
    f"WITH {LOG_CTE} SELECT count(*) AS n FROM records WHERE debug_level = 'WARN'"
)

API_COUNT = f"WITH {LOG_CTE} SELECT count(*) AS n FROM records WHERE retrieval_stage = 'api_client.rb'"

API_REPO_COUNT = f"{API_COUNT} AND regexp_matches(rest, 'Repo|repos')"

LEVEL_STAGE_COUNTS = f"""WITH {LOG_CTE}
SELECT debug_level, retrieval_stage, count(*) AS records,
    count(*) FILTER (regexp_matches(rest, 'Repo|repos')) AS repo_records,
    count(*) / sum(count(*)) OVER (PARTITION BY retrieval_stage) AS stage_share
FROM records GROUP BY debug_level, retrieval_stage"""

HOURLY_ACTIVITY = f"WITH {LOG_CTE} SELECT hour(logged_at)::INT AS hour, count(*) AS n FROM records GROUP BY 1"

CLIENT_REQUEST_COUNTS = f"""WITH {LOG_CTE}
SELECT download_id, count(*) AS requests, count(*) FILTER (is_failure) AS failures,
    failures / requests AS failure_rate
FROM records WHERE is_request GROUP BY download_id"""

TOP_CLIENT = f"""WITH {LOG_CTE}
SELECT download_id, count(*) AS n FROM records WHERE is_request
GROUP BY 1 ORDER BY n DESC, download_id LIMIT 1"""

TOP_FAILING_CLIENT = f"""WITH {LOG_CTE}
SELECT download_id, count(*) AS n FROM records WHERE is_failure
GROUP BY 1 ORDER BY n DESC, download_id LIMIT 1"""

TOP_REPO = f"""WITH {LOG_CTE}
SELECT repo, count(*) AS n FROM mentions WHERE repo IS NOT NULL GROUP BY repo ORDER BY n DESC, repo LIMIT 1"""

TOP_REPOS_PER_DAY = f"""WITH {LOG_CTE},
daily AS (SELECT logged_at::DATE AS log_date, repo, count(*) AS n
    FROM mentions WHERE repo IS NOT NULL GROUP BY 1, 2)
SELECT today.log_date,
    (row_number() OVER (PARTITION BY today.log_date ORDER BY today.n DESC, today.repo))::INT AS place,
    today.repo, today.n AS mentions, coalesce(yesterday.n, 0) AS previous_mentions
FROM daily today
LEFT JOIN daily yesterday ON yesterday.repo = today.repo AND yesterday.log_date = today.log_date - 1
QUALIFY place <= 10"""

REPO_ACTIVITY = f"""WITH {LOG_CTE}
SELECT repo, count(*) AS mentions, count(*) FILTER (failed) AS failed, count(DISTINCT download_id) AS clients,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM mentions WHERE repo IS NOT NULL GROUP BY repo"""

WATCHED_CLIENT_REPOS = f"""WITH {LOG_CTE}
SELECT count(DISTINCT repo) AS n FROM mentions WHERE download_id = 'crawler-22'"""

CLIENT_DISTINCT_REPOS = f"""WITH {LOG_CTE}
SELECT download_id, count(*) AS mentions, count(DISTINCT repo) AS repos,
    count(DISTINCT repo) FILTER (clients = 1) AS sole_repos
FROM (SELECT *, count(DISTINCT download_id) OVER (PARTITION BY repo) AS clients FROM mentions)
GROUP BY download_id"""

CLIENT_SESSIONS = f"""WITH {LOG_CTE},
paused AS (
    SELECT *, epoch(logged_at - lag(logged_at) OVER (PARTITION BY download_id ORDER BY logged_at)) AS pause
    FROM records
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY download_id ORDER BY logged_at) AS session_no
    FROM paused
)
SELECT download_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS records,
    count(*) FILTER (is_request) AS requests, count(*) FILTER (is_failure) AS failures,
    count(DISTINCT repo) AS repos
FROM numbered GROUP BY download_id, session_no"""

FAILURE_RECOVERY = f"""WITH {LOG_CTE},
failures AS (SELECT line_id, repo, logged_at AS failed_at
    FROM mentions WHERE is_failure AND repo IS NOT NULL),
successes AS (SELECT DISTINCT repo, logged_at AS recovered_at
    FROM mentions WHERE is_request AND NOT is_failure)
SELECT line_id, failures.repo, failed_at, recovered_at,
    epoch(recovered_at - failed_at)::BIGINT AS wait_seconds
FROM failures ASOF LEFT JOIN successes ON failures.repo = successes.repo AND failed_at < recovered_at"""

CLIENT_SIMILARITY = f"""WITH {LOG_CTE},
visits AS (SELECT download_id, repo, count(*) AS n
    FROM mentions WHERE repo IS NOT NULL GROUP BY 1, 2),
normed AS (SELECT *, sqrt(sum(n * n) OVER (PARTITION BY download_id)) AS norm FROM visits),
pairs AS (
    SELECT a.download_id, b.download_id AS other_id, sum(a.n * b.n) / (a.norm * b.norm) AS cosine,
        count(*) AS shared_repos
    FROM normed a JOIN normed b ON a.repo = b.repo AND a.download_id <> b.download_id
    GROUP BY a.download_id, b.download_id, a.norm, b.norm
)
SELECT download_id,
    (row_number() OVER (PARTITION BY download_id ORDER BY round(cosine, 9) DESC, other_id))::INT AS place,
    other_id, cosine, shared_repos
FROM pairs QUALIFY place <= 5"""

MESSAGE_WORD_PAIRS = f"""WITH {LOG_CTE},
tokenized AS (SELECT retrieval_stage, regexp_extract_all(rest, '[A-Za-z0-9]+') AS tokens FROM records),
pairs AS (
    SELECT retrieval_stage, lower(unnest(tokens[:-2]) || ' ' || unnest(tokens[2:])) AS pair
    FROM tokenized WHERE len(tokens) > 1
)
SELECT retrieval_stage,
    (row_number() OVER (PARTITION BY retrieval_stage ORDER BY count(*) DESC, pair))::INT AS place,
    pair, count(*) AS n
FROM pairs GROUP BY retrieval_stage, pair QUALIFY place <= 20"""

OUTAGES = f"""WITH {LOG_CTE},
slotted AS (SELECT *, time_bucket(INTERVAL 10 MINUTES, logged_at) AS slot FROM records WHERE is_request),
down AS (
    SELECT slot, slot - to_minutes(10 * row_number() OVER (ORDER BY slot)) AS run FROM slotted GROUP BY slot
    HAVING 2 * count(*) FILTER (is_failure) >= count(*) AND count(DISTINCT download_id) FILTER (is_failure) >= 3
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTES AS ended_at, count(*) AS requests,
    count(*) FILTER (is_failure) AS failures, count(DISTINCT download_id) FILTER (is_failure) AS clients,
    count(DISTINCT repo) FILTER (is_failure) AS repos
FROM slotted JOIN down USING (slot) GROUP BY run"""
