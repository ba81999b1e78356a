"""DuckDB reference SQL for the index queries."""

from lodeworks.plans.inputs_sql import LOG_CTE, RECORD_COLUMNS

INDEX_KEY_SIZES = f"""WITH {LOG_CTE},
postings AS (
    SELECT unnest(['debug_level', 'timestamp', 'download_id', 'retrieval_stage']) AS field_name,
        unnest([debug_level, strftime(logged_at, '%Y-%m-%dT%H:%M:%SZ'), download_id, retrieval_stage])
            AS field_value,
        row({RECORD_COLUMNS}) AS record
    FROM records
)
SELECT field_name, field_value, count(*) AS records, count(DISTINCT record) AS distinct_records
FROM postings GROUP BY field_name, field_value"""

WATCHED_CLIENT_MENTIONS = f"""WITH {LOG_CTE}
SELECT line_id, {RECORD_COLUMNS} FROM mentions WHERE download_id = 'crawler-22'"""

RECORDS_BY_SECOND = f"""WITH {LOG_CTE}
SELECT logged_at, list_sort(list(struct_pack(debug_level, download_id, retrieval_stage, rest))) AS records,
    count(*) AS n_records
FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM records) GROUP BY logged_at"""

KEYED_PREVIEW = f"""WITH {LOG_CTE}
SELECT line_id, download_id AS index_key, {RECORD_COLUMNS} FROM records ORDER BY line_id LIMIT 10"""

CLIENT_POSTINGS = f"WITH {LOG_CTE} SELECT download_id AS index_key, line_id, {RECORD_COLUMNS} FROM records"

DISTINCT_CLIENT_POSTINGS = f"""WITH {LOG_CTE}
SELECT DISTINCT download_id AS index_key, {RECORD_COLUMNS} FROM records"""
