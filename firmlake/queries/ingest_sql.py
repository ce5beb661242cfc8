"""DuckDB SQL for the ingestion queries that do not require ZIP extraction."""

from firmlake.queries.common_sql import RESOLVED_REQUESTS

DATED_FOLDER = """
    replace(replace(s3_directory, 'STARTDATE', strftime(run_date, '%Y-%m-%d')), 'START_ENDPOINT', source_month)
    || CASE WHEN s3_directory = '' OR s3_directory LIKE '%/' THEN '' ELSE '/' END
"""

ARCHIVE_MANIFEST = f"""
    SELECT request_id, archive_path IS NOT NULL AS dataset_known, source_month, archive_path,
           CASE WHEN archive_path IS NOT NULL
                THEN bucket_name || '/' || {DATED_FOLDER} || tap_stream_id || page || '.csv' END AS bronze_path
    FROM {RESOLVED_REQUESTS}
"""

ARCHIVE_COMPLETENESS = f"""
    SELECT source_month, tap_stream_id AS dataset,
           count(DISTINCT page) AS pages_requested,
           count(DISTINCT page) FILTER (published_at IS NULL) AS pages_missing,
           min(page) FILTER (published_at IS NULL) AS first_missing_page,
           CASE WHEN count(published_at) = count(*) THEN max(published_at) END AS complete_at
    FROM {RESOLVED_REQUESTS} LEFT JOIN source_archives USING (archive_path)
    WHERE archive_path IS NOT NULL
    GROUP BY ALL
"""

ARCHIVE_FETCH = f"""
    WITH tries AS (
        SELECT request_id, archive_path, unnest([1, 2, 3, 4]) AS attempt_no
        FROM {RESOLVED_REQUESTS} WHERE archive_path IS NOT NULL
    ), answers AS (
        SELECT request_id, attempt_no, zip_bytes,
               CASE WHEN fault.request_id IS NOT NULL AND http_status IS DISTINCT FROM 200 THEN http_status
                    WHEN zip_bytes IS NULL THEN 404 ELSE 200 END AS status
        FROM tries
        LEFT JOIN download_faults AS fault USING (request_id, attempt_no)
        LEFT JOIN source_archives USING (archive_path)
    ), last_answers AS (
        SELECT * FROM answers WHERE attempt_no = 4 OR status NOT IN (500, 502, 504)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt_no) = 1
    )
    SELECT request_id,
           CASE WHEN attempt_no IS NULL THEN 'unknown_dataset'
                WHEN status = 200 THEN 'ok' ELSE 'failed' END AS outcome,
           coalesce(attempt_no, 0)::INTEGER AS attempts,
           status AS final_status,
           CASE WHEN status = 200 THEN octet_length(zip_bytes) END AS size_bytes,
           CASE WHEN status = 200 THEN sha256(zip_bytes) END AS sha256
    FROM extract_requests LEFT JOIN last_answers USING (request_id)
"""
