"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from firmlake.queries.common_sql import BRONZE_LINES, RESOLVED_REQUESTS, TYPED_PARTNERS

STREAM_PARTNERS_DISTINCT = f"SELECT DISTINCT * FROM ({TYPED_PARTNERS})"

STREAM_PARTNER_REGISTER = """
    SELECT cnpj, documento_socio, min(snapshot_date) AS first_seen, last_seen,
           max(codigo_qualificacao_socio) FILTER (snapshot_date = last_seen) AS latest_role
    FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY cnpj, documento_socio) AS last_seen FROM partners)
    WHERE cnpj IS NOT NULL AND documento_socio IS NOT NULL
    GROUP BY ALL
"""

STREAM_LANDING_MONITOR = f"""
    SELECT dataset, to_timestamp(floor(epoch_us(landed_at) / 3600000000) * 3600) AS hour_start,
           count(DISTINCT (snapshot_date, page)) AS file_count,
           count(*) AS line_count,
           sum(octet_length(raw_line))::BIGINT AS byte_count,
           count(*) FILTER (late) AS late_lines
    FROM {BRONZE_LINES}
    GROUP BY ALL
"""

STREAM_REQUEST_FULFILMENT = f"""
    SELECT request_id, archive_path, published_at,
           CASE WHEN published_at IS NULL THEN 'waiting'
                WHEN epoch_us(published_at) <= epoch_us(run_date + INTERVAL 6 HOUR) THEN 'on_time'
                ELSE 'late' END AS fulfilment
    FROM {RESOLVED_REQUESTS} LEFT JOIN source_archives USING (archive_path)
    WHERE archive_path IS NOT NULL
"""
