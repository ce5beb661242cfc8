"""DuckDB SQL for the queries on the published table."""

from firmlake.queries.common_sql import LATEST_COMPANY_DATE, PROFILED_ROWS
from firmlake.queries.layers_sql import COMPANY_PROFILE

PREVIEW_LIMIT = f"{COMPANY_PROFILE} WHERE snapshot_date = {LATEST_COMPANY_DATE} ORDER BY ALL NULLS LAST LIMIT 40"

PUBLISH_PROFILE_TABLE = f"""
    SELECT snapshot_date,
           count(*) AS company_rows,
           sum(qtde_socios)::BIGINT AS partner_total,
           count(*) FILTER (flag_socio_estrangeiro) AS foreign_rows,
           count(*) FILTER (doc_alvo) AS target_rows
    FROM {PROFILED_ROWS}
    GROUP BY ALL
"""

QUERY_EXPORT = f"""
    SELECT cnpj, min(nullif(razao_social, '')) AS razao_social, qtde_socios, flag_socio_estrangeiro
    FROM {PROFILED_ROWS}
    WHERE snapshot_date = {LATEST_COMPANY_DATE}
    GROUP BY ALL
    HAVING bool_or(doc_alvo)
"""
