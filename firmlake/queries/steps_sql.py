"""DuckDB SQL for the individual steps of the silver and gold jobs."""

from firmlake.queries.common_sql import (
    IS_FOREIGN,
    LATEST_COMPANY_DATE,
    PARTNER_SUMMARY,
    PROFILED_ROWS,
    RESOLVED_REQUESTS,
    ROLE_NUMBER,
    as_amount,
)
from firmlake.queries.ingest_sql import DATED_FOLDER
from firmlake.queries.layers_sql import SCAN_LATIN1_NAMED

_COMPANY = "snapshot_date, cnpj, cod_porte"
_PARTNER = "snapshot_date, cnpj, codigo_qualificacao_socio"
_JOINED = f"companies LEFT JOIN {PARTNER_SUMMARY} USING (snapshot_date, cnpj)"

SNAPSHOT_MONTH = f"SELECT request_id, run_date, source_month FROM {RESOLVED_REQUESTS}"
SNAPSHOT_PATHS = f"SELECT request_id, s3_directory, {DATED_FOLDER} AS folder FROM {RESOLVED_REQUESTS}"

CAPITAL_AS_STRING = f"SELECT snapshot_date, cnpj, capital_social AS capital_text FROM ({SCAN_LATIN1_NAMED})"
DECIMAL_COMMA_REPLACE = f"SELECT *, replace(capital_text, ',', '.') AS with_point FROM ({CAPITAL_AS_STRING})"
CAPITAL_TO_NUMBER = f"SELECT *, {as_amount('capital_text')} AS capital_social FROM ({CAPITAL_AS_STRING})"

PARQUET_OVERWRITE = f"""
    SELECT snapshot_date, * EXCLUDE (snapshot_date) FROM companies WHERE snapshot_date < {LATEST_COMPANY_DATE}
    UNION ALL
    SELECT DISTINCT snapshot_date, * EXCLUDE (snapshot_date) FROM companies WHERE snapshot_date = {LATEST_COMPANY_DATE}
"""
PARQUET_SCAN = """
    SELECT snapshot_date, * EXCLUDE (snapshot_date) FROM partners
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM partners)
"""

ROLE_CODE_COERCION = f"SELECT {_PARTNER}, {ROLE_NUMBER} AS role_number FROM partners"
PARTNER_FOREIGN_FLAG = (
    f"SELECT {_PARTNER}, {IS_FOREIGN} AS flag_socio_estrangeiro FROM partners"
)

DISTINCT_PARTNER_COUNT = (
    f"SELECT snapshot_date, cnpj, qtde_socios FROM {PARTNER_SUMMARY}"
)
ANY_FOREIGN_PARTNER = (
    f"SELECT snapshot_date, cnpj, flag_socio_estrangeiro FROM {PARTNER_SUMMARY}"
)

JOIN_PARTNER_COUNTS = f"SELECT {_COMPANY}, qtde_socios FROM {_JOINED}"
JOIN_FOREIGN_FLAGS = (
    f"SELECT {_COMPANY}, qtde_socios, flag_socio_estrangeiro FROM {_JOINED}"
)

FILL_PARTNER_COUNT = f"SELECT {_COMPANY}, qtde_socios FROM {PROFILED_ROWS}"
FILL_FOREIGN_FLAG = f"SELECT {_COMPANY}, flag_socio_estrangeiro FROM {PROFILED_ROWS}"
TARGET_COMPANY_FLAG = f"SELECT {_COMPANY}, qtde_socios, doc_alvo FROM {PROFILED_ROWS}"
