"""DuckDB SQL for the silver and gold queries."""

from firmlake.queries import common_sql
from firmlake.queries.common_sql import (
    BRONZE_LINES,
    PROFILED_ROWS,
    SPLIT_LINES,
    WITH_SILVER_FROM_BRONZE,
)

COMPANIES_SILVER = common_sql.typed_companies()
COMPANIES_SILVER_DECIMAL = common_sql.typed_companies("DECIMAL(18, 2)")
PARTNERS_SILVER = common_sql.TYPED_PARTNERS

SCAN_LATIN1_NAMED = f"""
    SELECT snapshot_date, f[1] AS cnpj, f[2] AS razao_social, f[3] AS natureza_juridica,
           f[4] AS qualificacao_responsavel, f[5] AS capital_social, f[6] AS cod_porte
    FROM {SPLIT_LINES}
    WHERE dataset = 'empresas' AND line_text <> ''
"""

CSV_TO_JSON = f"""
    SELECT snapshot_date, f[1] AS cnpj, f[2] AS tipo_socio, f[3] AS nome_socio,
           f[4] AS documento_socio, f[5] AS codigo_qualificacao_socio
    FROM {SPLIT_LINES}
    WHERE dataset = 'socios' AND line_text <> ''
"""

COMPANY_PROFILE = f"""
    SELECT snapshot_date, cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo FROM {PROFILED_ROWS}
"""

SNAPSHOT_RERUN = f"""
    {WITH_SILVER_FROM_BRONZE}
    SELECT *, snapshot_date IN (SELECT snapshot_date FROM {BRONZE_LINES} WHERE late) AS reloaded
    FROM ({COMPANY_PROFILE})
"""


def _zero_pad(text: str, width: int) -> str:
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    return f"""
        CASE WHEN regexp_full_match({text}, '[0-9. ]+') AND length({digits}) BETWEEN 1 AND {width}
             THEN lpad({digits}, {width}, '0') ELSE nullif({text}, '') END
    """


_UNFORMATTED_CAPITAL = (
    r"replace(regexp_replace(mended[5], '\.([0-9]{3})', '\1', 'g'), 'R$', '')"
)

REGISTRY_CLEANSING = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, {common_sql.split_fields_sql("coalesce(try(decode(raw_line)), line_text)")} AS mended
        FROM {SPLIT_LINES} WHERE NOT blank
    ), partners AS (
        SELECT snapshot_date, {_zero_pad("mended[1]", 8)} AS cnpj, nullif(mended[4], '') AS documento_socio,
               mended[5] AS codigo_qualificacao_socio
        FROM lines WHERE dataset = 'socios' AND mended[1] <> 'cnpj'
    ), unrepaired AS (
        SELECT snapshot_date AS month, nullif(f[1], '') AS written, count(DISTINCT nullif(f[4], '')) AS documents
        FROM lines WHERE dataset = 'socios' GROUP BY ALL
    ), companies AS (
        SELECT snapshot_date, page, line_no, {_zero_pad("mended[1]", 8)} AS cnpj, nullif(mended[2], '') AS razao_social,
               coalesce({common_sql.as_amount("mended[5]")}, {common_sql.as_amount(_UNFORMATTED_CAPITAL)})
                   AS capital_social,
               {_zero_pad("mended[6]", 2)} AS cod_porte, coalesce(f[6] = '03' AND documents > 1, false) AS was_target
        FROM lines LEFT JOIN unrepaired ON month = snapshot_date AND written = f[1]
        WHERE dataset = 'empresas' AND mended[1] <> 'cnpj'
    )
    SELECT * EXCLUDE (was_target), was_target FROM {PROFILED_ROWS}
"""
