"""DuckDB SQL for the data quality audits."""

from firmlake.datasets import COMPANIES, PARTNERS
from firmlake.queries.common_sql import (
    COMPANY_PROFILES,
    PROFILED_ROWS,
    SPLIT_LINES,
    WITH_SILVER_FROM_BRONZE,
    as_amount,
    as_integer,
    snapshot_comparison_ctes,
)


def _fails_integer_cast(text: str) -> str:
    return f"coalesce({text} <> '' AND ({as_integer(text)}) IS NULL, false)"


BRONZE_QUARANTINE = f"""
    SELECT * FROM (
        SELECT dataset, snapshot_date, page, line_no,
               len(f) < CASE dataset WHEN 'empresas' THEN 6 ELSE 5 END AS short_row,
               NOT regexp_full_match(f[1], '[0-9]{{8}}') AS bad_key,
               CASE dataset WHEN 'empresas' THEN {_fails_integer_cast("f[3]")} OR {_fails_integer_cast("f[4]")}
                            ELSE {_fails_integer_cast("f[2]")} END AS bad_integer,
               coalesce(dataset = 'empresas' AND f[5] <> '' AND ({as_amount("f[5]", "DOUBLE")}) IS NULL, false)
                   AS bad_capital,
               line_text
        FROM {SPLIT_LINES}
        WHERE NOT blank
    ) WHERE short_row OR bad_key OR bad_integer OR bad_capital
"""

BRONZE_FILE_AUDIT = rf"""
    WITH lines AS {SPLIT_LINES}, usual AS (
        SELECT dataset, snapshot_date, page, first(width ORDER BY lines DESC, width)::INTEGER AS usual_width
        FROM (SELECT dataset, snapshot_date, page, len(f) AS width, count(*) AS lines
              FROM lines WHERE NOT blank GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT dataset, snapshot_date, page,
           count(*) AS line_count,
           count(*) FILTER (blank) AS blank_lines,
           usual_width,
           count(*) FILTER (NOT blank AND len(f) <> usual_width) AS other_width_lines,
           count(*) FILTER (f[1] = 'cnpj') AS header_lines,
           count(*) FILTER (regexp_matches(try(decode(raw_line)), '[^\x00-\x7F]')) AS utf8_lines
    FROM lines LEFT JOIN usual USING (dataset, snapshot_date, page)
    GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
    {WITH_SILVER_FROM_BRONZE}, items AS (
        SELECT snapshot_date, CASE WHEN blank THEN 'blank' ELSE 'line' END AS kind FROM {SPLIT_LINES}
        UNION ALL SELECT snapshot_date, 'company' FROM companies
        UNION ALL SELECT snapshot_date, 'partner' FROM partners
        UNION ALL SELECT snapshot_date, 'gold' FROM {PROFILED_ROWS}
        UNION ALL
        SELECT snapshot_date,
               CASE WHEN cnpj IS NULL THEN 'keyless'
                    WHEN listed IS NULL THEN 'orphan'
                    WHEN documento_socio IS NULL THEN 'undocumented'
                    WHEN row_number() OVER (PARTITION BY snapshot_date, cnpj, documento_socio) > 1 THEN 'repeated'
                    ELSE 'counted' END
        FROM partners
        LEFT JOIN (SELECT DISTINCT snapshot_date, cnpj, true AS listed FROM companies) USING (snapshot_date, cnpj)
    )
    SELECT snapshot_date,
           count(*) FILTER (kind IN ('line', 'blank')) AS bronze_lines,
           count(*) FILTER (kind = 'blank') AS blank_lines,
           count(*) FILTER (kind = 'company') AS company_rows,
           count(*) FILTER (kind = 'partner') AS partner_rows,
           count(*) FILTER (kind = 'gold') AS gold_rows,
           count(*) FILTER (kind = 'keyless') AS keyless_rows,
           count(*) FILTER (kind = 'orphan') AS orphan_rows,
           count(*) FILTER (kind = 'undocumented') AS undocumented_rows,
           count(*) FILTER (kind = 'repeated') AS repeated_rows,
           count(*) FILTER (kind = 'counted') AS counted_rows
    FROM items
    GROUP BY ALL
"""

SILVER_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{dataset.name}' AS dataset, snapshot_date, '{column}' AS column_name,
           sum(n)::BIGINT AS row_count,
           coalesce(max(n) FILTER ({column} IS NULL), 0) AS null_count,
           count({column}) AS distinct_count,
           coalesce(max(n) FILTER ({column} IS NOT NULL), 0) AS top_count,
           {f"max(length({column}))" if data_type == "string" else "NULL"}::INTEGER AS max_length
    FROM (SELECT snapshot_date, {column}, count(*) AS n FROM {table} GROUP BY ALL)
    GROUP BY snapshot_date
    """
    for table, dataset in (("companies", COMPANIES), ("partners", PARTNERS))
    for column, data_type in dataset.fields.items()
)

DUPLICATE_COMPANY_KEYS = f"""
    SELECT snapshot_date, cnpj,
           count(*) AS row_count,
           count(DISTINCT profiled) AS version_count,
           count(DISTINCT doc_alvo) > 1 AS target_conflict
    FROM {PROFILED_ROWS} AS profiled
    WHERE cnpj IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
"""

ORPHAN_PARTNERS = """
    WITH orphans AS (
        SELECT snapshot_date, cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits, count(*) AS partner_rows
        FROM partners ANTI JOIN companies USING (snapshot_date, cnpj)
        WHERE cnpj IS NOT NULL
        GROUP BY ALL
    )
    SELECT snapshot_date, cnpj, partner_rows,
           (SELECT max(c.snapshot_date) FROM companies c
            WHERE c.cnpj = o.cnpj AND c.snapshot_date < o.snapshot_date) AS last_listed,
           (SELECT min(c.snapshot_date) FROM companies c
            WHERE c.cnpj = o.cnpj AND c.snapshot_date > o.snapshot_date) AS next_listed,
           (SELECT min(c.cnpj) FROM companies c
            WHERE c.cnpj = lpad(digits, 8, '0') AND c.snapshot_date = o.snapshot_date
              AND length(digits) BETWEEN 1 AND 8) AS repaired_cnpj
    FROM orphans o
"""

PARTNER_UNDERCOUNT_AUDIT = f"""
    SELECT snapshot_date, cnpj, qtde_socios, named_partners,
           sized AND qtde_socios <= 1 AND named_partners > 1 AS hidden_target
    FROM {COMPANY_PROFILES}
    JOIN (SELECT snapshot_date, cnpj, count(DISTINCT (documento_socio, nome_socio)) AS named_partners
          FROM partners
          WHERE documento_socio IS NOT NULL OR nome_socio IS NOT NULL
          GROUP BY ALL) USING (snapshot_date, cnpj)
    WHERE named_partners > qtde_socios
"""

FOREIGN_RULE_AUDIT = f"""
    SELECT *, company_count / sum(company_count) OVER (PARTITION BY snapshot_date) AS share
    FROM (SELECT snapshot_date, flag_socio_estrangeiro AS by_role, typed IS NOT NULL AS by_type,
                 count(*) AS company_count
          FROM {COMPANY_PROFILES}
          LEFT JOIN (SELECT DISTINCT snapshot_date, cnpj, true AS typed FROM partners WHERE tipo_socio = 3)
              USING (snapshot_date, cnpj)
          GROUP BY ALL)
"""


def _drift(table: str, column: str) -> str:
    shares = f"""(
        SELECT snapshot_date, {column} AS code, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS part
        FROM {table} GROUP BY snapshot_date, {column}
    )"""
    return f"""(
        {snapshot_comparison_ctes(shares, table)}
        SELECT '{column}' AS column_name,
               coalesce(now.snapshot_date, before.snapshot_date) AS snapshot_date,
               max(now.previous_date) AS previous_date,
               sum(abs(coalesce(now.part, 0) - coalesce(before.part, 0))) / 2 AS distance,
               count(*) FILTER (before.part IS NULL) AS new_values,
               count(*) FILTER (now.part IS NULL) AS vanished_values
        FROM now FULL JOIN before
            ON now.snapshot_date = before.snapshot_date AND now.code IS NOT DISTINCT FROM before.code
        GROUP BY ALL
    )"""


CODE_DISTRIBUTION_DRIFT = " UNION ALL ".join(
    [
        _drift("companies", "natureza_juridica"),
        _drift("companies", "qualificacao_responsavel"),
        _drift("companies", "cod_porte"),
        _drift("partners", "tipo_socio"),
        _drift("partners", "codigo_qualificacao_socio"),
    ]
)
