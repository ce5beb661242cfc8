"""DuckDB subqueries shared by several query modules."""

ROLE_NUMBER = r"""
    try_cast(regexp_extract(codigo_qualificacao_socio, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER)
"""
IS_FOREIGN = f"coalesce({ROLE_NUMBER} = 23, false)"

PARTNER_SUMMARY = f"""(
    SELECT snapshot_date, cnpj,
           count(DISTINCT documento_socio) AS qtde_socios,
           bool_or({IS_FOREIGN}) AS flag_socio_estrangeiro
    FROM partners
    GROUP BY ALL
)"""

# Every company row with all its columns and its profile.
PROFILED_ROWS = f"""(
    SELECT companies.*,
           coalesce(summary.qtde_socios, 0) AS qtde_socios,
           coalesce(summary.flag_socio_estrangeiro, false) AS flag_socio_estrangeiro,
           coalesce(cod_porte = '03' AND summary.qtde_socios > 1, false) AS doc_alvo
    FROM companies LEFT JOIN {PARTNER_SUMMARY} AS summary USING (snapshot_date, cnpj)
)"""

# One profile per snapshot and non-null CNPJ.
COMPANY_PROFILES = f"""(
    SELECT snapshot_date, cnpj, qtde_socios, flag_socio_estrangeiro,
           bool_or(doc_alvo) AS doc_alvo,
           coalesce(bool_or(cod_porte = '03'), false) AS sized,
           max(capital_social) FILTER (isfinite(capital_social)) AS capital
    FROM {PROFILED_ROWS}
    WHERE cnpj IS NOT NULL
    GROUP BY ALL
)"""

LATEST_COMPANY_DATE = "(SELECT max(snapshot_date) FROM companies)"

RESOLVED_REQUESTS = """(
    SELECT *,
           strftime(run_date, '%Y-%m') AS source_month,
           strftime(run_date, '%Y-%m') || '/'
               || CASE tap_stream_id WHEN 'empresas' THEN 'Empresas' WHEN 'socios' THEN 'Socios' END
               || page || '.zip' AS archive_path
    FROM extract_requests
)"""

BRONZE_LINES = """(
    SELECT *, epoch_us(landed_at) >= epoch_us(snapshot_date + 1) AS late
    FROM (SELECT 'empresas' AS dataset, * FROM company_lines
          UNION ALL BY NAME
          SELECT 'socios' AS dataset, * FROM partner_lines)
)"""


def split_fields_sql(expr: str) -> str:
    return f"""
        [CASE WHEN field[1] = '"' THEN replace(field[2:], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(';' || {expr}, ';("(?:[^"]|"")*|[^;]*)', 1)]
    """


# Decoded lines from both datasets, with their unquoted fields in the list column f.
SPLIT_LINES = rf"""(
    SELECT *,
           regexp_full_match(line_text, '[ \t-\r]*') AS blank,
           {split_fields_sql("line_text")} AS f
    FROM (SELECT *,
                 coalesce(array_to_string(
                     [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''
                 ), '') AS line_text
          FROM {BRONZE_LINES})
)"""


def as_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INTEGER) END"


def as_amount(expr: str, sql_type: str = "FLOAT") -> str:
    return f"""
        CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
             THEN try_cast(replace(trim({expr}), ',', '.') AS {sql_type}) END
    """


def typed_companies(capital_type: str = "FLOAT") -> str:
    return f"""
        SELECT snapshot_date, nullif(f[1], '') AS cnpj, nullif(f[2], '') AS razao_social,
               {as_integer("f[3]")} AS natureza_juridica, {as_integer("f[4]")} AS qualificacao_responsavel,
               {as_amount("f[5]", capital_type)} AS capital_social, nullif(f[6], '') AS cod_porte
        FROM {SPLIT_LINES}
        WHERE dataset = 'empresas' AND NOT blank
    """


TYPED_PARTNERS = f"""
    SELECT snapshot_date, nullif(f[1], '') AS cnpj, {as_integer("f[2]")} AS tipo_socio,
           nullif(f[3], '') AS nome_socio, nullif(f[4], '') AS documento_socio,
           nullif(f[5], '') AS codigo_qualificacao_socio
    FROM {SPLIT_LINES}
    WHERE dataset = 'socios' AND NOT blank
"""

# Prepend these CTEs to a statement to make it read silver tables derived from the bronze lines.
WITH_SILVER_FROM_BRONZE = (
    f"WITH companies AS ({typed_companies()}), partners AS ({TYPED_PARTNERS})"
)


def snapshot_timeline(table: str) -> str:
    """Return a subquery listing a table's snapshots with their sequence number and previous and next dates."""
    return f"""(
        SELECT snapshot_date,
               row_number() OVER (ORDER BY snapshot_date) AS month_no,
               lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
               lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM {table})
    )"""


def snapshot_comparison_ctes(relation: str, table: str) -> str:
    """Return the CTEs ``now`` (rows of all but the earliest snapshot) and ``before`` (each previous snapshot's rows)."""
    return f"""
        WITH dated AS (SELECT * FROM {relation} JOIN {snapshot_timeline(table)} USING (snapshot_date)),
             now AS (SELECT * FROM dated WHERE previous_date IS NOT NULL),
             before AS (SELECT * REPLACE (next_date AS snapshot_date) FROM dated WHERE next_date IS NOT NULL)
    """
