"""DuckDB SQL for the reports with exact, deterministic results."""

from firmlake.queries.common_sql import (
    LATEST_COMPANY_DATE,
    COMPANY_PROFILES,
    PROFILED_ROWS,
)

PROFILE_SEGMENT_CUBE = f"""
    SELECT snapshot_date,
           grouping(natureza_juridica) = 1 AS all_forms, grouping(cod_porte) = 1 AS all_sizes,
           natureza_juridica, cod_porte,
           count(*) AS company_rows,
           count(*) FILTER (flag_socio_estrangeiro) AS foreign_rows,
           count(*) FILTER (doc_alvo) AS target_rows,
           avg(qtde_socios) AS mean_partners
    FROM {PROFILED_ROWS}
    GROUP BY snapshot_date, CUBE (natureza_juridica, cod_porte)
"""

MONTHLY_PROFILE_TREND = f"""
    WITH grid AS (
        SELECT natureza_juridica, unnest((SELECT list(DISTINCT snapshot_date) FROM companies)) AS snapshot_date
        FROM (SELECT DISTINCT natureza_juridica FROM companies)
    ), counts AS (
        SELECT snapshot_date, natureza_juridica,
               count(DISTINCT cnpj) AS company_count, count(DISTINCT cnpj) FILTER (doc_alvo) AS target_count
        FROM (SELECT * FROM {PROFILED_ROWS} UNION ALL BY NAME SELECT * FROM grid)
        GROUP BY ALL
    )
    SELECT *,
           target_count / nullif(company_count, 0) AS target_share,
           company_count - lag(company_count) OVER months AS company_change,
           target_count - lag(target_count) OVER months AS target_change
    FROM counts
    WINDOW months AS (PARTITION BY natureza_juridica ORDER BY snapshot_date)
"""

PARTNER_COUNT_DISTRIBUTION = f"""
    SELECT DISTINCT snapshot_date, cod_porte, qtde_socios,
           count(*) OVER (PARTITION BY snapshot_date, cod_porte, qtde_socios) AS company_rows,
           rank() OVER (PARTITION BY snapshot_date, cod_porte ORDER BY qtde_socios DESC) - 1 AS rows_above,
           cume_dist() OVER (PARTITION BY snapshot_date, cod_porte ORDER BY qtde_socios) AS cumulative_share
    FROM {PROFILED_ROWS}
"""

TOP_TARGETS_BY_LEGAL_FORM = f"""
    SELECT snapshot_date, natureza_juridica,
           (row_number() OVER (PARTITION BY snapshot_date, natureza_juridica
                               ORDER BY capital_social DESC, qtde_socios DESC, cnpj))::INTEGER AS rank_no,
           cnpj, capital_social, qtde_socios
    FROM (SELECT snapshot_date, natureza_juridica, cnpj, qtde_socios, max(capital_social) AS capital_social
          FROM (SELECT * FROM {PROFILED_ROWS} WHERE doc_alvo AND isfinite(capital_social))
          GROUP BY ALL)
    QUALIFY rank_no <= 10
"""

_AMOUNTS = "(SELECT *, capital_social::DOUBLE AS x FROM companies WHERE isfinite(capital_social))"

CAPITAL_CONCENTRATION = f"""
    SELECT snapshot_date, cod_porte,
           n AS company_rows,
           sum(x) AS total_capital,
           median(x) AS median_capital,
           sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top_share,
           sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS gini
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY snapshot_date, cod_porte ORDER BY x) AS i,
                 count(*) OVER (PARTITION BY snapshot_date, cod_porte) AS n
          FROM {_AMOUNTS} WHERE x >= 0)
    GROUP BY snapshot_date, cod_porte, n
"""

CAPITAL_OUTLIERS = f"""
    SELECT snapshot_date, cnpj, capital_social, peer_median,
           CASE WHEN x < 0 THEN 'negative'
                WHEN x >= 100 * peer_median THEN 'high'
                WHEN x > 0 AND 100 * x <= peer_median THEN 'low' END AS reason
    FROM (SELECT *, median(CASE WHEN x > 0 THEN x END)
                    OVER (PARTITION BY snapshot_date, natureza_juridica, cod_porte) AS peer_median
          FROM {_AMOUNTS})
    WHERE reason IS NOT NULL
"""

_CURRENT = (
    f"(SELECT * FROM {COMPANY_PROFILES} WHERE snapshot_date = {LATEST_COMPANY_DATE})"
)
_MEMBERS = (
    "(SELECT DISTINCT snapshot_date, cnpj, documento_socio, nome_socio FROM partners)"
)

PARTNER_PORTFOLIO = f"""
    SELECT documento_socio, nome_socio,
           count(*) AS company_count,
           count(*) FILTER (doc_alvo) AS target_count,
           count(*) FILTER (flag_socio_estrangeiro) AS foreign_count,
           sum(capital::DOUBLE) AS total_capital
    FROM {_MEMBERS} JOIN {_CURRENT} USING (snapshot_date, cnpj)
    WHERE documento_socio IS NOT NULL AND nome_socio IS NOT NULL
    GROUP BY ALL
"""

COMPANY_DOSSIER_EXPORT = f"""
    SELECT cnpj, coalesce((place - 1) // 1000 + 1, 1)::INTEGER AS chunk_no,
           qtde_socios, flag_socio_estrangeiro, doc_alvo,
           coalesce(list(struct_pack(documento_socio, nome_socio) ORDER BY place) FILTER (place > 0), []) AS socios
    FROM {_CURRENT}
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY snapshot_date, cnpj
                                            ORDER BY documento_socio NULLS FIRST, nome_socio NULLS FIRST) AS place
               FROM {_MEMBERS}) USING (snapshot_date, cnpj)
    GROUP BY ALL
"""
