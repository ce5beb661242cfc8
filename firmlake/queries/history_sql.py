"""DuckDB SQL for the month-over-month history queries."""

from firmlake.datasets import COMPANY_ATTRIBUTES
from firmlake.queries.common_sql import (
    LATEST_COMPANY_DATE,
    COMPANY_PROFILES,
    snapshot_timeline,
    snapshot_comparison_ctes,
)

_ATTRIBUTES = ", ".join(COMPANY_ATTRIBUTES)
_GREATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in COMPANY_ATTRIBUTES)
_CHOSEN = f"""(
    SELECT * FROM companies WHERE cnpj IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, cnpj ORDER BY {_GREATEST_FIRST}) = 1
)"""
_MEMBERS = """(
    SELECT DISTINCT snapshot_date, cnpj, documento_socio FROM partners
    WHERE cnpj IS NOT NULL AND documento_socio IS NOT NULL
)"""


def _unchanged_intervals(rows: str, table: str, columns: str) -> str:
    """Build a gaps-and-islands subquery that groups consecutive snapshots with the same values in ``columns``."""
    return f"""(
        SELECT {columns}, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
               last(next_date ORDER BY snapshot_date) AS next_date, count(*) AS months
        FROM (SELECT *, month_no - row_number() OVER (PARTITION BY {columns} ORDER BY month_no) AS run
              FROM {rows} JOIN {snapshot_timeline(table)} USING (snapshot_date))
        GROUP BY {columns}, run
    )"""


COMPANY_CURRENT_UPSERT = f"""
    SELECT cnpj, {_ATTRIBUTES},
           min(snapshot_date) OVER (PARTITION BY cnpj) AS first_seen,
           snapshot_date AS last_seen,
           snapshot_date = {LATEST_COMPANY_DATE} AS active
    FROM {_CHOSEN}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY cnpj)
"""

COMPANY_HISTORY = f"""
    SELECT cnpj, first_date AS valid_from, next_date AS valid_to,
           (row_number() OVER (PARTITION BY cnpj ORDER BY first_date))::INTEGER AS version_no, {_ATTRIBUTES}
    FROM {_unchanged_intervals(_CHOSEN, "companies", f"cnpj, {_ATTRIBUTES}")}
"""

_CHANGED = ", ".join(
    f"CASE WHEN now.{name} IS DISTINCT FROM before.{name} THEN '{name}' END"
    for name in COMPANY_ATTRIBUTES
)
_NEWEST = ", ".join(
    f"if(now.cnpj IS NULL, before.{name}, now.{name}) AS {name}"
    for name in COMPANY_ATTRIBUTES
)
COMPANY_CHANGE_FEED = f"""
    {snapshot_comparison_ctes(_CHOSEN, "companies")}
    SELECT snapshot_date, cnpj,
           CASE WHEN before.cnpj IS NULL THEN 'insert'
                WHEN now.cnpj IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED}) END AS changed_columns,
           {_NEWEST}
    FROM now FULL JOIN before USING (snapshot_date, cnpj)
    WHERE changed_columns IS DISTINCT FROM ''
"""

_PROFILE = "cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo"
PROFILE_INCREMENTAL_MERGE = f"""
    SELECT {_PROFILE}, first_date AS changed_on
    FROM {_unchanged_intervals(COMPANY_PROFILES, "companies", _PROFILE)}
    WHERE next_date IS NULL
"""

TARGET_TRANSITIONS = f"""
    {snapshot_comparison_ctes(COMPANY_PROFILES, "companies")}
    SELECT snapshot_date, cnpj,
           CASE WHEN now.doc_alvo THEN 'gained' ELSE 'lost' END AS direction,
           CASE WHEN now.cnpj IS NULL OR before.cnpj IS NULL THEN 'listing'
                WHEN now.sized <> before.sized AND (now.qtde_socios > 1) <> (before.qtde_socios > 1) THEN 'both'
                WHEN now.sized <> before.sized THEN 'size'
                ELSE 'partners' END AS cause,
           before.qtde_socios AS partners_before,
           now.qtde_socios AS partners_now
    FROM now FULL JOIN before USING (snapshot_date, cnpj)
    WHERE coalesce(now.doc_alvo, false) <> coalesce(before.doc_alvo, false)
"""

PARTNER_TURNOVER = f"""
    {snapshot_comparison_ctes(_MEMBERS, "partners")}
    SELECT *, stayed_count = 0 AND joined_count > 0 AND left_count > 0 AS replaced
    FROM (SELECT snapshot_date, cnpj,
                 count(*) FILTER (before.cnpj IS NULL) AS joined_count,
                 count(*) FILTER (now.cnpj IS NULL) AS left_count,
                 count(*) FILTER (now.cnpj = before.cnpj) AS stayed_count
          FROM now FULL JOIN before USING (snapshot_date, cnpj, documento_socio)
          GROUP BY ALL)
    WHERE joined_count > 0 OR left_count > 0
"""

PARTNER_TENURE_SPELLS = f"""
    SELECT cnpj, documento_socio, first_date AS first_seen, last_date AS last_seen,
           months::INTEGER AS snapshot_count, next_date IS NULL AS ongoing
    FROM {_unchanged_intervals(_MEMBERS, "partners", "cnpj, documento_socio")}
"""

COMPANY_COHORT_SURVIVAL = f"""
    WITH listed AS {COMPANY_PROFILES}, expected AS (
        SELECT cnpj, cohort_date, snapshot_date
        FROM (SELECT cnpj, min(snapshot_date) AS cohort_date FROM listed GROUP BY ALL)
        JOIN {snapshot_timeline("companies")} ON snapshot_date >= cohort_date
    )
    SELECT cohort_date, snapshot_date,
           count(*) AS cohort_size,
           count(doc_alvo) AS listed_count,
           count(*) FILTER (doc_alvo) AS target_count,
           count(doc_alvo) / count(*) AS survival
    FROM expected LEFT JOIN listed USING (snapshot_date, cnpj)
    GROUP BY ALL
"""

_SIZES = (
    "(SELECT snapshot_date, cnpj, max(cod_porte) AS size FROM companies GROUP BY ALL)"
)
SIZE_MIGRATION_MATRIX = f"""
    {snapshot_comparison_ctes(_SIZES, "companies")}
    SELECT *, company_count / sum(company_count) OVER (PARTITION BY snapshot_date, size_before) AS share
    FROM (SELECT snapshot_date, before.size AS size_before, now.size AS size_now, count(*) AS company_count
          FROM now JOIN before USING (snapshot_date, cnpj)
          GROUP BY ALL)
"""
