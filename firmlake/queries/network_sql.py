"""DuckDB SQL for the network queries. The statements enumerate all paths or pairs, so they only suit small tables."""

from firmlake.queries.common_sql import IS_FOREIGN, LATEST_COMPANY_DATE

# The chains CTE holds the shortest path length from each owner to every company it holds directly or indirectly.
_WITH_OWNERSHIP = """
    WITH RECURSIVE latest AS (
        SELECT *, coalesce(tipo_socio = 1 AND regexp_full_match(documento_socio, '[0-9]{14}'), false) AS is_stake
        FROM partners
        WHERE cnpj IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM partners)
    ), members AS (
        SELECT DISTINCT cnpj, documento_socio, nome_socio FROM latest
        WHERE documento_socio IS NOT NULL AND nome_socio IS NOT NULL
    ), stakes AS (
        SELECT DISTINCT documento_socio[:8] AS holder, cnpj FROM latest WHERE is_stake
    ), chains (holder, cnpj, hops) USING KEY (holder, cnpj) AS (
        SELECT holder, cnpj, 1 FROM stakes
        UNION ALL
        SELECT DISTINCT chains.holder, stakes.cnpj, chains.hops + 1
        FROM chains JOIN stakes ON stakes.holder = chains.cnpj
        ANTI JOIN recurring.chains AS known ON known.holder = chains.holder AND known.cnpj = stakes.cnpj
    )
"""


def _normalize_name(name: str) -> str:
    return f"upper(regexp_replace(strip_accents({name}), '[^A-Za-z0-9]', '', 'g'))"


ECONOMIC_GROUPS = f"""
    {_WITH_OWNERSHIP}, ties AS (
        SELECT holder AS a, cnpj AS b FROM stakes
        UNION SELECT min(cnpj) OVER (PARTITION BY documento_socio, nome_socio), cnpj FROM members
    ), labels (cnpj, group_cnpj) USING KEY (cnpj) AS (
        (SELECT cnpj, cnpj FROM latest UNION SELECT holder, holder FROM stakes)
        UNION ALL
        SELECT b, min(labels.group_cnpj)
        FROM labels
        JOIN (SELECT a, b FROM ties UNION SELECT b, a FROM ties) ON a = labels.cnpj
        JOIN recurring.labels AS known ON known.cnpj = b AND known.group_cnpj > labels.group_cnpj
        GROUP BY b
    )
    SELECT *, count(*) OVER (PARTITION BY group_cnpj) AS group_size FROM labels
"""

SISTER_COMPANIES = f"""
    {_WITH_OWNERSHIP}, sized AS (SELECT *, count(*) OVER (PARTITION BY cnpj) AS size FROM members)
    SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b,
           count(*) AS shared_partners,
           count(*) / (a.size + b.size - count(*)) AS overlap
    FROM sized a JOIN sized b USING (documento_socio, nome_socio)
    WHERE a.cnpj < b.cnpj
    GROUP BY a.cnpj, b.cnpj, a.size, b.size
    HAVING count(*) > 1
"""

ULTIMATE_PARENTS = f"""
    {_WITH_OWNERSHIP}
    SELECT cnpj, holder AS parent_cnpj, hops AS depth
    FROM chains
    WHERE holder <> cnpj AND holder NOT IN (SELECT cnpj FROM stakes WHERE holder <> cnpj)
"""

INDIRECT_FOREIGN_PARTNER = f"""
    {_WITH_OWNERSHIP}, direct AS (SELECT DISTINCT cnpj FROM latest WHERE {IS_FOREIGN})
    SELECT * FROM (SELECT cnpj, 0 AS hops, cnpj AS via_cnpj FROM direct
                   UNION ALL SELECT cnpj, hops, holder FROM chains WHERE holder IN (FROM direct))
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY hops, via_cnpj) = 1
"""

LOOK_THROUGH_PARTNER_COUNT = f"""
    {_WITH_OWNERSHIP}
    SELECT cnpj, qtde_socios,
           count(DISTINCT holder) - 1 AS owner_count,
           count(DISTINCT documento_socio) AS final_partners
    FROM (SELECT holder, cnpj FROM chains UNION SELECT cnpj, cnpj FROM stakes)
    JOIN (SELECT cnpj, count(DISTINCT documento_socio) AS qtde_socios FROM latest GROUP BY ALL) USING (cnpj)
    LEFT JOIN (SELECT cnpj AS holder, documento_socio FROM latest WHERE NOT is_stake) USING (holder)
    GROUP BY ALL
"""

OWNERSHIP_CYCLES = f"""
    {_WITH_OWNERSHIP}
    SELECT down.cnpj, min(down.holder) AS ring_cnpj, count(*) AS ring_size,
           bool_or(down.holder = down.cnpj AND down.hops = 1) AS owns_itself
    FROM chains down JOIN chains up ON down.holder = up.cnpj AND down.cnpj = up.holder
    GROUP BY ALL
"""

PARTNER_IDENTITY_RESOLUTION = f"""
    WITH RECURSIVE spellings AS (
        SELECT documento_socio, nome_socio, {_normalize_name("nome_socio")} AS plain, count(*) AS n
        FROM partners WHERE documento_socio IS NOT NULL AND nome_socio IS NOT NULL
        GROUP BY ALL
    ), connected AS (
        SELECT documento_socio, nome_socio, nome_socio AS variant, plain, n FROM spellings
        UNION
        SELECT a.documento_socio, a.nome_socio, b.nome_socio, b.plain, b.n
        FROM connected a JOIN spellings b USING (documento_socio)
        WHERE a.plain <> '' AND b.plain <> '' AND levenshtein(a.plain, b.plain) <= 1
    )
    SELECT documento_socio, nome_socio,
           first(variant ORDER BY n DESC, variant) AS canonical_name, count(*) AS variant_count
    FROM connected
    GROUP BY ALL
"""

SIMILAR_COMPANY_NAMES = f"""
    WITH forms AS (
        SELECT {_normalize_name("razao_social")} AS plain, count(DISTINCT cnpj) AS companies
        FROM companies WHERE cnpj IS NOT NULL AND plain <> '' AND snapshot_date = {LATEST_COMPANY_DATE}
        GROUP BY ALL
    )
    SELECT a.plain AS name_a, b.plain AS name_b, levenshtein(a.plain, b.plain)::INTEGER AS distance,
           a.companies AS companies_a, b.companies AS companies_b
    FROM (SELECT *, length(plain) + unnest([-2, -1, 0, 1, 2]) AS other_length FROM forms) a
    JOIN forms b ON length(b.plain) = a.other_length AND a.plain < b.plain
    WHERE distance <= 2
"""
