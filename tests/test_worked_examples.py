"""Test report queries on small synthetic datasets against manually calculated results."""

from datetime import datetime, timezone
from math import inf, nan

import pytest

from firmlake.queries import history, ingest, publishing, quality, reports, steps
from tests.support import APR, FEB, JAN, company_row, partner_row, write_tables

# Company C is missing in February, D is removed after February, and there is no March snapshot.
APRIL_TABLES = {
    "companies": [
        company_row(APR, "A"),
        company_row(APR, "A", None),
        company_row(APR, "B", "01"),
        company_row(APR, "C", form=None),
        company_row(APR, None),
    ],
    "partners": [
        *(
            partner_row(APR, *partner_key)
            for partner_key in ("A1", "B1", "B2", "C2", "C2")
        ),
        partner_row(APR, "A", "2", role="023"),
        partner_row(APR, "C", "2", "BIA"),
        partner_row(APR, "C", None, "EVA", kind=3),
        partner_row(APR, None, "9"),
    ],
}
MULTI_MONTH_TABLES = {
    "companies": [
        *(
            company_row(JAN, cnpj, size)
            for cnpj, size in zip("ABCD", ["03", "01", "03", "01"])
        ),
        *(company_row(FEB, cnpj) for cnpj in "AABD"),
        *APRIL_TABLES["companies"],
    ],
    "partners": [
        *(
            partner_row(JAN, *partner_key)
            for partner_key in ("A1", "B1", "B2", "C1", "C2", "D1")
        ),
        *(
            partner_row(FEB, *partner_key)
            for partner_key in ("A1", "A2", "B1", "B2", "C1", "D3", "D4")
        ),
        *APRIL_TABLES["partners"],
    ],
}
NOON, NIGHT = (datetime(2025, 1, 1, hour, tzinfo=timezone.utc) for hour in (12, 23))


def _company_rows_with_capital(size, *amounts):
    return [company_row(JAN, "1", size, capital=amount) for amount in amounts]


def _company_rows_with_sizes(snapshot, *sizes):
    return [company_row(snapshot, "1", size) for size in sizes]


def _request_rows(*pages):
    return [
        (request_id, JAN, dataset, page, None, None)
        for request_id, (dataset, page) in enumerate(pages)
    ]


# Maps each query to its input tables, followed by all expected rows (leading columns only).
EXAMPLES = {
    history.target_transitions: (
        MULTI_MONTH_TABLES,
        (FEB, "A", "gained", "partners", 1, 2),
        (FEB, "B", "gained", "size", 2, 2),
        (FEB, "C", "lost", "listing", 2, None),
        (FEB, "D", "gained", "both", 1, 2),
        (APR, "B", "lost", "size", 2, 2),
        (APR, "D", "lost", "listing", 2, None),
    ),
    history.partner_turnover: (
        MULTI_MONTH_TABLES,
        (FEB, "A", 1, 0, 1, False),
        (FEB, "C", 0, 1, 1, False),
        (FEB, "D", 2, 1, 0, True),
        (APR, "C", 1, 1, 0, True),
        (APR, "D", 0, 2, 0, False),
    ),
    history.partner_tenure_spells: (
        MULTI_MONTH_TABLES,
        *((*partner_key, JAN, APR, 3, True) for partner_key in ("A1", "B1", "B2")),
        ("A", "2", FEB, APR, 2, True),
        ("C", "1", JAN, FEB, 2, False),
        ("C", "2", JAN, JAN, 1, False),
        ("C", "2", APR, APR, 1, True),
        ("D", "1", JAN, JAN, 1, False),
        ("D", "3", FEB, FEB, 1, False),
        ("D", "4", FEB, FEB, 1, False),
    ),
    history.company_cohort_survival: (
        MULTI_MONTH_TABLES,
        (JAN, JAN, 4, 4, 1, 1.0),
        (JAN, FEB, 4, 3, 3, 0.75),
        (JAN, APR, 4, 3, 1, 0.75),
    ),
    history.size_migration_matrix: (
        MULTI_MONTH_TABLES,
        (FEB, "03", "03", 1, 1.0),
        (FEB, "01", "03", 2, 1.0),
        (APR, "03", "03", 1, 0.5),
        (APR, "03", "01", 1, 0.5),
    ),
    history.company_change_feed: (
        MULTI_MONTH_TABLES,
        (FEB, "B", "update", "cod_porte"),
        (FEB, "C", "delete", None),
        (FEB, "D", "update", "cod_porte"),
        (APR, "B", "update", "cod_porte"),
        (APR, "C", "insert", None),
        (APR, "D", "delete", None),
    ),
    quality.duplicate_company_keys: (
        MULTI_MONTH_TABLES,
        (FEB, "A", 2, 1, False),
        (APR, "A", 2, 2, True),
    ),
    quality.orphan_partners: (
        {
            "companies": [
                *MULTI_MONTH_TABLES["companies"],
                company_row(JAN, "00000012"),
            ],
            "partners": [
                *MULTI_MONTH_TABLES["partners"],
                *[partner_row(JAN, "1.2", "1")] * 2,
                partner_row(FEB, "12", "1"),
            ],
        },
        (FEB, "C", 1, JAN, APR, None),
        (JAN, "1.2", 2, None, None, "00000012"),
        (FEB, "12", 1, None, None, None),
    ),
    quality.partner_undercount_audit: (MULTI_MONTH_TABLES, (APR, "C", 1, 3, True)),
    quality.foreign_rule_audit: (
        APRIL_TABLES,
        (APR, True, False, 1, 1 / 3),
        (APR, False, True, 1, 1 / 3),
        (APR, False, False, 1, 1 / 3),
    ),
    quality.code_distribution_drift: (
        {
            "companies": _company_rows_with_sizes(JAN, "03", "03", "01", None)
            + _company_rows_with_sizes(APR, "03", "3")
        },
        ("cod_porte", APR, JAN, 0.5, 1, 2),
        ("natureza_juridica", APR, JAN, 0.0, 0, 0),
        ("qualificacao_responsavel", APR, JAN, 0.0, 0, 0),
    ),
    quality.silver_column_profile: (
        {
            "partners": [
                partner_row(JAN, "1", None, "ÇÃO", ""),
                partner_row(JAN, "1", None, None),
            ]
        },
        ("socios", JAN, "cnpj", 2, 0, 1, 2, 1),
        ("socios", JAN, "tipo_socio", 2, 0, 1, 2, None),
        ("socios", JAN, "nome_socio", 2, 1, 1, 1, 3),
        ("socios", JAN, "documento_socio", 2, 2, 0, 0, None),
        ("socios", JAN, "codigo_qualificacao_socio", 2, 0, 2, 1, 2),
    ),
    reports.capital_concentration: (
        {
            "companies": _company_rows_with_capital(
                "03", 60, 0, 30, 10, -5, nan, inf, None
            )
            + _company_rows_with_capital(None, 0)
        },
        (JAN, "03", 4, 100.0, 20.0, 0.6, 0.5),
        (JAN, None, 1, 0.0, 0.0, None, None),
    ),
    reports.capital_outliers: (
        {
            "companies": _company_rows_with_capital(
                "03", 1, 2, 90, 110, 9999, 10_000, 0, -1, inf, None
            )
            + _company_rows_with_capital(None, -2)
        },
        (JAN, "1", 1.0, 100.0, "low"),
        (JAN, "1", 10_000.0, 100.0, "high"),
        (JAN, "1", -1.0, 100.0, "negative"),
        (JAN, "1", -2.0, None, "negative"),
    ),
    reports.monthly_profile_trend: (
        MULTI_MONTH_TABLES,
        (JAN, 2062, 4, 1, 0.25, None, None),
        (FEB, 2062, 3, 3, 1.0, -1, 2),
        (APR, 2062, 2, 1, 0.5, -1, -2),
        (JAN, None, 0, 0, None, None, None),
        (FEB, None, 0, 0, None, 0, 0),
        (APR, None, 1, 0, 0.0, 1, 0),
    ),
    reports.profile_segment_cube: (
        APRIL_TABLES,
        (APR, False, False, 2062, "03", 2, 1, 1, 1.0),
        (APR, False, False, 2062, None, 1, 1, 0, 2.0),
        (APR, False, False, 2062, "01", 1, 0, 0, 2.0),
        (APR, False, False, None, "03", 1, 0, 0, 1.0),
        (APR, False, True, 2062, None, 4, 2, 1, 1.5),
        (APR, False, True, None, None, 1, 0, 0, 1.0),
        (APR, True, False, None, "03", 3, 1, 1, 1.0),
        (APR, True, False, None, None, 1, 1, 0, 2.0),
        (APR, True, False, None, "01", 1, 0, 0, 2.0),
        (APR, True, True, None, None, 5, 2, 1, 1.4),
    ),
    reports.partner_count_distribution: (
        APRIL_TABLES,
        (APR, "03", 0, 1, 2, 1 / 3),
        (APR, "03", 1, 1, 1, 2 / 3),
        (APR, "03", 2, 1, 0, 1.0),
        (APR, "01", 2, 1, 0, 1.0),
        (APR, None, 2, 1, 0, 1.0),
    ),
    reports.partner_portfolio: (
        MULTI_MONTH_TABLES,
        ("1", "ANA", 2, 1, 1, 2000.0),
        ("2", "ANA", 3, 1, 1, 3000.0),
        ("2", "BIA", 1, 0, 0, 1000.0),
    ),
    ingest.archive_completeness: (
        {
            "extract_requests": _request_rows(
                *(("socios", page) for page in (1, 1, 2, 3)),
                ("empresas", 1),
                ("Socios", 9),
            ),
            "source_archives": [
                ("2025-01/Socios1.zip", NOON, b""),
                ("2025-01/Socios02.zip", NOON, b""),
                ("2025-01/Empresas1.zip", NOON, b""),
                ("2025-01/Empresas2.zip", NIGHT, b""),
            ],
        },
        ("2025-01", "socios", 3, 2, 2, None),
        ("2025-01", "empresas", 1, 0, None, NOON),
    ),
    steps.parquet_overwrite: (
        {"companies": [company_row(JAN, "1"), company_row(FEB, "1")] * 2},
        (JAN,),
        (JAN,),
        (FEB,),
    ),
    publishing.preview_limit: (
        {
            "companies": [
                company_row(JAN, "0"),
                company_row(FEB, None),
                *(company_row(FEB, str(cnpj)) for cnpj in range(10, 51)),
            ]
        },
        *((FEB, str(cnpj)) for cnpj in range(10, 50)),
    ),
}


def _normalize_row(row):
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.timestamp()
        return round(value, 12) if isinstance(value, float) else value

    return repr([normalize_value(value) for value in row])


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, query):
    tables, *expected = EXAMPLES[query]
    actual = [
        row[: len(expected[0])]
        for row in query(spark, write_tables(tmp_path, **tables)).collect()
    ]
    assert sorted(map(_normalize_row, actual)) == sorted(map(_normalize_row, expected))
