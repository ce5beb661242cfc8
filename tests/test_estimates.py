"""Test that approximate aggregates meet their error bounds and that samples are unbiased and reproducible."""

import math
import random
from collections import Counter, defaultdict

import pytest

from firmlake.operators.reports import stratified_sample
from firmlake.queries import reports
from firmlake.queries.common_sql import LATEST_COMPANY_DATE, COMPANY_PROFILES
from tests.support import (
    JAN,
    row_multiset,
    company_row,
    run_duckdb_query,
    make_df,
    read_table_rows,
)


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_partners_within_five_percent(spark, data_dir):
    partners_by_group = defaultdict(set)
    for snapshot, _, partner_type, name, document, _ in read_table_rows(
        data_dir, "partners"
    ):
        if name is not None and document is not None:
            partners_by_group[snapshot, partner_type].add((document, name))
    rows = reports.approx_distinct_partners(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(partners_by_group.keys())
    for snapshot, partner_type, *estimates in rows:
        cumulative = set().union(
            *(
                keys
                for (day, group_type), keys in partners_by_group.items()
                if group_type == partner_type and day <= snapshot
            )
        )
        assert estimates == pytest.approx(
            [len(partners_by_group[snapshot, partner_type]), len(cumulative)],
            rel=0.05,
            abs=2,
        )


def test_percentile_rank_error_within_half_a_percent(spark, data_dir):
    capital_by_group = defaultdict(list)
    for snapshot, _, _, legal_form, _, capital, _ in read_table_rows(
        data_dir, "companies"
    ):
        if capital is not None and math.isfinite(capital):
            capital_by_group[snapshot, legal_form].append(capital)
    rows = reports.approx_capital_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*group, p) for group in capital_by_group for p in (25, 50, 75, 90, 99)
    )
    for snapshot, legal_form, percentile, count, capital in rows:
        values = capital_by_group[snapshot, legal_form]
        assert count == len(values) and capital in values
        assert (
            sum(value < capital for value in values)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= capital for value in values)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_frequent_key_count_error_within_a_thousandth_of_total(spark, data_dir):
    counts = defaultdict(Counter)
    for snapshot, cnpj, _, _, document, _ in read_table_rows(data_dir, "partners"):
        counts[snapshot, "cnpj"].update({cnpj} - {None})
        counts[snapshot, "documento_socio"].update({document} - {None})
    totals = {group: values.total() for group, values in counts.items()}
    rows = reports.frequent_partner_keys(spark, data_dir).collect()
    heavy_hitters = {
        (*group, key)
        for group in counts
        for key, n in counts[group].items()
        if n > totals[group] / 500
    }
    assert heavy_hitters <= {row[:3] for row in rows}
    for snapshot, column, key, estimate, total in rows:
        assert total == totals[snapshot, column]
        assert (
            abs(estimate - counts[snapshot, column][key])
            <= total / 1000
            <= counts[snapshot, column][key]
        )


def test_sample_takes_one_percent_of_each_stratum(spark, data_dir):
    population_sql = f"""
        SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo,
               count(*) OVER (PARTITION BY flag_socio_estrangeiro, doc_alvo)
        FROM {COMPANY_PROFILES} WHERE snapshot_date = {LATEST_COMPANY_DATE}
    """
    population = Counter(
        tuple(row.values())
        for row in run_duckdb_query(data_dir, population_sql).to_pylist()
    )
    sample = row_multiset(reports.stratified_audit_sample(spark, data_dir))
    assert sample <= population
    assert Counter(row[2:] for row in sample) == {
        row[2:]: math.ceil(row[4] / 100) for row in population
    }


def test_sample_is_deterministic_per_seed_and_uniform_across_cnpjs(spark):
    def sample_cnpjs(rows, seed):
        companies = make_df(spark, "companies", rows)
        partners = make_df(spark, "partners", [])
        return {
            int(row.cnpj)
            for row in stratified_sample(companies, partners, seed).collect()
        }

    rows = [company_row(JAN, f"{cnpj:08d}") for cnpj in range(40_000)]
    sample = sample_cnpjs(rows, seed=1)
    assert len(sample) == 400
    assert (
        sample_cnpjs(random.Random(0).sample(rows + rows[:5000], 45_000), seed=1)
        == sample
    )
    assert len(sample_cnpjs(rows, seed=2) & sample) < 20
    assert all(
        70 < count < 130
        for count in Counter(cnpj // 10_000 for cnpj in sample).values()
    )
