"""Compare every query that has a single exact result against its reference SQL in DuckDB."""

import pytest

from firmlake.queries import (
    history,
    history_sql,
    ingest,
    ingest_sql,
    layers,
    layers_sql,
    network,
    network_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from firmlake.queries.index import discover_queries
from tests.support import assert_tables_equal, run_duckdb_query

REFERENCE_SQL = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in [
        (ingest, ingest_sql),
        (layers, layers_sql),
        (steps, steps_sql),
        (publishing, publishing_sql),
        (quality, quality_sql),
        (history, history_sql),
        (reports, reports_sql),
        (network, network_sql),
        (streams, streams_sql),
    ]
    for name, query in discover_queries(query_module).items()
    if hasattr(sql_module, name.upper())
} | {
    steps.scan_companies_csv: layers_sql.COMPANIES_SILVER,
    steps.scan_partners_csv: layers_sql.PARTNERS_SILVER,
    steps.gold_projection: layers_sql.COMPANY_PROFILE,
    publishing.external_table: layers_sql.COMPANY_PROFILE,
    streams.stream_companies_silver: layers_sql.COMPANIES_SILVER,
    streams.stream_company_profile: layers_sql.COMPANY_PROFILE,
}


@pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(
        results[query, tables].result(),
        run_duckdb_query(data_dir, REFERENCE_SQL[query]),
    )
