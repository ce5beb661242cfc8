"""Test that every query that does not depend on archives or requests also runs against a lake root directory."""

import pytest

from firmlake.config import LakeConfig
from firmlake.plans.monthly import backfill
from firmlake.queries import ingest, publishing, steps, streams
from firmlake.queries.index import discover_queries
from firmlake.sources.tables import read_table
from tests.support import (
    FEB,
    JAN,
    assert_tables_equal,
    run_duckdb_query,
    write_file,
    write_tables,
    build_zip,
)
from tests.test_layers import COMPANY_CSV, PARTNER_CSV
from tests.test_queries_against_sql import REFERENCE_SQL

REQUIRES_PACKED_TABLES = {
    *discover_queries(ingest).values(),
    publishing.monthly_snapshot_run,
    publishing.snapshot_backfill,
    steps.snapshot_month,
    steps.snapshot_paths,
    streams.stream_archive_landing,
    streams.stream_request_fulfilment,
}


@pytest.fixture(scope="module")
def lake_root(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("site")
    root = str(tmp_path_factory.mktemp("lake"))
    for month, extra_line in (
        (JAN, b""),
        (FEB, b"00000002;1;ACAO LTDA;00000001000100;22"),
    ):
        write_file(
            source_dir / f"{month:%Y-%m}/Empresas1.zip",
            build_zip({"companies": COMPANY_CSV}),
        )
        write_file(
            source_dir / f"{month:%Y-%m}/Socios1.zip",
            build_zip({"partners": PARTNER_CSV + extra_line}),
        )
    backfill(
        spark,
        LakeConfig.under(root, source=str(source_dir), database="lake_root"),
        JAN,
        FEB,
    )
    return root


@pytest.fixture(scope="module")
def packed_lake(spark, lake_root, tmp_path_factory):
    def collect_rows(name):
        return [
            tuple(row.values())
            for row in read_table(spark, lake_root, name).toArrow().to_pylist()
        ]

    tables = {
        name: collect_rows(name)
        for name in ("companies", "partners", "company_lines", "partner_lines")
    }
    return write_tables(tmp_path_factory.mktemp("packed"), **tables)


@pytest.mark.parametrize("tables", ["lake_root"])
@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if query not in REQUIRES_PACKED_TABLES
    ],
)
def test_query_on_lake_root_matches_reference_sql(results, packed_lake, query, tables):
    result = results[query, tables].result()
    if query in REFERENCE_SQL:
        assert_tables_equal(result, run_duckdb_query(packed_lake, REFERENCE_SQL[query]))
