"""Helpers for building small test inputs and comparing results."""

import io
import math
import zipfile
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from firmlake.datasets import to_ddl
from firmlake.sources.tables import TABLES

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def make_arrow_table(columns, rows):
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, columns, rows):
    """Create a DataFrame from tuples. ``columns`` is a name-to-type mapping or the name of a registry table."""
    columns = TABLES[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def write_tables(folder, **rows):
    """Write every registry table as Parquet. Tables with no rows supplied are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir, name):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(TABLES[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def company_row(snapshot, cnpj, size="03", name="ACME LTDA", form=2062, capital=1000.0):
    return snapshot, cnpj, name, form, 49, capital, size


def partner_row(snapshot, cnpj, document, name="ANA", role="49", kind=2):
    return snapshot, cnpj, kind, name, document, role


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, to verify that a job did not modify them."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def row_multiset(rows):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, rows.collect()))


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    """Normalize -0.0 to 0.0 and timestamps to UTC so that equal values have the same repr."""
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value + 0.0 if isinstance(value, float) else value


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, with a small tolerance for doubles."""

    def get_column_types(table):
        return [
            (field.name, str(field.type).split("[")[0].split("<")[0])
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]

    def to_keyed_rows(table):
        rows = [
            (
                repr(
                    [
                        _normalize_value(value)
                        for name, value in row.items()
                        if name not in double_columns
                    ]
                ),
                [
                    -math.inf if row[name] is None else row[name]
                    for name in double_columns
                ],
            )
            for row in table.to_pylist()
        ]
        return sorted(rows)

    actual_rows = to_keyed_rows(actual)
    expected_rows = to_keyed_rows(expected)
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not surplus and not missing, f"surplus {surplus[:3]}, missing {missing[:3]}"
    for (key, actual_values), (_, expected_values) in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(actual_values, expected_values):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), key
