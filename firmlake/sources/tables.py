"""Access registry tables by name.

A data folder either stores each table as ``<name>.parquet`` or is a data lake root, with companies and
partners in the silver layer and their raw lines in the bronze layer.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import COMPANIES, PARTNERS, SNAPSHOT, Dataset, to_ddl
from firmlake.sources import folders
from firmlake.sources.bronze import (
    LINE_TABLE_COLUMNS,
    read_numbered_lines,
    stream_raw_lines,
    with_line_text,
)
from firmlake.sources.files import STREAM_OPTIONS, map_files, write_file
from firmlake.workspace import materialize

TABLES = {
    "companies": COMPANIES.silver_columns,
    "partners": PARTNERS.silver_columns,
    "company_lines": LINE_TABLE_COLUMNS,
    "partner_lines": LINE_TABLE_COLUMNS,
    "source_archives": {
        "archive_path": "string",
        "published_at": "timestamp_ltz",
        "zip_bytes": "binary",
    },
    "extract_requests": {
        "request_id": "bigint",
        "run_date": "date",
        "tap_stream_id": "string",
        "page": "bigint",
        "bucket_name": "string",
        "s3_directory": "string",
    },
    "download_faults": {
        "request_id": "bigint",
        "attempt_no": "bigint",
        "http_status": "int",
    },
}
LINE_TABLES = {COMPANIES.name: "company_lines", PARTNERS.name: "partner_lines"}
_LAKE_FOLDERS = {
    "companies": f"silver/{COMPANIES.name}",
    "partners": f"silver/{PARTNERS.name}",
    "company_lines": f"bronze/{COMPANIES.name}",
    "partner_lines": f"bronze/{PARTNERS.name}",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if name in _LAKE_FOLDERS and folders.exists(
        spark, lake_path := f"{data_dir}/{_LAKE_FOLDERS[name]}"
    ):
        return lake_path
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(spark, data_dir, name)
    columns = TABLES[name]
    if path.endswith(".parquet"):
        return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)
    if name in LINE_TABLES.values():
        return read_numbered_lines(spark, path)
    return _cast_to_schema(spark.read.parquet(path), columns)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, from either ``<name>.parquet`` or a lake layer."""
    path = table_path(spark, data_dir, name)
    columns = TABLES[name]
    reader = spark.readStream.options(**STREAM_OPTIONS)
    if path.endswith(".parquet"):
        # Use a glob so the path can be either a folder or a single file.
        return (
            reader.schema(to_ddl(columns))
            .parquet(f"{data_dir}/{{{name}.parquet}}")
            .select(*columns)
        )
    if name in LINE_TABLES.values():
        return stream_raw_lines(spark, path)
    return _cast_to_schema(
        reader.schema(spark.read.parquet(path).schema).parquet(path), columns
    )


def _cast_to_schema(silver_df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Cast columns to the expected types, since a lake may store capital as a decimal."""
    return silver_df.select(
        *(F.col(column).cast(dtype) for column, dtype in columns.items())
    )


def read_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the silver companies and partners tables."""
    return read_table(spark, data_dir, "companies"), read_table(
        spark, data_dir, "partners"
    )


def read_line_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's bronze lines, adding ``line_text`` decoded from ``raw_line``."""
    return with_line_text(read_table(spark, data_dir, LINE_TABLES[dataset.name]))


def unpack_lines(lines_df: DataFrame, folder: str) -> str:
    """Append a line table to ``folder`` as text files partitioned by snapshot, preserving the raw bytes."""
    # Line readers strip a byte order mark at the start of a file, so prefix such lines with a newline.
    has_bom = F.startswith("raw_line", F.lit(BOM_UTF8))
    line = F.when(has_bom, F.concat(F.lit(b"\n"), "raw_line")).otherwise(
        F.col("raw_line")
    )
    lines_df.select(SNAPSHOT, line.cast("string").alias("value")).write.mode(
        "append"
    ).partitionBy(SNAPSHOT).text(folder)
    return folder


def unpack_archives(
    archives_df: DataFrame, folder: str, file_name: Column
) -> DataFrame:
    """Write each row's ``zip_bytes`` to ``<folder>/<file_name>`` and return the archive paths and sizes.

    The caller must ensure that file names do not resolve outside the folder.
    """

    def write_archive(row: dict) -> Iterator[dict]:
        yield {"size_bytes": write_file(row["archive"], [row["zip_bytes"]])}

    root = folders.qualify_path(archives_df.sparkSession, folder)
    targets_df = archives_df.select(
        "archive_path",
        F.concat(F.lit(f"{root}/"), file_name).alias("archive"),
        "zip_bytes",
    )
    return materialize(
        map_files(
            targets_df, write_archive, ["archive_path", "archive"], "size_bytes bigint"
        )
    )
