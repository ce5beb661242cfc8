"""Queries that build the silver and gold layers from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import COMPANIES, COMPANIES_DECIMAL, PARTNERS, SNAPSHOT, Dataset
from firmlake.functions.clock import is_late
from firmlake.operators.records import parse_text_records
from firmlake.plans.cleansing import cleanse
from firmlake.plans.layers import (
    build_layers,
    build_silver,
    convert_to_json,
    reload_late_snapshots,
)
from firmlake.queries.scratch import (
    write_bronze_files,
    populate_bronze,
    read_gold,
    create_scratch_lake,
    write_gold,
)
from firmlake.sources.bronze import read_lines
from firmlake.sources.snapshots import read_snapshots
from firmlake.sources.tables import read_line_table
from firmlake.workspace import create_working_folder


def _build_and_read_silver(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    silver_dir = create_working_folder(spark, "silver")
    build_silver(
        spark, dataset, write_bronze_files(spark, data_dir, dataset), silver_dir
    )
    return read_snapshots(spark, silver_dir, dataset.silver_columns)


def companies_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the company files into typed silver Parquet, with capital as a 32-bit float."""
    return _build_and_read_silver(spark, data_dir, COMPANIES)


def companies_silver_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the company files into typed silver Parquet, with capital as a decimal exact to the cent."""
    return _build_and_read_silver(spark, data_dir, COMPANIES_DECIMAL)


def partners_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the partner files into typed silver Parquet."""
    return _build_and_read_silver(spark, data_dir, PARTNERS)


def scan_latin1_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ISO-8859-1 company files into named string columns."""
    return parse_text_records(
        read_lines(spark, write_bronze_files(spark, data_dir, COMPANIES)),
        list(COMPANIES.fields),
    )


def csv_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the partner files to UTF-8 JSON Lines with named string fields."""
    fields = list(PARTNERS.fields)
    output_dir = create_working_folder(spark, "json")
    convert_to_json(
        spark, write_bronze_files(spark, data_dir, PARTNERS), output_dir, fields
    )
    return read_snapshots(
        spark,
        output_dir,
        {SNAPSHOT: "date", **dict.fromkeys(fields, "string")},
        file_format="json",
    )


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold: each company row's distinct partners, whether one is foreign, and whether it is a target."""
    gold_dir = create_working_folder(spark, "gold")
    write_gold(spark, data_dir, gold_dir)
    return read_gold(spark, gold_dir)


def snapshot_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the on-time files, then add the late-arriving files and rebuild only the affected snapshots."""
    lake = create_scratch_lake(spark)
    is_late_arrival = is_late(F.col("landed_at"), F.col(SNAPSHOT))
    populate_bronze(spark, data_dir, lake, ~is_late_arrival)
    build_layers(spark, lake)
    reloaded_dates = reload_late_snapshots(
        lake, populate_bronze(spark, data_dir, lake, is_late_arrival)
    )
    return read_gold(spark, lake.gold).withColumn(
        "reloaded", F.col(SNAPSHOT).isin(list(reloaded_dates))
    )


def registry_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse encodings, headers, keys, size codes and capital, and report target status before and after."""
    lines = (
        read_line_table(spark, data_dir, dataset) for dataset in (COMPANIES, PARTNERS)
    )
    return cleanse(*lines, create_scratch_lake(spark))
