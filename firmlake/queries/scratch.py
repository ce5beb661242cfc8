"""Temporary lakes in working folders, for queries that write files or register a table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from firmlake.config import LakeConfig
from firmlake.datasets import GOLD_COLUMNS, Dataset
from firmlake.plans.layers import Snapshots, build_gold
from firmlake.session import run_concurrently
from firmlake.sources.snapshots import read_snapshots
from firmlake.sources.tables import read_line_table, table_path, unpack_lines
from firmlake.workspace import create_working_folder


def create_scratch_lake(spark: SparkSession, **settings) -> LakeConfig:
    return LakeConfig.under(create_working_folder(spark, "lake"), **settings)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database to isolate a query from existing tables."""
    name = f"firmlake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        {"folder": create_working_folder(spark, "database")},
    )
    return name


def write_bronze_files(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    """Write a dataset's line table as text files by snapshot date and return the output folder."""
    return unpack_lines(
        read_line_table(spark, data_dir, dataset),
        create_working_folder(spark, dataset.name),
    )


def populate_bronze(
    spark: SparkSession,
    data_dir: str,
    lake: LakeConfig,
    predicate: Column | str = "true",
) -> DataFrame:
    """Write the rows of both line tables that match ``predicate`` as bronze files, and return those rows."""

    def write_dataset(dataset: Dataset) -> DataFrame:
        lines = read_line_table(spark, data_dir, dataset).filter(predicate)
        unpack_lines(lines, lake.bronze_of(dataset))
        return lines

    companies, partners = run_concurrently(spark, write_dataset, lake.datasets)
    return companies.unionByName(partners)


def write_gold(
    spark: SparkSession, data_dir: str, gold_path: str, snapshots: Snapshots = None
) -> None:
    companies_path, partners_path = (
        table_path(spark, data_dir, name) for name in ("companies", "partners")
    )
    build_gold(spark, companies_path, partners_path, gold_path, snapshots)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return read_snapshots(spark, gold_path, GOLD_COLUMNS)
