"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import COMPANIES, PARTNERS, SNAPSHOT, Dataset
from firmlake.queries.ingest import read_landed_lines
from firmlake.queries.scratch import write_bronze_files, create_scratch_lake
from firmlake.sources.archives import from_table
from firmlake.sources.bronze import stream_lines
from firmlake.sources.snapshots import read_snapshots
from firmlake.sources.tables import LINE_TABLES, stream_table
from firmlake.streaming import ingest, monitors, registers
from firmlake.streaming.runner import StreamConfig
from firmlake.workspace import create_working_folder


def _new_run(spark: SparkSession) -> StreamConfig:
    return StreamConfig(create_working_folder(spark, "progress"))


def stream_archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each newly published archive exactly once and count its lines in bronze."""
    lake = create_scratch_lake(spark)
    join_keys = ["dataset", SNAPSHOT, "page"]
    archives = from_table(stream_table(spark, data_dir, "source_archives"))
    outcomes = ingest.landing_outcomes_table(spark, lake.results)
    ingest.stream_to_bronze(
        archives, lake.bronze, outcomes, _new_run(spark)
    ).awaitTermination()
    joined = outcomes.read().join(
        read_landed_lines(spark, lake).groupBy(*join_keys).count(), join_keys, "left"
    )
    is_landed = F.isnull("error").alias("landed")
    line_count = F.zeroifnull("count").alias("line_count")
    return joined.select("archive_path", "dataset", SNAPSHOT, is_landed, line_count)


def _streamed_silver(
    spark: SparkSession, data_dir: str, dataset: Dataset, distinct: bool
) -> DataFrame:
    lines = stream_lines(spark, write_bronze_files(spark, data_dir, dataset))
    silver_path = create_working_folder(spark, "silver")
    ingest.stream_to_silver(
        lines, dataset, silver_path, _new_run(spark), distinct
    ).awaitTermination()
    return read_snapshots(spark, silver_path, dataset.silver_columns)


def stream_companies_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming company files into typed silver records."""
    return _streamed_silver(spark, data_dir, COMPANIES, distinct=False)


def stream_partners_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming partner files into typed silver records, deduplicating within each monthly snapshot."""
    return _streamed_silver(spark, data_dir, PARTNERS, distinct=True)


def stream_company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update gold from the company and partner streams, regardless of arrival order."""
    table = registers.live_profiles(spark, create_working_folder(spark, "gold"))
    companies, partners = (
        stream_table(spark, data_dir, name) for name in ("companies", "partners")
    )
    registers.maintain_profiles(
        companies, partners, table, _new_run(spark)
    ).awaitTermination()
    return registers.read_live_gold(table)


def stream_partner_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the first-seen date, last-seen date and latest role for each company-partner pair."""
    table = registers.partner_register(spark, create_working_folder(spark, "register"))
    registers.maintain_register(
        stream_table(spark, data_dir, "partners"), table, _new_run(spark)
    ).awaitTermination()
    return table.read()


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly counts of the files, lines, bytes and late-arriving lines ingested into bronze."""
    table = monitors.hourly_landings(spark, create_working_folder(spark, "landings"))
    companies, partners = (
        stream_table(spark, data_dir, name).withColumn("dataset", F.lit(dataset))
        for dataset, name in LINE_TABLES.items()
    )
    monitors.monitor_landings(
        companies.unionByName(partners), table, _new_run(spark)
    ).awaitTermination()
    return table.read()


def stream_request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming requests to archives and mark each as on time for its scheduled run, late or waiting."""
    table = monitors.request_states_table(
        spark, create_working_folder(spark, "requests")
    )
    requests, archives = (
        stream_table(spark, data_dir, name)
        for name in ("extract_requests", "source_archives")
    )
    monitors.track_fulfilment(
        requests, archives, table, _new_run(spark)
    ).awaitTermination()
    return table.read()
