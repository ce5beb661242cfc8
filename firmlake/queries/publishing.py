"""Queries that publish gold as a SQL table, export results and run the monthly pipeline end to end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.config import LakeConfig
from firmlake.datasets import GOLD_COLUMNS
from firmlake.operators.manifest import dataset_pages
from firmlake.operators.timeline import (
    Timeline,
    filter_latest_snapshot,
    get_latest_snapshot,
)
from firmlake.plans.monthly import FIRST_RUN_DATE, backfill, run_month
from firmlake.plans.publish import PREVIEW_ROWS, export_query, export_preview
from firmlake.queries.scratch import (
    create_scratch_database,
    create_scratch_lake,
    write_gold,
)
from firmlake.sources.catalog import profile_table_name, register_profile_table, run_sql
from firmlake.sources.tables import read_table, table_path

_SNAPSHOT_TOTALS = """
    SELECT snapshot_date,
           count(*) AS company_rows,
           sum(qtde_socios) AS partner_total,
           count_if(flag_socio_estrangeiro) AS foreign_rows,
           count_if(doc_alvo) AS target_rows
    FROM cnpjs
    GROUP BY snapshot_date
"""
_NAMED_TARGETS = """
    SELECT cnpj, razao_social, qtde_socios, flag_socio_estrangeiro
    FROM (SELECT cnpj, max(qtde_socios) AS qtde_socios, max(flag_socio_estrangeiro) AS flag_socio_estrangeiro
          FROM cnpjs
          WHERE snapshot_date = :snapshot AND doc_alvo
          GROUP BY cnpj)
    JOIN (SELECT cnpj, min(nullif(razao_social, '')) AS razao_social
          FROM {companies}
          WHERE snapshot_date = :snapshot
          GROUP BY cnpj) USING (cnpj)
"""


def _create_lake(spark: SparkSession, data_dir: str) -> LakeConfig:
    source_path = table_path(spark, data_dir, "source_archives")
    return create_scratch_lake(
        spark, database=create_scratch_database(spark), source=source_path
    )


def _create_published_lake(spark: SparkSession, data_dir: str) -> LakeConfig:
    lake = _create_lake(spark, data_dir)
    write_gold(spark, data_dir, lake.gold)
    register_profile_table(spark, lake.database, lake.gold)
    return lake


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register gold as an external table and read all rows through the catalog."""
    return spark.table(
        profile_table_name(_create_published_lake(spark, data_dir).database)
    ).select(*GOLD_COLUMNS)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview: the latest snapshot's first 40 rows ordered by all columns, nulls last."""
    return (
        filter_latest_snapshot(external_table(spark, data_dir))
        .orderBy(*map(F.asc_nulls_last, GOLD_COLUMNS))
        .limit(PREVIEW_ROWS)
    )


def publish_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register gold in two batches (the first snapshot, then the rest), and query per-snapshot totals."""
    lake = _create_lake(spark, data_dir)
    snapshot_dates = Timeline.of(read_table(spark, data_dir, "companies")).dates
    for batch in (snapshot_dates[:1], snapshot_dates[1:]):
        write_gold(spark, data_dir, lake.gold, batch)
        register_profile_table(spark, lake.database, lake.gold)
    return run_sql(spark, _SNAPSHOT_TOTALS, lake.database)


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 40 arbitrary rows from the published table's latest snapshot as the final step of a run."""
    lake = _create_published_lake(spark, data_dir)
    latest_date = get_latest_snapshot(read_table(spark, data_dir, "companies"))
    return export_preview(spark, lake.database, latest_date, lake.results).read(spark)


def query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published table for current targets, join their names and export the result as CSV."""
    companies = read_table(spark, data_dir, "companies")
    lake = _create_published_lake(spark, data_dir)
    latest_date = get_latest_snapshot(companies)
    export = export_query(
        spark,
        _NAMED_TARGETS,
        lake.database,
        lake.results,
        {"snapshot": latest_date},
        companies=companies,
    )
    return export.read(spark)


def monthly_snapshot_run(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Process one month of archives through bronze, silver and gold, then publish the table and its preview."""
    return spark.table(
        run_month(spark, _create_lake(spark, data_dir), run_date).table
    ).select(*GOLD_COLUMNS)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every month from the first scheduled run through the latest month with an archive."""
    latest_month = get_latest_snapshot(
        dataset_pages(read_table(spark, data_dir, "source_archives"))
    )
    report = backfill(
        spark,
        _create_lake(spark, data_dir),
        FIRST_RUN_DATE,
        latest_month or FIRST_RUN_DATE,
    )
    return spark.table(report.table).select(*GOLD_COLUMNS)
