"""CSV exports from the published table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.datasets import PROFILE_COLUMNS
from firmlake.operators.timeline import filter_snapshot
from firmlake.sources.catalog import profile_table_name, run_sql
from firmlake.sources.exports import Export, export_csv

PREVIEW_ROWS = 40


def export_preview(
    spark: SparkSession, database: str, snapshot: date | None, output: str
) -> Export:
    """Export up to 40 arbitrary rows of a snapshot to verify that it can be queried through the catalog."""
    profiles = filter_snapshot(spark.table(profile_table_name(database)), snapshot)
    return export_csv(profiles.select(*PROFILE_COLUMNS).limit(PREVIEW_ROWS), output)


def export_query(
    spark: SparkSession,
    sql: str,
    database: str,
    output: str,
    params: dict | None = None,
    **dataframes: DataFrame,
) -> Export:
    """Run SQL against a database with :func:`run_sql` and export the full result as CSV."""
    return export_csv(run_sql(spark, sql, database, params, **dataframes), output)
