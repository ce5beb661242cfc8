"""Month-over-month history queries for companies and partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT
from firmlake.operators import movements
from firmlake.operators.history import CHANGE_COLUMNS
from firmlake.operators.timeline import filter_snapshot, get_latest_snapshot
from firmlake.plans import incremental
from firmlake.sources.snapshots import read_snapshots
from firmlake.sources.tables import read_silver, read_table
from firmlake.workspace import create_working_folder


def _split_at_latest_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    companies = read_table(spark, data_dir, "companies")
    latest_date = get_latest_snapshot(companies)
    return companies.filter(F.col(SNAPSHOT) < F.lit(latest_date)), filter_snapshot(
        companies, latest_date
    )


def company_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earlier snapshots into a current-state table, then upsert the latest, marking absent companies inactive."""
    table = incremental.current_companies_table(
        spark, create_working_folder(spark, "current")
    )
    for companies in _split_at_latest_snapshot(spark, data_dir):
        incremental.merge_current_companies(table, companies)
    return table.read()


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 company history from earlier snapshots, then apply the latest incrementally."""
    table = incremental.company_history_table(
        spark, create_working_folder(spark, "history")
    )
    for companies in _split_at_latest_snapshot(spark, data_dir):
        incremental.extend_history(table, companies)
    return table.read()


def company_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a change data feed of company inserts, updates and deletes derived from full snapshots."""
    output_dir = create_working_folder(spark, "changes")
    incremental.write_change_feed(read_table(spark, data_dir, "companies"), output_dir)
    return read_snapshots(spark, output_dir, CHANGE_COLUMNS)


def profile_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly changes into one profile per company, recording the date it last changed."""
    table = incremental.current_profiles_table(
        spark, create_working_folder(spark, "profiles")
    )
    incremental.merge_profiles(table, *read_silver(spark, data_dir))
    return table.read()


def target_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that gained or lost target status each month, with the cause."""
    return movements.target_changes(*read_silver(spark, data_dir))


def partner_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partners who joined and left per company and month, and flag complete changes of ownership."""
    return movements.turnover(read_table(spark, data_dir, "partners"))


def partner_tenure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse monthly partner snapshots into continuous membership intervals."""
    return movements.tenure_spells(read_table(spark, data_dir, "partners"))


def company_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly survival rates and target counts for company cohorts defined by first listing month."""
    return movements.cohort_survival(*read_silver(spark, data_dir))


def size_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company transitions between size codes, which determine target eligibility."""
    return movements.size_migration(read_table(spark, data_dir, "companies"))
