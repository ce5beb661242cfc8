"""Reports, estimates and extracts for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import capital, reports, sketches
from firmlake.operators.dossiers import company_dossiers
from firmlake.operators.timeline import filter_latest_month
from firmlake.plans.incremental import add_partner_sketches
from firmlake.sources.exports import export_json
from firmlake.sources.snapshots import read_snapshots
from firmlake.sources.tables import read_silver, read_table
from firmlake.workspace import create_working_folder


def profile_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate company profiles by legal form and size code, with all subtotals."""
    return reports.segment_cube(*read_silver(spark, data_dir))


def monthly_profile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month company and target counts by legal form."""
    return reports.profile_trend(*read_silver(spark, data_dir))


def partner_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partner count distribution per size code, to evaluate alternative target thresholds."""
    return reports.partner_count_histogram(*read_silver(spark, data_dir))


def top_targets_by_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten target companies by share capital for each legal form and month."""
    return reports.get_top_targets(*read_silver(spark, data_dir))


def capital_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total capital, exact median capital and concentration metrics by size code."""
    return capital.compute_concentration(read_table(spark, data_dir, "companies"))


def capital_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag capital that is negative or at least 100x off the peer median, e.g. from a misplaced decimal comma."""
    return capital.find_outliers(read_table(spark, data_dir, "companies"))


def partner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company count, target count and total capital for each current partner."""
    return reports.summarize_partner_portfolios(
        *filter_latest_month(*read_silver(spark, data_dir))
    )


def company_dossier_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each current profile with its nested partners as JSON documents of bounded size."""
    dossiers = company_dossiers(*filter_latest_month(*read_silver(spark, data_dir)))
    return export_json(dossiers, create_working_folder(spark, "dossiers")).read(spark)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 1% sample of current profiles, stratified to cover every combination of flags."""
    return reports.stratified_sample(
        *filter_latest_month(*read_silver(spark, data_dir)), seed
    )


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct partners by type, per month and to date, from stored mergeable summaries."""
    sketch_path = create_working_folder(spark, "sketches")
    add_partner_sketches(read_table(spark, data_dir, "partners"), sketch_path)
    return sketches.estimate_distinct_partners(
        read_snapshots(spark, sketch_path, sketches.SKETCH_COLUMNS)
    )


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of share capital by legal form for every month."""
    return sketches.estimate_capital_percentiles(
        read_table(spark, data_dir, "companies")
    )


def frequent_partner_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent CNPJs and partner documents (heavy hitters) in the partners table."""
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "partners"), ["cnpj", "documento_socio"]
    )
