"""Data quality audits for the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.datasets import COMPANIES, DATASETS, PARTNERS, Dataset
from firmlake.operators import silver_quality
from firmlake.operators.bronze_quality import profile_files
from firmlake.plans.layers import build_layers
from firmlake.plans.quality import quarantine_lines, read_quarantine, reconcile
from firmlake.queries.scratch import populate_bronze, create_scratch_lake
from firmlake.session import run_concurrently
from firmlake.sources.tables import read_line_table, read_silver
from firmlake.workspace import create_working_folder


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with missing fields, malformed keys or values lost in casting, and record the reasons."""
    quarantine_dir = create_working_folder(spark, "quarantine")

    def quarantine_invalid_lines(dataset: Dataset) -> None:
        quarantine_lines(
            read_line_table(spark, data_dir, dataset), dataset, quarantine_dir
        )

    run_concurrently(spark, quarantine_invalid_lines, [COMPANIES, PARTNERS])
    return read_quarantine(spark, quarantine_dir)


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's field count, headers and encoding to detect issues that positional parsing would miss."""
    company_stats, partner_stats = (
        profile_files(read_line_table(spark, data_dir, dataset), dataset)
        for dataset in DATASETS.values()
    )
    return company_stats.unionByName(partner_stats)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile bronze line counts and partner row counts across layers."""
    lake = create_scratch_lake(spark)
    lines = populate_bronze(spark, data_dir, lake)
    build_layers(spark, lake)
    return reconcile(lake, lines)


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every silver column by snapshot: nulls, distinct values, and the most frequent and longest values."""
    companies, partners = read_silver(spark, data_dir)
    company_stats = silver_quality.profile_columns(companies, COMPANIES)
    return company_stats.unionByName(silver_quality.profile_columns(partners, PARTNERS))


def duplicate_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate company keys (CNPJ) within each snapshot and identify those with conflicting gold rows."""
    return silver_quality.find_duplicate_keys(*read_silver(spark, data_dir))


def orphan_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan partner keys dropped from gold by cause: late-arriving company, removed company or malformed key."""
    return silver_quality.find_orphan_keys(*read_silver(spark, data_dir))


def partner_undercount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose partners may be undercounted because document numbers are missing or shared."""
    return silver_quality.find_undercounted_companies(*read_silver(spark, data_dir))


def foreign_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the role code rule for identifying foreign partners against the partner type."""
    return silver_quality.compare_foreign_rules(*read_silver(spark, data_dir))


def code_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each code column's distribution drift from the previous snapshot to detect recoded columns."""
    companies, partners = read_silver(spark, data_dir)
    company_code_columns = [
        "natureza_juridica",
        "qualificacao_responsavel",
        "cod_porte",
    ]
    company_drift = silver_quality.compute_distribution_drift(
        companies, company_code_columns
    )
    partner_drift = silver_quality.compute_distribution_drift(
        partners, ["tipo_socio", "codigo_qualificacao_socio"]
    )
    return company_drift.unionByName(partner_drift)
