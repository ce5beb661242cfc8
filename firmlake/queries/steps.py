"""Individual steps of the silver and gold jobs, returned with their inputs for debugging unexpected values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import COMPANIES, PARTNERS, SNAPSHOT
from firmlake.functions import paths
from firmlake.functions.numbers import comma_float, comma_to_point, parse_padded_integer
from firmlake.functions.rules import DEFAULT_RULES
from firmlake.operators.profile import (
    company_profiles,
    partner_summary,
    with_partner_summary,
    with_profile,
)
from firmlake.operators.records import parse_text_records, parse_typed_records
from firmlake.operators.timeline import filter_latest_snapshot, get_latest_snapshot
from firmlake.queries.scratch import write_bronze_files
from firmlake.sources.bronze import read_lines
from firmlake.sources.snapshots import read_snapshots, replace_snapshots
from firmlake.sources.tables import read_line_table, read_silver, read_table, table_path
from firmlake.workspace import create_working_folder

_KEY = [SNAPSHOT, "cnpj"]
_COMPANY = [*_KEY, "cod_porte"]
_ROLE = "codigo_qualificacao_socio"
_COUNT = "qtde_socios"
_FLAG = "flag_socio_estrangeiro"


def snapshot_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's run date as the registry's monthly folder name."""
    month = paths.source_month(F.col("run_date")).alias("source_month")
    return read_table(spark, data_dir, "extract_requests").select(
        "request_id", "run_date", month
    )


def snapshot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each request's folder template with its run date and month."""
    folder = paths.render_folder_template(
        F.col("s3_directory"), F.col("run_date")
    ).alias("folder")
    return read_table(spark, data_dir, "extract_requests").select(
        "request_id", "s3_directory", folder
    )


def scan_companies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the company CSV files by position with their six-column schema, without writing to silver."""
    return parse_typed_records(
        read_lines(spark, write_bronze_files(spark, data_dir, COMPANIES)), COMPANIES
    )


def scan_partners_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the partner CSV files by position with their five-column schema, without writing to silver."""
    return parse_typed_records(
        read_lines(spark, write_bronze_files(spark, data_dir, PARTNERS)), PARTNERS
    )


def capital_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw share capital string from each non-empty company line."""
    records = parse_text_records(
        read_line_table(spark, data_dir, COMPANIES), list(COMPANIES.fields)
    )
    return records.select(*_KEY, F.col("capital_social").alias("capital_text"))


def decimal_comma_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every comma in the share capital string with a decimal point."""
    return capital_as_string(spark, data_dir).withColumn(
        "with_point", comma_to_point(F.col("capital_text"))
    )


def capital_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share capital string and its parsed float value."""
    return capital_as_string(spark, data_dir).withColumn(
        "capital_social", comma_float(F.col("capital_text"))
    )


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write companies partitioned by snapshot, then overwrite only the latest partition with deduplicated rows."""
    companies = read_table(spark, data_dir, "companies")
    silver_path = create_working_folder(spark, "silver")
    replace_snapshots(companies, silver_path)
    replace_snapshots(filter_latest_snapshot(companies).distinct(), silver_path)
    return read_snapshots(spark, silver_path, COMPANIES.silver_columns)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot of the silver partners table."""
    latest_date = get_latest_snapshot(read_table(spark, data_dir, "partners"))
    return read_snapshots(
        spark,
        table_path(spark, data_dir, "partners"),
        PARTNERS.silver_columns,
        [latest_date],
    )


def role_code_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's role code and its parsed integer value."""
    role_number = parse_padded_integer(F.col(_ROLE)).alias("role_number")
    return read_table(spark, data_dir, "partners").select(*_KEY, _ROLE, role_number)


def partner_foreign_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's role code and whether it indicates a foreign partner."""
    is_foreign = DEFAULT_RULES.is_foreign(F.col(_ROLE)).alias(_FLAG)
    return read_table(spark, data_dir, "partners").select(*_KEY, _ROLE, is_foreign)


def distinct_partner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct partner documents per snapshot and CNPJ."""
    return partner_summary(read_table(spark, data_dir, "partners")).select(
        *_KEY, _COUNT
    )


def any_foreign_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether any partner is foreign, per snapshot and CNPJ."""
    return partner_summary(read_table(spark, data_dir, "partners")).select(*_KEY, _FLAG)


def join_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join companies to their partner count, which is null for companies without partners."""
    return with_partner_summary(*read_silver(spark, data_dir)).select(*_COMPANY, _COUNT)


def join_foreign_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join companies to their partner count and foreign flag, both null for companies without partners."""
    return with_partner_summary(*read_silver(spark, data_dir)).select(
        *_COMPANY, _COUNT, _FLAG
    )


def fill_partner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company row with its partner count, defaulting to 0 if it has no partners."""
    return with_profile(*read_silver(spark, data_dir)).select(*_COMPANY, _COUNT)


def fill_foreign_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company row with its foreign flag, defaulting to false if it has no partners."""
    return with_profile(*read_silver(spark, data_dir)).select(*_COMPANY, _FLAG)


def target_company_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company row's size code, partner count and the target flag derived from them."""
    return with_profile(*read_silver(spark, data_dir)).select(
        *_COMPANY, _COUNT, "doc_alvo"
    )


def gold_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows in their published column order, without writing them."""
    return company_profiles(*read_silver(spark, data_dir))
