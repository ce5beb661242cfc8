"""Ingestion queries that resolve extract requests and load archives into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.config import LakeConfig
from firmlake.operators import manifest
from firmlake.plans.delivery import deliver_pages
from firmlake.plans.extract import extract_requested, fetch
from firmlake.queries.scratch import create_scratch_lake
from firmlake.sources import folders
from firmlake.sources.archives import (
    from_table,
    inspect_archives,
    log_failures,
    scan_archives,
)
from firmlake.sources.bronze import land_archives, read_lines, write_report
from firmlake.sources.download import DownloadPolicy, MirrorSource
from firmlake.sources.tables import read_table, unpack_archives
from firmlake.workspace import create_working_folder

_WITHOUT_WAITS = DownloadPolicy(backoff_factor=0)


def _build_mirror_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MirrorSource]:
    """Return the requests with their recorded download faults, and a mirror of the requested archives."""
    requests = read_table(spark, data_dir, "extract_requests")
    requested_paths = (
        manifest.resolve_requests(requests).select("archive_path").distinct()
    )
    archives = read_table(spark, data_dir, "source_archives").join(
        requested_paths, "archive_path", "left_semi"
    )
    mirror_dir = create_working_folder(spark, "mirror")
    unpack_archives(archives, mirror_dir, F.col("archive_path"))
    faults = read_table(spark, data_dir, "download_faults")
    return manifest.with_recorded_faults(
        requests, faults, _WITHOUT_WAITS.retries + 1
    ), MirrorSource(mirror_dir)


def read_landed_lines(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """Read every line in the lake's bronze layer with its ``dataset``, snapshot date and ``page``."""
    for dataset in lake.datasets:
        folders.create(spark, lake.bronze_of(dataset))
    companies, partners = (
        read_lines(spark, lake.bronze_of(dataset)).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in lake.datasets
    )
    return companies.unionByName(partners)


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's dataset and resolve its source month, archive path and dated bronze path."""
    return manifest.extraction_manifest(read_table(spark, data_dir, "extract_requests"))


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every requested page has been published for each month and dataset."""
    requests = read_table(spark, data_dir, "extract_requests")
    return manifest.check_month_completeness(
        requests, read_table(spark, data_dir, "source_archives")
    )


def archive_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the requested archives, retrying transient failures, and return each request's outcome."""
    downloads = fetch(
        *_build_mirror_source(spark, data_dir),
        create_working_folder(spark, "downloads"),
        _WITHOUT_WAITS,
    )
    return downloads.select(
        "request_id", "outcome", "attempts", "final_status", "size_bytes", "sha256"
    )


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download and unzip every requested page into bronze, and return the ingested lines."""
    lake = create_scratch_lake(spark)
    extract_requested(
        *_build_mirror_source(spark, data_dir), lake.bronze, _WITHOUT_WAITS
    )
    return read_landed_lines(spark, lake).withColumn(
        "page", F.col("page").cast("bigint")
    )


def configured_path_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requested page as one CSV file to its configured bucket and dated folder, and report the outcome."""
    report = deliver_pages(
        *_build_mirror_source(spark, data_dir),
        create_working_folder(spark, "buckets"),
        _WITHOUT_WAITS,
    )
    return report.drop("archive_path", "error")


def bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid published page into its monthly bronze snapshot, and return the ingested lines."""
    lake = create_scratch_lake(spark)
    pages = manifest.dataset_pages(
        from_table(read_table(spark, data_dir, "source_archives"))
    )
    log_failures(write_report(land_archives(pages, lake.bronze), lake.bronze))
    return read_landed_lines(spark, lake)


def zip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of ZIP files as lines tagged with their source archive and member, and report corrupt archives."""
    # Archive paths can contain arbitrary text, so use their SHA-256 hashes as file names.
    file_name = F.concat(F.sha2("archive_path", 256), F.lit(".zip"))
    files = unpack_archives(
        read_table(spark, data_dir, "source_archives"),
        create_working_folder(spark, "zips"),
        file_name,
    )
    scan = scan_archives(files)
    write_report(scan.corrupt, create_working_folder(spark, "scan"))
    return scan.lines


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each published file's ZIP validity, contents and risk of path traversal (Zip Slip)."""
    archives = from_table(read_table(spark, data_dir, "source_archives"))
    metadata_columns = ["archive_path", "size_bytes"]
    findings = inspect_archives(
        archives.withColumn("size_bytes", F.octet_length("archive").cast("bigint")),
        metadata_columns,
    )
    metric_columns = findings.drop(*metadata_columns, "error").columns
    return findings.select(
        *metadata_columns, F.col("error").isNull().alias("sound"), *metric_columns
    )
