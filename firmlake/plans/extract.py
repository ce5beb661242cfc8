"""Extraction: download the requested archives and land their lines in bronze."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT
from firmlake.operators.manifest import build_requests, resolve_requests
from firmlake.operators.skew import lookup
from firmlake.sources.archives import log_failures
from firmlake.sources.bronze import downloads_folder, land_archives, write_report
from firmlake.sources.download import (
    DEFAULT_POLICY,
    DownloadPolicy,
    Source,
    download,
    create_source,
)
from firmlake.sources.files import repartition_across_cores


def fetch(
    requests: DataFrame,
    source: Source,
    target: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Download the requested archives into ``target`` and add an ``outcome`` to each request.

    Downloads are deduplicated, so equivalent requests share a single download.
    """
    resolved = resolve_requests(requests)
    download_keys = [
        name for name in ("archive_path", "faults") if name in resolved.columns
    ]
    downloads = download(
        resolved.filter("dataset_known").select(*download_keys).distinct(),
        source,
        target,
        policy,
    )
    outcome = (
        F.when(~F.col("dataset_known"), "unknown_dataset")
        .when(F.col("error").isNull(), "ok")
        .otherwise("failed")
    )
    return (
        lookup(resolved, downloads, download_keys, "left")
        .fillna({"attempts": 0})
        .withColumn("outcome", outcome)
    )


def land_downloads(downloads: DataFrame, target: str) -> DataFrame:
    """Land each downloaded page once. Returns one row per page and ``error``, which is null on success."""
    pages = downloads.select(
        "dataset", SNAPSHOT, "page", "archive_path", "archive", "error"
    ).distinct()
    landed = land_archives(
        repartition_across_cores(pages.filter(F.col("error").isNull())), target
    )
    failed = pages.filter(F.col("error").isNotNull()).drop("archive")
    return write_report(landed.unionByName(failed, allowMissingColumns=True), target)


def extract_requested(
    requests: DataFrame,
    source: Source,
    target: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Download and land the requested pages. Failures are logged and reported without affecting other pages."""
    fetched = fetch(requests, source, downloads_folder(target), policy)
    dataset_error = F.when(
        ~F.col("dataset_known"),
        F.format_string("unknown dataset '%s'", "tap_stream_id"),
    )
    pages = fetched.withColumn("error", F.coalesce(dataset_error, "error"))
    report = land_downloads(
        pages.withColumnsRenamed({"tap_stream_id": "dataset", "run_date": SNAPSHOT}),
        target,
    )
    log_failures(report)
    return report


def extract(
    spark: SparkSession,
    dataset: str,
    run_date: date,
    pages: Collection[int],
    target: str,
    source: str,
    policy: DownloadPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Land pages for one dataset and run date from a URL or mirror. Raises if the dataset is unknown."""
    requests = build_requests(spark, [dataset], [run_date], pages)
    return extract_requested(requests, create_source(spark, source), target, policy)
