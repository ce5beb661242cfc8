"""End-to-end monthly pipeline, from the registry's archives to the published table.

Each month is all or nothing: a missing dataset or failed page would silently undercount partners, so that
month's silver and gold are left unchanged. Other months are still processed.
"""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.config import LakeConfig
from firmlake.datasets import DATASETS, SNAPSHOT
from firmlake.operators.manifest import dataset_pages, build_requests, resolve_requests
from firmlake.plans.extract import land_downloads
from firmlake.plans.layers import build_layers, reload_late_snapshots
from firmlake.plans.publish import export_preview
from firmlake.sources import bronze
from firmlake.sources.archives import from_table, list_archives, log_failures
from firmlake.sources.catalog import register_profile_table
from firmlake.sources.download import WebSource, download, is_http_url
from firmlake.sources.exports import Export
from firmlake.sources.snapshots import (
    list_finished_snapshots,
    snapshot_folder,
    list_snapshots,
)

log = logging.getLogger(__name__)

FIRST_RUN_DATE = date(2025, 1, 1)
# Object stores return 403 for a missing file when the caller lacks list permission.
_NO_SUCH_PAGE = (403, 404, 410)


class RunReport(NamedTuple):
    """Result of a run: table name, published snapshots, failure reasons by snapshot and preview export."""

    table: str
    published: list[date]
    failed: dict[date, str]
    preview: Export | None


def run_month(spark: SparkSession, lake: LakeConfig, run_date: date) -> RunReport:
    """Load the archives for the month of ``run_date`` as that date's snapshot, overwriting any previous run."""
    pages = _list_published_pages(spark, lake, [run_date.replace(day=1)])
    return _run_pipeline(
        lake, pages.withColumn(SNAPSHOT, F.lit(run_date)), [run_date], months_at_once=1
    )


def backfill(
    spark: SparkSession,
    lake: LakeConfig,
    first_month: date,
    last_month: date,
    months_at_once: int = 6,
) -> RunReport:
    """Load every unfinished month in the range, using the first of the month as the snapshot date.

    Months are processed in batches of ``months_at_once``, so an interruption loses at most one batch of work.
    """
    first_index, last_index = (
        month.year * 12 + month.month - 1 for month in (first_month, last_month)
    )
    months = [
        date(index // 12, index % 12 + 1, 1)
        for index in range(first_index, last_index + 1)
    ]
    pending = sorted(set(months).difference(list_finished_snapshots(spark, lake.gold)))
    return _run_pipeline(
        lake, _list_published_pages(spark, lake, pending), pending, months_at_once
    )


def reload_late_months(spark: SparkSession, lake: LakeConfig) -> tuple[date, ...]:
    """Rebuild and return the finished snapshots that received late bronze files after gold was written.

    A snapshot whose last landing failed or was interrupted may mix pages from two source releases. It is logged
    and skipped until the month is rerun.
    """
    finished = list_finished_snapshots(spark, lake.gold)
    for snapshot in [
        day for day in finished if bronze.is_landing_incomplete(spark, lake.bronze, day)
    ]:
        log.error(
            "snapshot %s is not reloaded, as its last landing did not complete; run the month again",
            snapshot,
        )
        finished.remove(snapshot)
    build_times = (
        bronze.list_landings(spark, [lake.gold])
        .groupBy(SNAPSHOT)
        .agg(F.min("landed_at").alias("built_at"))
    )
    landings = bronze.list_landings(
        spark, [lake.bronze_of(dataset) for dataset in lake.datasets]
    )
    latest_landings = (
        landings.groupBy(SNAPSHOT)
        .agg(F.max("landed_at").alias("landed_at"))
        .join(build_times, SNAPSHOT)
    )
    unprocessed = latest_landings.filter(
        F.col(SNAPSHOT).isin(finished) & (F.col("landed_at") > F.col("built_at"))
    )
    reloaded = reload_late_snapshots(lake, unprocessed)
    register_profile_table(spark, lake.database, lake.gold)
    return reloaded


def _list_published_pages(
    spark: SparkSession, lake: LakeConfig, months: list[date]
) -> DataFrame:
    if is_http_url(lake.source):
        archives = resolve_requests(
            build_requests(spark, DATASETS, months, lake.pages)
        ).select("archive_path")
    elif lake.source.endswith(".parquet"):
        archives = from_table(spark.read.parquet(lake.source))
    else:
        archives = list_archives(
            spark, lake.source, [f"{month:%Y-%m}" for month in months]
        )
    in_range = F.col(SNAPSHOT).between(
        min(months, default=None), max(months, default=None)
    )
    return dataset_pages(archives).filter(in_range)


def _run_pipeline(
    lake: LakeConfig, pages: DataFrame, snapshots: list[date], months_at_once: int
) -> RunReport:
    spark = pages.sparkSession
    if is_http_url(lake.source):
        failed = _find_unlisted_pages(spark, lake, snapshots)
    else:
        failed = _find_missing_datasets(pages, snapshots)
    complete = [snapshot for snapshot in snapshots if snapshot not in failed]
    for start in range(0, len(complete), months_at_once):
        batch = complete[start : start + months_at_once]
        failed |= _land_pages(lake, pages.filter(F.col(SNAPSHOT).isin(batch)), batch)
        if landed := [snapshot for snapshot in batch if snapshot not in failed]:
            build_layers(spark, lake, landed)
    for snapshot, reason in sorted(failed.items()):
        log.error("snapshot %s was not published: %s", snapshot, reason)

    table = register_profile_table(spark, lake.database, lake.gold)
    published = [snapshot for snapshot in complete if snapshot not in failed]
    preview = (
        export_preview(spark, lake.database, published[-1], lake.results)
        if published
        else None
    )
    return RunReport(table, published, failed, preview)


def _find_missing_datasets(pages: DataFrame, snapshots: list[date]) -> dict[date, str]:
    present = dict(pages.groupBy(SNAPSHOT).agg(F.collect_set("dataset")).collect())
    missing = {
        day: [name for name in DATASETS if name not in present.get(day, ())]
        for day in snapshots
    }
    return {
        day: f"no archive of {' or '.join(names)}"
        for day, names in missing.items()
        if names
    }


def _find_unlisted_pages(
    spark: SparkSession, lake: LakeConfig, snapshots: list[date]
) -> dict[date, str]:
    """Return failure reasons for snapshots where a page adjacent to the configured ones exists or may exist."""
    adjacent = {
        page + step for page in lake.pages for step in (-1, 1) if page + step >= 0
    }.difference(lake.pages)
    probes = resolve_requests(build_requests(spark, DATASETS, snapshots, adjacent))
    responses = download(
        probes,
        WebSource(lake.source),
        bronze.downloads_folder(lake.bronze),
        lake.download,
    )
    unexpected_responses = responses.filter(
        ~F.zeroifnull("final_status").isin(*_NO_SUCH_PAGE)
    )
    reason = F.concat_ws(
        " is not among the listed pages: ",
        "archive_path",
        F.coalesce("error", F.lit("it exists")),
    )
    return dict(unexpected_responses.groupBy("run_date").agg(F.min(reason)).collect())


def _land_pages(
    lake: LakeConfig, pages: DataFrame, snapshots: list[date]
) -> dict[date, str]:
    """Land the pages in bronze and return failure reasons by snapshot."""
    spark = pages.sparkSession
    existing_partitions = [
        (snapshot, snapshot_folder(lake.bronze_of(dataset), snapshot))
        for dataset in lake.datasets
        for snapshot in list_snapshots(spark, lake.bronze_of(dataset))
        if snapshot in snapshots
    ]
    for snapshot in snapshots:
        bronze.record_landing(spark, lake.bronze, snapshot, complete=False)
    if is_http_url(lake.source):
        downloads = download(
            pages,
            WebSource(lake.source),
            bronze.downloads_folder(lake.bronze),
            lake.download,
        )
        outcomes = land_downloads(downloads, lake.bronze)
    else:
        outcomes = bronze.write_report(
            bronze.land_archives(pages, lake.bronze), lake.bronze
        )

    first_failure = F.min(F.concat_ws(": ", "archive_path", "error"))
    reason = F.format_string(
        "%d of its pages failed, first %s", F.count("*"), first_failure
    )
    failed = dict(
        outcomes.filter(F.col("error").isNotNull())
        .groupBy(SNAPSHOT)
        .agg(reason)
        .collect()
    )
    if failed:
        log_failures(outcomes)
    if reloaded_folders := [
        folder for snapshot, folder in existing_partitions if snapshot not in failed
    ]:
        bronze.truncate_stale_pages(reloaded_folders, outcomes)
    for snapshot in set(snapshots).difference(failed):
        bronze.record_landing(spark, lake.bronze, snapshot, complete=True)
    return failed
