"""Plan extraction: resolve each request to an archive and check whether the registry has published it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT, get_dataset
from firmlake.functions import paths


def build_requests(
    spark: SparkSession,
    datasets: Collection[str],
    run_dates: Collection[date],
    pages: Collection[int],
) -> DataFrame:
    """Build one extract request per dataset, run date and page. Raises an error for an unknown dataset."""
    names = [get_dataset(name).name for name in datasets]
    return spark.range(1).select(
        F.explode(F.lit(names)).alias("tap_stream_id"),
        F.explode(F.lit(list(run_dates)).cast("array<date>")).alias("run_date"),
        F.explode(F.lit(list(pages)).cast("array<bigint>")).alias("page"),
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``dataset_known``, ``source_month`` and ``archive_path``, which is null for an unknown dataset."""
    dataset = F.col("tap_stream_id")
    run_date = F.col("run_date")
    return requests.withColumns(
        {
            "dataset_known": paths.is_known_dataset(dataset),
            "source_month": paths.source_month(run_date),
            "archive_path": paths.archive_path(dataset, run_date, F.col("page")),
        }
    )


def with_configured_path(requests: DataFrame) -> DataFrame:
    """Add ``bronze_path``, built from the request's bucket and folder template, or null for an unknown dataset."""
    dataset = F.col("tap_stream_id")
    folder = paths.render_folder_template(F.col("s3_directory"), F.col("run_date"))
    path = F.concat(
        "bucket_name",
        F.lit("/"),
        folder,
        paths.bronze_file_name(dataset, F.col("page")),
    )
    return requests.withColumn(
        "bronze_path", F.when(paths.is_known_dataset(dataset), path)
    )


def extraction_manifest(requests: DataFrame) -> DataFrame:
    """Return the source archive and configured destination path for each request."""
    planned = with_configured_path(resolve_requests(requests))
    return planned.select(
        "request_id", "dataset_known", "source_month", "archive_path", "bronze_path"
    )


def with_recorded_faults(
    requests: DataFrame, faults: DataFrame, max_attempts: int
) -> DataFrame:
    """Attach the ``faults`` recorded for each request's attempts up to ``max_attempts``, for a mirror to replay."""
    applicable_faults = faults.filter(F.col("attempt_no").between(1, max_attempts))
    sorted_faults = F.sort_array(
        F.collect_set(F.struct("attempt_no", "http_status"))
    ).alias("faults")
    return requests.join(
        applicable_faults.groupBy("request_id").agg(sorted_faults), "request_id", "left"
    )


def dataset_pages(archives: DataFrame) -> DataFrame:
    """Filter published files to dataset pages, adding the dataset name, first day of the month and page number."""
    path = F.col("archive_path")
    return archives.filter(paths.is_archive_path(path)).withColumns(
        {
            "dataset": paths.archive_dataset(path),
            SNAPSHOT: paths.archive_month(path),
            "page": paths.archive_page(path),
        }
    )


def check_month_completeness(requests: DataFrame, published: DataFrame) -> DataFrame:
    """Report missing pages per month and dataset, or the completion time if all requested pages are published."""
    valid_requests = resolve_requests(requests).filter("dataset_known")
    pages = valid_requests.select(
        "source_month", F.col("tap_stream_id").alias("dataset"), "page", "archive_path"
    ).distinct()
    is_missing = F.col("published_at").isNull()
    return (
        pages.join(
            published.select("archive_path", "published_at"), "archive_path", "left"
        )
        .groupBy("source_month", "dataset")
        .agg(
            F.count("*").alias("pages_requested"),
            F.count_if(is_missing).alias("pages_missing"),
            F.min(F.when(is_missing, F.col("page"))).alias("first_missing_page"),
            F.when(~F.bool_or(is_missing), F.max("published_at")).alias("complete_at"),
        )
    )
