"""Spark session utilities. The CLI builds its session here; the library accepts any SparkSession."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "firmlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that are expensive relative to their input size.

    Spark sizes tasks by input size, so these stages need an explicit partition count.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, job: Callable, items: Sequence) -> list:
    """Run ``job`` concurrently on a few items, so one job's straggler tasks do not leave the cluster idle.

    Returns the results in input order. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
