"""Ingestion monitoring: hourly landing metrics and request fulfilment status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.datasets import SNAPSHOT
from firmlake.functions.clock import is_late, utc_hour_start, utc_timestamp
from firmlake.operators.manifest import resolve_requests
from firmlake.sources.keyed import KeyedTable
from firmlake.streaming.runner import StreamConfig

# The scheduled run starts at this hour, UTC.
DUE_HOUR = 6

_HOUR_KEY = {"dataset": "string", "hour_start": "timestamp_ltz"}
_HOURLY_METRICS = ["file_count", "line_count", "byte_count", "late_lines"]


def hourly_landings(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark,
        root,
        {**_HOUR_KEY, **dict.fromkeys(_HOURLY_METRICS, "bigint")},
        list(_HOUR_KEY),
    )


def monitor_landings(
    lines_df: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain file, line, byte and late-line counts per ``dataset`` and UTC hour from a stream of line-table rows.

    Lines are pre-aggregated per file before the shuffle. The per-file totals are stored in a separate table, and
    each micro-batch re-aggregates them for the affected hours, so a file that spans batches is counted once.
    """
    file_key = {**_HOUR_KEY, SNAPSHOT: "date", "page": "bigint"}
    files_table = KeyedTable(
        table.spark,
        f"{table.root}/files",
        {**table.columns, **file_key},
        list(file_key),
    )
    file_metrics_df = (
        lines_df.withColumn("hour_start", utc_hour_start(F.col("landed_at")))
        .groupBy(*file_key)
        .agg(
            F.lit(1).cast("bigint").alias("file_count"),
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("raw_line")).alias("byte_count"),
            F.count_if(is_late(F.col("landed_at"), F.col(SNAPSHOT))).alias(
                "late_lines"
            ),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = files_table.merge(batch_df, str(batch_id))
        affected_df = files_table.read().join(
            changed_df.select(*_HOUR_KEY).distinct(), list(_HOUR_KEY), "left_semi"
        )
        hourly_df = affected_df.groupBy(*_HOUR_KEY).agg(
            *(F.sum(name).alias(name) for name in _HOURLY_METRICS)
        )
        table.merge(hourly_df, str(batch_id))

    return config.each_batch(file_metrics_df, upsert_batch, "update")


def request_states_table(spark: SparkSession, root: str) -> KeyedTable:
    columns = {
        "request_id": "bigint",
        "archive_path": "string",
        "published_at": "timestamp_ltz",
        "fulfilment": "string",
    }
    return KeyedTable(spark, root, columns, ["request_id"])


def track_fulfilment(
    requests_df: DataFrame,
    published_df: DataFrame,
    table: KeyedTable,
    config: StreamConfig,
    num_salts: int | None = None,
) -> StreamingQuery:
    """Mark each request as waiting, then as on time or late once its archive is published. Either may arrive first.

    A stream-stream outer join would require a watermark. Instead, the inner join is unioned with all requests,
    and a match in the same or a later batch replaces the unmatched row. Adaptive query execution does not split
    skewed join state, so the join key is salted into ``num_salts`` buckets, by default one per core of the
    cluster. The salt count is persisted with the checkpoint.
    """
    num_salts = config.settle(
        table.spark, "salts", num_salts or table.spark.sparkContext.defaultParallelism
    )
    salted_requests_df = (
        resolve_requests(requests_df)
        .filter("dataset_known")
        .select(
            "request_id",
            "archive_path",
            utc_timestamp(F.col("run_date"), DUE_HOUR).alias("due_at"),
        )
        .withColumn("salt", F.pmod(F.hash("request_id"), F.lit(num_salts)))
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    salted_archives_df = published_df.select(
        "archive_path", "published_at", exploded_salts.alias("salt")
    )
    updates_df = salted_requests_df.join(
        salted_archives_df, ["archive_path", "salt"]
    ).unionByName(salted_requests_df, allowMissingColumns=True)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        published_at = F.col("published_at")
        status = (
            F.when(published_at.isNull(), "waiting")
            .when(published_at <= F.col("due_at"), "on_time")
            .otherwise("late")
        )
        latest_df = batch_df.groupBy("request_id", "archive_path", "due_at").agg(
            F.max(published_at).alias("published_at")
        )
        table.merge(latest_df.withColumn("fulfilment", status), str(batch_id))

    return config.each_batch(updates_df, upsert_batch, "append")
