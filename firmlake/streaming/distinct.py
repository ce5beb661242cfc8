"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.datasets import SNAPSHOT
from firmlake.operators.skew import lookup
from firmlake.sources import folders
from firmlake.sources.snapshots import (
    require_snapshot_date,
    read_snapshots,
    list_snapshots,
)
from firmlake.streaming.runner import StreamConfig
from firmlake.workspace import materialize_with_metrics, release


def append_distinct(df: DataFrame, root: str, config: StreamConfig) -> StreamingQuery:
    """Append distinct rows that are not already in their snapshot partition, using null-safe equality.

    Rows are deduplicated against the target table, so no streaming state accumulates, and each micro-batch reads only
    the partitions it affects. Writes are idempotent: a replayed batch appends only the rows that are still missing.
    """
    if folders.exists(df.sparkSession, f"{root}/_spark_metadata"):
        raise ValueError(
            f"{root} has the log of a file sink, which would hide these rows from readers"
        )
    folders.create(df.sparkSession, root)

    def append_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        distinct_df, metrics = materialize_with_metrics(
            require_snapshot_date(batch_df).distinct(),
            snapshots=F.collect_set(SNAPSHOT),
        )
        new_df = distinct_df
        if affected_snapshots := set(list_snapshots(spark, root)).intersection(
            metrics["snapshots"]
        ):
            new_df = lookup(
                distinct_df,
                read_snapshots(spark, root, dict(df.dtypes), affected_snapshots),
                df.columns,
                "left_anti",
            )
        new_df.write.mode("append").partitionBy(SNAPSHOT).parquet(root)
        release(distinct_df)

    return config.each_batch(df, append_batch, "append")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows regardless of how late they arrive, including across restarts.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to the task that holds its state. To
    limit skew, each task first deduplicates locally, like the partial aggregation in a batch job.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.cast(batch.schema).to_batches()
