"""Start streaming queries that can restart without losing or duplicating rows.

Registry files arrive weeks late and must still be processed, so no stream here has a watermark. State is
therefore kept on disk, in RocksDB, instead of on the executors' heaps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firmlake.sources import folders
from firmlake.sources.keyed import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval (such as ``"5 minutes"``) of a streaming query.

    Without ``every``, the query processes all available input and stops; the next run resumes from the checkpoint.
    """

    checkpoint: str
    every: str | None = None

    def settle(self, spark: SparkSession, name: str, value: int) -> int:
        """Pin a setting that checkpointed state depends on: persist ``value`` on first start and reuse it afterwards."""
        if saved_values := folders.list_child_names(
            spark, f"{self.checkpoint}/settled/{name}"
        ):
            return int(saved_values[0])
        folders.create_marker(spark, f"{self.checkpoint}/settled/{name}/{value}")
        return value

    def append(
        self, df: DataFrame, output_path: str, *partition_by: str
    ) -> StreamingQuery:
        """Append the stream to a Parquet file sink. Readers of ``output_path`` see only committed batches."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", output_path)
            .partitionBy(*partition_by)
        )
        return self._start(df.sparkSession, writer)

    def upsert(self, totals_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch. They are running totals, so replays are idempotent."""
        return self.each_batch(
            totals_df,
            lambda batch_df, batch_id: table.merge(batch_df, str(batch_id)),
            "update",
        )

    def each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        output_mode: str,
    ) -> StreamingQuery:
        """Call ``write_batch`` per micro-batch. It must be idempotent, as a restart may replay the last batch."""
        return self._start(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session config on start, so set the defaults temporarily. User settings take precedence.
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
