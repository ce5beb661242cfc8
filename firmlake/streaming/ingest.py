"""Streaming ingestion into bronze and silver, using the same operators as the monthly batch job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmlake.datasets import SNAPSHOT, Dataset
from firmlake.operators.manifest import dataset_pages
from firmlake.operators.records import parse_typed_records
from firmlake.sources.archives import list_empty_archives, stream_archives
from firmlake.sources.bronze import land_archives
from firmlake.sources.keyed import KeyedTable
from firmlake.streaming.distinct import append_distinct
from firmlake.streaming.runner import StreamConfig

OUTCOME_COLUMNS = {
    "archive_path": "string",
    "dataset": "string",
    SNAPSHOT: "date",
    "page": "string",
    "error": "string",
}


def landing_outcomes_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of ingestion outcomes per archive; ``error`` is null on success."""
    return KeyedTable(spark, root, OUTCOME_COLUMNS, ["archive_path"])


def stream_to_bronze(
    archives: DataFrame, bronze: str, outcomes: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Ingest each incoming page into bronze and record its outcome. Corrupt archives do not fail the stream.

    Writes are idempotent: a batch replayed after a restart rewrites the same bronze files without duplicating lines.
    """
    return config.each_batch(archives, partial(_land_batch, bronze, outcomes), "append")


def watch_folder(
    source_dir: str, bronze: str, outcomes: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Ingest new files under ``source_dir`` in the same way as :func:`stream_to_bronze`.

    A zero-byte file triggers a micro-batch but produces no row, so each batch lists empty files explicitly.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        empty_archives_df = list_empty_archives(batch_df.sparkSession, source_dir).join(
            outcomes.read(), "archive_path", "left_anti"
        )
        _land_batch(bronze, outcomes, batch_df.unionByName(empty_archives_df), batch_id)

    return config.each_batch(
        stream_archives(outcomes.spark, source_dir), ingest_batch, "append"
    )


def _land_batch(
    bronze: str, outcomes: KeyedTable, archives: DataFrame, batch_id: int
) -> None:
    outcomes.merge(land_archives(dataset_pages(archives), bronze), str(batch_id))


def stream_to_silver(
    lines_df: DataFrame,
    dataset: Dataset,
    silver: str,
    config: StreamConfig,
    distinct: bool = False,
) -> StreamingQuery:
    """Parse incoming lines and append them to their silver snapshot partition, however late they arrive.

    With ``distinct``, rows are deduplicated within each snapshot, regardless of their source file.
    """
    records_df = parse_typed_records(lines_df, dataset)
    return (
        append_distinct(records_df, silver, config)
        if distinct
        else config.append(records_df, silver, SNAPSHOT)
    )
