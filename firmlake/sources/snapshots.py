"""Tables stored as one ``snapshot_date=...`` folder per snapshot."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT, to_ddl
from firmlake.sources import folders

_PARTITION_PREFIX = f"{SNAPSHOT}="
_FINISHED_MARKER = "_FINISHED"


def snapshot_folder(root: str, snapshot: date) -> str:
    return f"{root.rstrip('/')}/{_PARTITION_PREFIX}{snapshot.isoformat()}"


def list_snapshots(spark: SparkSession, root: str) -> list[date]:
    """Return the dates of all snapshot partitions, including empty ones, oldest first."""
    names = folders.list_child_names(spark, root, f"{_PARTITION_PREFIX}*")
    return [date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)) for name in names]


def mark_finished(spark: SparkSession, root: str, snapshots: Collection[date]) -> None:
    """Write a completion marker to each snapshot partition. Overwriting the partition removes its marker."""
    for snapshot in snapshots:
        folders.create_marker(
            spark, f"{snapshot_folder(root, snapshot)}/{_FINISHED_MARKER}"
        )


def list_finished_snapshots(spark: SparkSession, root: str) -> list[date]:
    """Return the snapshots with a completion marker. An unmarked partition may be from an interrupted run."""
    available = list_snapshots(spark, root)
    return [
        day
        for day in available
        if folders.exists(spark, f"{snapshot_folder(root, day)}/{_FINISHED_MARKER}")
    ]


def read_snapshots(
    spark: SparkSession,
    root: str,
    columns: dict[str, str],
    snapshots: Collection[date] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given snapshots (all by default) without listing files in other partitions.

    Also supports unpartitioned tables that have a ``snapshot_date`` column.
    """
    reader = spark.read.format(file_format).schema(to_ddl(columns))
    if snapshots is None:
        return reader.load(root).select(*columns)
    available = list_snapshots(spark, root)
    # Read streaming output from the root, since only its metadata log identifies files from committed batches.
    if not available or folders.exists(spark, f"{root}/_spark_metadata"):
        return (
            reader.load(root)
            .filter(F.col(SNAPSHOT).isin(list(snapshots)))
            .select(*columns)
        )
    if partition_paths := [
        snapshot_folder(root, snapshot)
        for snapshot in available
        if snapshot in snapshots
    ]:
        return reader.option("basePath", root).load(partition_paths).select(*columns)
    return create_empty_df(spark, columns)


def require_snapshot_date(rows: DataFrame) -> DataFrame:
    """Add a check that fails the job on a null ``snapshot_date``, since such a row has no target partition."""
    return rows.withColumn(
        SNAPSHOT, F.coalesce(SNAPSHOT, F.raise_error(f"a row has no {SNAPSHOT}"))
    )


def replace_snapshots(
    rows: DataFrame,
    root: str,
    snapshots: Collection[date] = (),
    file_format: str = "parquet",
    **options,
) -> set[date]:
    """Overwrite the snapshot partitions present in ``rows`` in one job and return all dates written.

    Any of ``snapshots`` with no rows is written as an empty partition, so a rerun never leaves stale data.
    Other partitions are untouched. If the job fails, for example on a null date, no partition is modified.
    """
    observation = Observation()
    observed_df = require_snapshot_date(rows).observe(
        observation, F.collect_set(SNAPSHOT).alias("snapshots")
    )
    writer = observed_df.write.format(file_format).options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.mode("overwrite").partitionBy(SNAPSHOT).save(root)
    for snapshot in set(snapshots).difference(observation.get["snapshots"]):
        empty_df = rows.drop(SNAPSHOT).limit(0)
        empty_df.write.format(file_format).mode("overwrite").save(
            snapshot_folder(root, snapshot)
        )
    return {*snapshots, *observation.get["snapshots"]}


def create_empty_df(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items())
        )
        .limit(0)
    )
