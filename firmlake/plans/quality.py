"""Data quality jobs that quarantine malformed lines and validate loads."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from firmlake.config import LakeConfig
from firmlake.datasets import GOLD_COLUMNS, Dataset
from firmlake.operators.bronze_quality import (
    QUARANTINE_COLUMNS,
    is_reconciled,
    find_malformed_lines,
    reconcile_layers,
)
from firmlake.operators.timeline import Timeline
from firmlake.sources.bronze import read_numbered_lines, with_line_text
from firmlake.sources.snapshots import read_snapshots, replace_snapshots, list_snapshots
from firmlake.workspace import materialize_with_count


class ReconciliationError(Exception):
    """Rows were lost or duplicated between bronze, silver and gold."""


def quarantine_lines(
    lines: DataFrame,
    dataset: Dataset,
    target: str,
    snapshots: Collection[date] | None = None,
) -> None:
    """Copy malformed lines to the quarantine table, overwriting the partitions of the checked snapshots."""
    checked_snapshots = Timeline.of(lines).dates if snapshots is None else snapshots
    replace_snapshots(
        find_malformed_lines(lines, dataset),
        f"{target}/dataset={dataset.name}",
        checked_snapshots,
    )


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return read_snapshots(spark, target, {"dataset": "string", **QUARANTINE_COLUMNS})


def reconcile(
    lake: LakeConfig, lines: DataFrame, snapshots: Collection[date] | None = None
) -> DataFrame:
    """Reconcile silver and gold row counts against the bronze ``lines`` of both datasets. Raises on a mismatch."""
    spark = lines.sparkSession
    silver = [
        read_snapshots(spark, lake.silver_of(ds), ds.silver_columns, snapshots)
        for ds in lake.datasets
    ]
    layer_counts = reconcile_layers(
        lines, *silver, read_snapshots(spark, lake.gold, GOLD_COLUMNS, snapshots)
    )
    layer_counts, mismatch_count = materialize_with_count(
        layer_counts, where=~is_reconciled()
    )
    if mismatch_count:
        example = layer_counts.filter(~is_reconciled()).first()
        raise ReconciliationError(
            f"{mismatch_count} snapshots do not add up, such as {example}"
        )
    return layer_counts


def check_lake(
    spark: SparkSession, lake: LakeConfig, snapshots: Collection[date] | None = None
) -> DataFrame:
    """Refresh ``<results>/quarantine`` from the bronze files, then reconcile the lake's layers.

    Defaults to the snapshots in gold, because a failed month may have been partially landed in bronze.
    """
    snapshots = list_snapshots(spark, lake.gold) if snapshots is None else snapshots
    lines = []
    for dataset in lake.datasets:
        lines.append(
            with_line_text(
                read_numbered_lines(spark, lake.bronze_of(dataset), snapshots)
            )
        )
        quarantine_lines(lines[-1], dataset, f"{lake.results}/quarantine", snapshots)
    return reconcile(lake, reduce(DataFrame.unionByName, lines), snapshots)
