"""Helpers for ordering a table's snapshots and comparing consecutive snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT


@dataclass(frozen=True)
class Timeline:
    """Sorted snapshot dates, inlined as a literal because their count grows with time rather than data volume."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> Timeline:
        return cls(
            tuple(sorted(row[0] for row in df.select(SNAPSHOT).distinct().collect()))
        )

    @property
    def earliest(self) -> date | None:
        return self.dates[0] if self.dates else None

    @property
    def latest(self) -> date | None:
        return self.dates[-1] if self.dates else None

    def as_array(self) -> Column:
        return F.array(*map(F.lit, self.dates)).cast("array<date>")

    def position(self, snapshot: Column) -> Column:
        """Return the snapshot's zero-based index in the timeline."""
        return (F.array_position(self.as_array(), snapshot) - 1).cast("int")

    def date_at(self, position: Column) -> Column:
        """Return the snapshot date at ``position``, or null if it is out of bounds."""
        return F.get(self.as_array(), position)

    def previous(self, snapshot: Column) -> Column:
        return self.date_at(self.position(snapshot) - 1)

    def following(self, snapshot: Column) -> Column:
        return self.date_at(self.position(snapshot) + 1)

    def fill_with_zeros(self, counts: DataFrame, key: str) -> DataFrame:
        """Densify ``counts`` to one row per ``key`` and snapshot, filling missing measures with 0."""
        measures = counts.drop(SNAPSHOT, key).columns
        by_snapshot = F.map_from_entries(
            F.collect_list(F.struct(SNAPSHOT, F.struct(*measures)))
        )
        series = (
            counts.groupBy(key)
            .agg(by_snapshot.alias("series"))
            .withColumn(SNAPSHOT, F.explode(self.as_array()))
        )
        values = F.try_element_at("series", F.col(SNAPSHOT))
        return series.select(
            SNAPSHOT,
            key,
            *(F.zeroifnull(values[name]).alias(name) for name in measures),
        )


def get_latest_snapshot(df: DataFrame) -> date | None:
    return df.agg(F.max(SNAPSHOT)).first()[0]


def filter_snapshot(df: DataFrame, snapshot: date | None) -> DataFrame:
    """Filter to one snapshot. The date is a literal, so Spark can prune partitions and row groups."""
    return df.filter(F.col(SNAPSHOT) == F.lit(snapshot))


def filter_latest_snapshot(df: DataFrame) -> DataFrame:
    return filter_snapshot(df, get_latest_snapshot(df))


def filter_latest_month(
    companies: DataFrame, partners: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the latest snapshot in ``companies``."""
    latest = get_latest_snapshot(companies)
    return filter_snapshot(companies, latest), filter_snapshot(partners, latest)


def pair_with_previous_snapshot(
    df: DataFrame, keys: Sequence[str], timeline: Timeline, with_earliest: bool = False
) -> DataFrame:
    """Return the non-key columns as two structs: ``now`` (current snapshot) and ``before`` (previous snapshot).

    A struct is null if the key is absent from that snapshot, so a newly deleted key also gets a row. ``df`` must
    have one row per snapshot and key, which bounds each window partition by the number of snapshots.
    """
    snapshot = F.col(SNAPSHOT)
    key_window = Window.partitionBy(*keys).orderBy(SNAPSHOT)
    values = df.select(
        SNAPSHOT, *keys, F.struct(*df.drop(SNAPSHOT, *keys).columns).alias("now")
    )
    next_snapshot = timeline.following(snapshot)
    is_consecutive = F.lag(snapshot).over(key_window) == timeline.previous(snapshot)
    with_previous = values.select(
        "*",
        F.when(is_consecutive, F.lag("now").over(key_window)).alias("before"),
        F.when(
            ~F.lead(snapshot).over(key_window).eqNullSafe(next_snapshot), next_snapshot
        ).alias("left_on"),
    )
    current_row = F.struct(SNAPSHOT, "before", "now")
    deletion_row = F.struct(
        F.col("left_on").alias(SNAPSHOT),
        F.col("now").alias("before"),
        F.lit(None).alias("now"),
    )
    transitions = with_previous.select(
        *keys, F.inline(F.array(current_row, deletion_row))
    )
    return transitions.filter(
        snapshot.isNotNull() if with_earliest else snapshot > F.lit(timeline.earliest)
    )
