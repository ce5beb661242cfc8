"""Tables that are updated incrementally each month instead of being fully rebuilt."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.datasets import GOLD_COLUMNS, SNAPSHOT
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators import history
from firmlake.operators.profile import non_null_company_totals
from firmlake.operators.sketches import build_partner_sketches
from firmlake.operators.timeline import Timeline, filter_snapshot, get_latest_snapshot
from firmlake.sources.keyed import KeyedTable
from firmlake.sources.snapshots import read_snapshots, replace_snapshots, list_snapshots
from firmlake.workspace import create_working_folder


def current_companies_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, history.CURRENT_COLUMNS, ["cnpj"])


def company_history_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, history.HISTORY_COLUMNS, ["cnpj", "valid_from"])


def current_profiles_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, history.CURRENT_PROFILE_COLUMNS, ["cnpj"])


def _get_applied_snapshots(table: KeyedTable) -> set[date]:
    progress = table.progress()
    return set(map(date.fromisoformat, progress.split())) if progress else set()


def _serialize_progress(applied: Collection[date]) -> str:
    return " ".join(sorted(snapshot.isoformat() for snapshot in applied))


def merge_current_companies(table: KeyedTable, companies: DataFrame) -> None:
    """Upsert snapshots in any order: insert new CNPJs, update existing ones and flag missing ones."""
    if latest_incoming := get_latest_snapshot(companies):
        latest = max({latest_incoming, *_get_applied_snapshots(table)})
        table.replace(
            history.merge_into_current(table.read(), companies, latest),
            _serialize_progress([latest]),
        )


def extend_history(table: KeyedTable, companies: DataFrame) -> None:
    """Apply pending snapshots to the SCD2 history, regardless of arrival order.

    Newer snapshots only close and open versions. A late-arriving snapshot triggers a single-pass rebuild from the
    pending snapshots and those reconstructed from the existing history.
    """
    applied = _get_applied_snapshots(table)
    pending = sorted(set(Timeline.of(companies).dates) - applied)
    if pending and pending[0] < max(applied, default=date.max):
        existing = history.expand_history_to_snapshots(
            table.read(), Timeline(tuple(sorted(applied)))
        )
        combined = existing.unionByName(
            companies.filter(F.col(SNAPSHOT).isin(pending)).select(existing.columns)
        )
        timeline = Timeline(tuple(sorted(applied.union(pending))))
        table.replace(
            history.build_scd2_history(combined, timeline),
            _serialize_progress(timeline.dates),
        )
        return
    for snapshot in pending:
        applied.add(snapshot)
        changes = history.version_changes(
            table.read(), filter_snapshot(companies, snapshot), snapshot
        )
        table.merge(changes, _serialize_progress(applied))


def merge_profiles(
    table: KeyedTable,
    companies: DataFrame,
    partners: DataFrame,
    rules: ProfileRules = DEFAULT_RULES,
) -> None:
    """Merge pending snapshots into the profile table, writing only the changed rows.

    All pending profiles are computed in one job; only the comparisons must run sequentially. A late-arriving
    snapshot produces the same table as in-order processing.
    """
    applied = _get_applied_snapshots(table)
    staging_path = create_working_folder(table.spark, "profiles")
    pending = sorted(set(Timeline.of(companies).dates) - applied)
    is_pending = F.col(SNAPSHOT).isin(pending)
    profiles = non_null_company_totals(
        companies.filter(is_pending), partners.filter(is_pending), rules
    )
    replace_snapshots(profiles.select(*GOLD_COLUMNS), staging_path)
    for snapshot in pending:
        snapshot_profiles = read_snapshots(
            table.spark, staging_path, GOLD_COLUMNS, [snapshot]
        )
        if next_snapshot := min(
            (day for day in applied if day > snapshot), default=None
        ):
            changes = history.adjust_profile_change_dates(
                table.read(), snapshot_profiles, snapshot, next_snapshot
            )
        else:
            changes = history.profile_changes(table.read(), snapshot_profiles, snapshot)
        applied.add(snapshot)
        table.merge(changes, _serialize_progress(applied))


def write_change_feed(companies: DataFrame, target: str) -> None:
    """Write the change feed for all but the earliest snapshot. To add one month, pass it and the previous one."""
    timeline = Timeline.of(companies)
    replace_snapshots(
        history.change_feed(companies, timeline), target, timeline.dates[1:]
    )


def add_partner_sketches(
    partners: DataFrame, target: str, recompute: Collection[date] = ()
) -> None:
    """Build sketches for snapshots that have none yet or are listed in ``recompute``. No others are read."""
    up_to_date = [
        snapshot
        for snapshot in list_snapshots(partners.sparkSession, target)
        if snapshot not in recompute
    ]
    replace_snapshots(
        build_partner_sketches(partners.filter(~F.col(SNAPSHOT).isin(up_to_date))),
        target,
        recompute,
    )
