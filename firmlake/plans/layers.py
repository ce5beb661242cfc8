"""Bronze-to-silver-to-gold jobs. Each overwrites only the given snapshots, defaulting to all in its source."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.config import LakeConfig
from firmlake.datasets import (
    COMPANIES,
    PARTNERS,
    SNAPSHOT,
    SOURCE_ENCODING,
    Dataset,
    to_ddl,
)
from firmlake.functions.clock import is_late
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators.profile import company_profiles
from firmlake.operators.records import parse_text_records, parse_typed_records
from firmlake.operators.timeline import Timeline
from firmlake.session import run_concurrently
from firmlake.sources import folders
from firmlake.sources.bronze import read_lines, require_complete_landings
from firmlake.sources.exports import JSON_OPTIONS
from firmlake.sources.parts import replace_part_files
from firmlake.sources.snapshots import (
    mark_finished,
    read_snapshots,
    replace_snapshots,
    snapshot_folder,
    list_snapshots,
)

Snapshots = Collection[date] | None


def _resolve_snapshots(
    spark: SparkSession, source: str, snapshots: Snapshots
) -> Collection[date]:
    return list_snapshots(spark, source) if snapshots is None else snapshots


def build_silver(
    spark: SparkSession,
    dataset: Dataset,
    source: str,
    target: str,
    snapshots: Snapshots = None,
    encoding: str = SOURCE_ENCODING,
) -> None:
    """Parse a dataset's bronze text into typed records and write them as Parquet.

    Raises before writing if a failed or interrupted monthly run left a snapshot partially landed.
    """
    expected = _resolve_snapshots(spark, source, snapshots)
    require_complete_landings(spark, source, expected)
    records = parse_typed_records(
        read_lines(spark, source, snapshots, encoding), dataset
    )
    replace_snapshots(records, target, expected)


def build_gold(
    spark: SparkSession,
    companies: str,
    partners: str,
    target: str,
    snapshots: Snapshots = None,
    rules: ProfileRules = DEFAULT_RULES,
) -> None:
    """Build company profiles from the two silver tables and mark each written snapshot as finished.

    A silver location is either a table with snapshot partitions or a ``snapshot_date`` column, or the folder of the
    single requested snapshot. A missing snapshot partition raises before anything is written; an empty one is valid.
    """
    expected = _resolve_snapshots(spark, companies, snapshots)
    profiles = company_profiles(
        _read_silver_rows(spark, companies, COMPANIES, snapshots, expected),
        _read_silver_rows(spark, partners, PARTNERS, snapshots, expected),
        rules,
    )
    mark_finished(spark, target, replace_snapshots(profiles, target, expected))


def build_month_gold(
    spark: SparkSession,
    companies: str,
    partners: str,
    target: str,
    rules: ProfileRules = DEFAULT_RULES,
) -> None:
    """Write one month's profiles directly to ``target``, for lakes where dates appear only in folder names.

    A missing input folder raises and leaves the target unchanged. A folder with no rows is valid.
    """
    _require_folders(spark, [companies, partners])
    silver = (
        _read_undated_silver(spark, *source, date.today())
        for source in ((companies, COMPANIES), (partners, PARTNERS))
    )
    replace_part_files(
        company_profiles(*silver, rules).drop(SNAPSHOT), target, "profiles"
    )


def _read_silver_rows(
    spark: SparkSession,
    location: str,
    dataset: Dataset,
    snapshots: Snapshots,
    expected: Collection[date],
) -> DataFrame:
    _require_folders(spark, [location])
    if list_snapshots(spark, location):
        _require_folders(
            spark, [snapshot_folder(location, snapshot) for snapshot in expected]
        )
    elif snapshots and not _has_snapshot_dates(spark, location):
        if len(snapshots) > 1:
            raise ValueError(
                f"{location} has no {SNAPSHOT}; name the one snapshot that its files belong to"
            )
        return _read_undated_silver(spark, location, dataset, min(snapshots))
    df = read_snapshots(spark, location, dataset.silver_columns, snapshots)
    return df.withColumn(
        SNAPSHOT,
        F.coalesce(SNAPSHOT, F.raise_error(f"{location} has rows with no {SNAPSHOT}")),
    )


def _has_snapshot_dates(spark: SparkSession, location: str) -> bool:
    return (
        not spark.read.schema(f"{SNAPSHOT} date").parquet(location).dropna().isEmpty()
    )


def _read_undated_silver(
    spark: SparkSession, folder: str, dataset: Dataset, snapshot: date
) -> DataFrame:
    return (
        spark.read.schema(to_ddl(dataset.fields))
        .parquet(folder)
        .withColumn(SNAPSHOT, F.lit(snapshot))
    )


def _require_folders(spark: SparkSession, locations: Sequence[str]) -> None:
    if missing := [
        location for location in locations if not folders.exists(spark, location)
    ]:
        raise FileNotFoundError(f"no silver at {', '.join(missing)}")


def convert_to_json(
    spark: SparkSession,
    source: str,
    target: str,
    field_names: Sequence[str],
    snapshots: Snapshots = None,
    encoding: str = SOURCE_ENCODING,
) -> None:
    """Convert bronze text to UTF-8 JSON Lines with named string fields, leaving the source files in place."""
    records = parse_text_records(
        read_lines(spark, source, snapshots, encoding), field_names
    )
    replace_snapshots(
        records,
        target,
        _resolve_snapshots(spark, source, snapshots),
        "json",
        **JSON_OPTIONS,
    )


def build_layers(
    spark: SparkSession, lake: LakeConfig, snapshots: Snapshots = None
) -> None:
    """Build both silver tables from bronze, then build gold once both have succeeded.

    Defaults to every snapshot present in bronze for either dataset.
    """
    if snapshots is None:
        snapshots = {
            day
            for dataset in lake.datasets
            for day in list_snapshots(spark, lake.bronze_of(dataset))
        }

    def build_dataset_silver(dataset: Dataset) -> None:
        build_silver(
            spark, dataset, lake.bronze_of(dataset), lake.silver_of(dataset), snapshots
        )

    run_concurrently(spark, build_dataset_silver, lake.datasets)
    build_gold(
        spark,
        lake.silver_of(COMPANIES),
        lake.silver_of(PARTNERS),
        lake.gold,
        snapshots,
        lake.rules,
    )


def reload_late_snapshots(lake: LakeConfig, landings: DataFrame) -> tuple[date, ...]:
    """Rebuild and return the snapshots with late-arriving data (``landed_at`` after the snapshot date)."""
    late_snapshots = Timeline.of(
        landings.filter(is_late(F.col("landed_at"), F.col(SNAPSHOT)))
    ).dates
    if late_snapshots:
        build_layers(landings.sparkSession, lake, late_snapshots)
    return late_snapshots
