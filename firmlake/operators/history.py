"""Track companies across snapshots: current state, SCD Type 2 history and change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.datasets import COMPANIES, COMPANY_ATTRIBUTES, PROFILE_COLUMNS, SNAPSHOT
from firmlake.operators.profile import COMPANY_KEY
from firmlake.operators.timeline import Timeline, pair_with_previous_snapshot

_ATTRIBUTE_COLUMNS = {name: COMPANIES.fields[name] for name in COMPANY_ATTRIBUTES}
CURRENT_COLUMNS = {
    **COMPANIES.fields,
    "first_seen": "date",
    "last_seen": "date",
    "active": "boolean",
}
HISTORY_COLUMNS = {
    "cnpj": "string",
    "valid_from": "date",
    "valid_to": "date",
    "version_no": "int",
    **_ATTRIBUTE_COLUMNS,
}
CHANGE_COLUMNS = {
    SNAPSHOT: "date",
    "cnpj": "string",
    "change_type": "string",
    "changed_columns": "string",
    **_ATTRIBUTE_COLUMNS,
}
CURRENT_PROFILE_COLUMNS = {**PROFILE_COLUMNS, "changed_on": "date"}


def deduplicate_companies(companies: DataFrame) -> DataFrame:
    """Keep the maximum row per snapshot and non-null CNPJ, so that every job resolves duplicates the same way."""
    max_row = F.max(F.struct(*COMPANY_ATTRIBUTES)).alias("greatest")
    deduplicated = (
        companies.filter(F.col("cnpj").isNotNull()).groupBy(*COMPANY_KEY).agg(max_row)
    )
    return deduplicated.select(*COMPANY_KEY, "greatest.*")


def merge_into_current(
    current: DataFrame, companies: DataFrame, latest_snapshot: date
) -> DataFrame:
    """Merge snapshots into the current table. Using only min and max makes this idempotent and order-independent."""
    incoming = companies.filter(F.col("cnpj").isNotNull()).select(
        *COMPANIES.fields,
        F.col(SNAPSHOT).alias("first_seen"),
        F.col(SNAPSHOT).alias("last_seen"),
    )
    return (
        incoming.unionByName(current.drop("active"))
        .groupBy("cnpj")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", *COMPANY_ATTRIBUTES)).alias("last"),
        )
        .select(
            "cnpj",
            "first_seen",
            "last.*",
            (F.col("last.last_seen") == F.lit(latest_snapshot)).alias("active"),
        )
        .select(*CURRENT_COLUMNS)
    )


def _diff_snapshots(
    companies: DataFrame, timeline: Timeline, with_earliest: bool
) -> DataFrame:
    paired = pair_with_previous_snapshot(
        deduplicate_companies(companies), ["cnpj"], timeline, with_earliest
    )
    return paired.filter(~F.col("before").eqNullSafe(F.col("now")))


def change_feed(companies: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    before, after = F.col("before"), F.col("now")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~before[name].eqNullSafe(after[name]), name)
            for name in COMPANY_ATTRIBUTES
        ),
    )
    return _diff_snapshots(companies, timeline, with_earliest=False).select(
        SNAPSHOT,
        "cnpj",
        change_type.alias("change_type"),
        F.when(change_type == "update", changed_columns).alias("changed_columns"),
        *(F.coalesce(after, before)[name].alias(name) for name in COMPANY_ATTRIBUTES),
    )


def build_scd2_history(companies: DataFrame, timeline: Timeline) -> DataFrame:
    """Build one SCD Type 2 row per run of consecutive snapshots in which a company is present and unchanged."""
    version_window = Window.partitionBy("cnpj").orderBy("valid_from")
    return (
        _diff_snapshots(companies, timeline, with_earliest=True)
        .withColumnRenamed(SNAPSHOT, "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .filter(F.col("now").isNotNull())
        .select(
            "cnpj",
            "valid_from",
            "valid_to",
            F.row_number().over(version_window).alias("version_no"),
            "now.*",
        )
    )


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the companies as they appeared in the latest snapshot on or before ``as_of_date``."""
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
    return history.filter((F.col("valid_from") <= as_of_date) & still_valid).select(
        *COMPANIES.fields
    )


def expand_history_to_snapshots(history: DataFrame, timeline: Timeline) -> DataFrame:
    """Reconstruct the deduplicated company rows of every snapshot the history was built from."""

    def is_valid_on(snapshot: Column) -> Column:
        return (F.col("valid_from") <= snapshot) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > snapshot)
        )

    return history.select(
        F.explode(F.filter(timeline.as_array(), is_valid_on)).alias(SNAPSHOT),
        *COMPANIES.fields,
    )


def version_changes(
    history: DataFrame, companies: DataFrame, snapshot: date
) -> DataFrame:
    """Return the SCD Type 2 versions closed or opened by the next snapshot's ``companies``."""
    attributes = F.struct(*COMPANY_ATTRIBUTES)
    latest_version = F.max(
        F.struct("valid_from", "valid_to", "version_no", attributes.alias("attributes"))
    ).alias("last")
    incoming = deduplicate_companies(companies).select("cnpj", attributes.alias("now"))
    latest, after = F.col("last"), F.col("now")
    before = F.when(latest["valid_to"].isNull(), latest["attributes"])
    closed = F.when(before.isNotNull(), latest.withField("valid_to", F.lit(snapshot)))
    opened = F.when(
        after.isNotNull(),
        _open_version(snapshot, F.zeroifnull(latest["version_no"]) + 1, after),
    )
    return (
        history.groupBy("cnpj")
        .agg(latest_version)
        .join(incoming, "cnpj", "full")
        .filter(~before.eqNullSafe(after))
        .select("cnpj", F.inline(F.array_compact(F.array(closed, opened))))
        .select("cnpj", "valid_from", "valid_to", "version_no", "attributes.*")
    )


def _open_version(snapshot: date, version_no: Column, attributes: Column) -> Column:
    return F.struct(
        F.lit(snapshot).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        version_no.alias("version_no"),
        attributes.alias("attributes"),
    )


def profile_changes(
    current: DataFrame, profiles: DataFrame, snapshot: date
) -> DataFrame:
    """Return the profiles inserted or updated in a snapshot, plus removed profiles flagged as ``deleted``."""
    values = F.struct(*(name for name in PROFILE_COLUMNS if name != "cnpj"))
    return (
        current.select("cnpj", values.alias("before"))
        .join(profiles.select("cnpj", values.alias("now")), "cnpj", "full")
        .filter(~F.col("before").eqNullSafe(F.col("now")))
        .select(
            "cnpj",
            "now.*",
            F.lit(snapshot).alias("changed_on"),
            F.col("now").isNull().alias("deleted"),
        )
    )


def adjust_profile_change_dates(
    current: DataFrame, profiles: DataFrame, late_snapshot: date, next_snapshot: date
) -> DataFrame:
    """Return the current profiles whose ``changed_on`` is corrected by a late-arriving snapshot.

    ``late_snapshot`` immediately precedes ``next_snapshot``. If its profile matches, a change dated ``next_snapshot``
    is backdated to it. If its profile differs or is missing, a change dated before it moves to ``next_snapshot``.
    """
    changed_on = F.col("changed_on")
    is_match = F.isnotnull("alike")
    compared = current.join(
        profiles.select(*PROFILE_COLUMNS, F.lit(True).alias("alike")),
        [*PROFILE_COLUMNS],
        "left",
    )
    adjusted_date = F.when(
        is_match & (changed_on == next_snapshot), late_snapshot
    ).when(~is_match & (changed_on < late_snapshot), next_snapshot)
    return compared.select(*PROFILE_COLUMNS, adjusted_date.alias("changed_on")).dropna(
        subset="changed_on"
    )
