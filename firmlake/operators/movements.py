"""Snapshot-over-snapshot changes in companies and their partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators.profile import COMPANY_KEY, non_null_company_totals
from firmlake.operators.timeline import Timeline, pair_with_previous_snapshot


def target_changes(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Return companies that gained or lost target status since the previous snapshot, with the cause."""
    states = non_null_company_totals(companies, partners, rules).select(
        *COMPANY_KEY,
        "qtde_socios",
        "doc_alvo",
        (F.col("sized_rows") > 0).alias("sized"),
        rules.has_enough_partners(F.col("qtde_socios")).alias("partnered"),
    )
    previous, current = F.col("before"), F.col("now")
    was_target = previous["doc_alvo"].eqNullSafe(True)
    is_target = current["doc_alvo"].eqNullSafe(True)
    cause = (
        F.when(previous.isNull() | current.isNull(), "listing")
        .when(previous["partnered"] == current["partnered"], "size")
        .when(previous["sized"] == current["sized"], "partners")
        .otherwise("both")
    )
    return (
        pair_with_previous_snapshot(states, ["cnpj"], Timeline.of(companies))
        .filter(was_target != is_target)
        .select(
            SNAPSHOT,
            "cnpj",
            F.when(is_target, "gained").otherwise("lost").alias("direction"),
            cause.alias("cause"),
            previous["qtde_socios"].alias("partners_before"),
            current["qtde_socios"].alias("partners_now"),
        )
    )


def _spell_positions(partners: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the ``first`` and ``last`` timeline position of each consecutive run of a (company, document) pair."""
    positions = F.col("places")
    memberships = (
        partners.dropna(subset=["cnpj", "documento_socio"])
        .groupBy("cnpj", "documento_socio")
        .agg(
            F.sort_array(F.collect_set(timeline.position(F.col(SNAPSHOT)))).alias(
                "places"
            )
        )
    )
    starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    spells = F.arrays_zip(starts.alias("first"), ends.alias("last"))
    return memberships.select("cnpj", "documento_socio", F.inline(spells))


def tenure_spells(partners: DataFrame) -> DataFrame:
    """Return the date ranges in which each partner document belonged to each company; a gap starts a new spell."""
    timeline = Timeline.of(partners)
    first, last = F.col("first"), F.col("last")
    return _spell_positions(partners, timeline).select(
        "cnpj",
        "documento_socio",
        timeline.date_at(first).alias("first_seen"),
        timeline.date_at(last).alias("last_seen"),
        (last - first + 1).alias("snapshot_count"),
        (last == len(timeline.dates) - 1).alias("ongoing"),
    )


def turnover(partners: DataFrame) -> DataFrame:
    """Count the partner documents that joined, left and stayed, for each snapshot and company with changes."""
    timeline = Timeline.of(partners)
    first = F.col("first")
    last = F.col("last")
    position = F.col("place")
    joined_count = F.col("joined_count")
    left_count = F.col("left_count")
    stayed_count = F.col("stayed_count")
    return (
        _spell_positions(partners, timeline)
        .withColumn("place", F.explode(F.sequence(first, last + 1)))
        .filter(position.between(1, len(timeline.dates) - 1))
        .groupBy(timeline.date_at(position).alias(SNAPSHOT), "cnpj")
        .agg(
            F.count_if(position == first).alias("joined_count"),
            F.count_if(position > last).alias("left_count"),
            F.count_if(position.between(first + 1, last)).alias("stayed_count"),
        )
        .filter(joined_count + left_count > 0)
        .withColumn(
            "replaced", (stayed_count == 0) & (joined_count > 0) & (left_count > 0)
        )
    )


def cohort_survival(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Group companies into cohorts by first snapshot, and count each cohort's listed and target companies over time."""
    counts = (
        non_null_company_totals(companies, partners, rules)
        .withColumn("cohort_date", F.min(SNAPSHOT).over(Window.partitionBy("cnpj")))
        .groupBy("cohort_date", SNAPSHOT)
        .agg(
            F.count("*").alias("listed_count"),
            F.count_if("doc_alvo").alias("target_count"),
        )
    )
    # Every member is listed in the cohort's first snapshot, so the maximum count is the cohort size.
    cohort_size = F.max("listed_count").over(Window.partitionBy("cohort_date"))
    return (
        Timeline.of(companies)
        .fill_with_zeros(counts, "cohort_date")
        .filter(F.col(SNAPSHOT) >= F.col("cohort_date"))
        .select(
            "cohort_date",
            SNAPSHOT,
            cohort_size.alias("cohort_size"),
            "listed_count",
            "target_count",
        )
        .withColumn("survival", F.col("listed_count") / F.col("cohort_size"))
    )


def size_migration(companies: DataFrame) -> DataFrame:
    """Count companies per size code transition between consecutive snapshots."""
    sizes = (
        companies.filter(F.col("cnpj").isNotNull())
        .groupBy(*COMPANY_KEY)
        .agg(F.max("cod_porte").alias("size"))
    )
    transitions = (
        pair_with_previous_snapshot(sizes, ["cnpj"], Timeline.of(companies))
        .filter(F.col("before").isNotNull() & F.col("now").isNotNull())
        .groupBy(
            SNAPSHOT,
            F.col("before.size").alias("size_before"),
            F.col("now.size").alias("size_now"),
        )
        .agg(F.count("*").alias("company_count"))
    )
    origin_window = Window.partitionBy(SNAPSHOT, "size_before")
    return transitions.withColumn(
        "share", F.col("company_count") / F.sum("company_count").over(origin_window)
    )
