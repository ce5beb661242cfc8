"""Data quality checks that profile the silver tables and find violations of the company profile's assumptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT, Dataset
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators.profile import COMPANY_KEY, company_totals, partner_summary
from firmlake.operators.skew import lookup
from firmlake.operators.timeline import Timeline, pair_with_previous_snapshot
from firmlake.workspace import materialize

FOREIGN_PARTNER_TYPE = 3


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per snapshot, for all ``columns`` in one scan and one shuffle."""
    dtypes = dict(df.dtypes)

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = (
            F.col(name) + F.lit(0).cast("float")
            if dtypes[name] == "float"
            else F.col(name)
        )
        return value.cast("string").alias(name)

    values = df.select(SNAPSHOT, *map(cast_to_string, columns)).unpivot(
        SNAPSHOT, list(columns), "column_name", "value"
    )
    return values.groupBy(SNAPSHOT, "column_name", "value").count()


def profile_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the null count, distinct count, top value frequency and max string length per snapshot and column."""
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count).otherwise(0)
    is_string = F.col("column_name").isin(
        [name for name, data_type in dataset.fields.items() if data_type == "string"]
    )
    profile = (
        _value_counts(df, list(dataset.fields))
        .groupBy(SNAPSHOT, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(non_null_count).alias("top_count"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
        )
    )
    return profile.select(F.lit(dataset.name).alias("dataset"), "*")


def compute_distribution_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the total variation distance between each column's distributions in consecutive snapshots."""
    row_counts = dict(df.groupBy(SNAPSHOT).count().collect())
    timeline = Timeline(tuple(sorted(row_counts)))
    row_count_by_position = F.array(
        *(F.lit(row_counts[date]) for date in timeline.dates)
    ).cast("array<bigint>")
    share = F.col("count") / F.get(
        row_count_by_position, timeline.position(F.col(SNAPSHOT))
    )
    shares = _value_counts(df, columns).withColumn("share", share).drop("count")
    share_diff = F.abs(F.zeroifnull("now.share") - F.zeroifnull("before.share"))
    return (
        pair_with_previous_snapshot(shares, ["column_name", "value"], timeline)
        .groupBy(
            "column_name",
            SNAPSHOT,
            timeline.previous(F.col(SNAPSHOT)).alias("previous_date"),
        )
        .agg(
            F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("distance"),
            F.count_if(F.col("before").isNull()).alias("new_values"),
            F.count_if(F.col("now").isNull()).alias("vanished_values"),
        )
    )


def find_duplicate_keys(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Return CNPJs duplicated within a snapshot, and whether their rows conflict on target status.

    Duplicate keys are found first from a narrow projection, so only their attributes and partners are compared.
    """
    row_count = F.count("*")
    target_size_count = F.count_if(rules.has_target_size(F.col("cod_porte")))
    duplicate_keys = materialize(
        companies.filter(F.col("cnpj").isNotNull())
        .groupBy(*COMPANY_KEY)
        .agg(
            row_count.alias("row_count"),
            target_size_count.between(1, row_count - 1).alias("sizes_disagree"),
        )
        .filter(F.col("row_count") > 1)
    )
    version_counts = (
        lookup(companies, duplicate_keys, COMPANY_KEY)
        .distinct()
        .groupBy(*duplicate_keys.columns)
        .count()
    )
    size_conflict_partners = lookup(
        partners, duplicate_keys.filter("sizes_disagree"), COMPANY_KEY, "left_semi"
    )
    return version_counts.join(
        partner_summary(size_conflict_partners, rules), COMPANY_KEY, "left"
    ).select(
        SNAPSHOT,
        "cnpj",
        "row_count",
        F.col("count").alias("version_count"),
        rules.has_enough_partners(F.col("qtde_socios")).alias("target_conflict"),
    )


def find_orphan_keys(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return partner keys with no company in their snapshot, with the nearest listing dates and any repaired key."""
    snapshot = F.col(SNAPSHOT)
    listed_on = F.col("listed_on")
    keys = (
        partners.filter(F.col("cnpj").isNotNull())
        .groupBy(*COMPANY_KEY)
        .agg(F.count("*").alias("partner_rows"))
    )
    listings = (
        companies.dropna(subset="cnpj")
        .groupBy("cnpj")
        .agg(F.collect_set(SNAPSHOT).alias("listed_on"))
    )
    is_listed = F.array_contains(listed_on, snapshot).eqNullSafe(True)
    digits = F.regexp_replace("cnpj", "[^0-9]", "")
    orphans = (
        keys.join(listings, "cnpj", "left")
        .filter(~is_listed)
        .select(
            SNAPSHOT,
            "cnpj",
            "partner_rows",
            F.array_max(F.filter(listed_on, lambda date: date < snapshot)).alias(
                "last_listed"
            ),
            F.array_min(F.filter(listed_on, lambda date: date > snapshot)).alias(
                "next_listed"
            ),
            F.when(F.length(digits).between(1, 8), F.lpad(digits, 8, "0")).alias(
                "repaired_cnpj"
            ),
        )
    )
    repair_candidates = lookup(
        orphans,
        listings.withColumnRenamed("cnpj", "repaired_cnpj"),
        ["repaired_cnpj"],
        "left",
    )
    return repair_candidates.withColumn(
        "repaired_cnpj", F.when(is_listed, F.col("repaired_cnpj"))
    ).drop("listed_on")


def find_undercounted_companies(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Return companies with more named partners than distinct documents, flagging possible missed targets."""
    partner_key = ["documento_socio", "nome_socio"]
    distinct_partners = (
        partners.select(*COMPANY_KEY, *partner_key)
        .dropna(how="all", subset=partner_key)
        .distinct()
    )
    name_counts = (
        distinct_partners.groupBy(*COMPANY_KEY, "documento_socio")
        .count()
        .withColumn("foreign", F.lit(False))
    )
    totals = company_totals(
        companies, name_counts, rules, [F.sum("count").alias("named_partners")]
    )
    num_docs = F.col("qtde_socios")
    num_named = F.col("named_partners")
    is_missed = (
        (F.col("sized_rows") > 0)
        & ~rules.has_enough_partners(num_docs)
        & rules.has_enough_partners(num_named)
    )
    return totals.filter(num_named > num_docs).select(
        SNAPSHOT, "cnpj", num_docs, num_named, is_missed.alias("hidden_target")
    )


def compare_foreign_rules(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Count the companies flagged as foreign by role code, by partner type, by both or by neither."""
    by_role = rules.is_foreign(F.col("codigo_qualificacao_socio"))
    by_type = F.col("tipo_socio").eqNullSafe(FOREIGN_PARTNER_TYPE)
    foreign_flags = (
        partners.filter(by_role | by_type)
        .groupBy(*COMPANY_KEY)
        .agg(F.bool_or(by_role).alias("by_role"), F.bool_or(by_type).alias("by_type"))
    )
    company_keys = (
        companies.filter(F.col("cnpj").isNotNull()).select(*COMPANY_KEY).distinct()
    )
    counts = (
        company_keys.join(foreign_flags, COMPANY_KEY, "left")
        .fillna(False)
        .groupBy(SNAPSHOT, "by_role", "by_type")
        .agg(F.count("*").alias("company_count"))
    )
    total = F.sum("company_count").over(Window.partitionBy(SNAPSHOT))
    return counts.withColumn("share", F.col("company_count") / total)
