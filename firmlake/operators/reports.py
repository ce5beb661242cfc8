"""Reports on company profiles. Windows run over aggregates or keep a bounded top N, never over raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.datasets import PROFILE_COLUMNS, SNAPSHOT
from firmlake.functions.numbers import is_finite
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators.profile import (
    COMPANY_KEY,
    non_null_company_totals,
    with_profile,
)
from firmlake.operators.skew import lookup, with_group_offset
from firmlake.operators.timeline import Timeline
from firmlake.workspace import materialize

_FORM, _SIZE = "natureza_juridica", "cod_porte"
_SAMPLING_BUCKET_BITS = 14


def segment_cube(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each snapshot's profiles by legal form and size code, with subtotals and a grand total."""
    measures = {
        "company_rows": F.count("*"),
        "foreign_rows": F.count_if("flag_socio_estrangeiro"),
        "target_rows": F.count_if("doc_alvo"),
        "partner_total": F.sum(F.col("qtde_socios").cast("double")),
    }
    # Pre-aggregate at the finest grain, so only aggregated rows are replicated for the four grouping sets.
    base_aggregates = (
        with_profile(companies, partners, rules)
        .groupBy(SNAPSHOT, _FORM, _SIZE)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    grouping_sets = [
        [SNAPSHOT, _FORM, _SIZE],
        [SNAPSHOT, _FORM],
        [SNAPSHOT, _SIZE],
        [SNAPSHOT],
    ]
    cube = base_aggregates.groupingSets(grouping_sets, SNAPSHOT, _FORM, _SIZE).agg(
        (F.grouping(_FORM) == 1).alias("all_forms"),
        (F.grouping(_SIZE) == 1).alias("all_sizes"),
        *(F.sum(name).alias(name) for name in measures),
    )
    mean = (F.col("partner_total") / F.col("company_rows")).alias("mean_partners")
    return cube.select(
        SNAPSHOT, "all_forms", "all_sizes", _FORM, _SIZE, *measures, mean
    ).drop("partner_total")


def profile_trend(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Count companies and targets per snapshot and legal form, with the change since the previous snapshot."""
    counts = (
        with_profile(companies, partners, rules)
        .groupBy(*COMPANY_KEY, _FORM)
        .agg(F.bool_or("doc_alvo").alias("doc_alvo"))
        .groupBy(SNAPSHOT, _FORM)
        .agg(
            F.count("cnpj").alias("company_count"),
            F.count_if("doc_alvo").alias("target_count"),
        )
    )
    company_count = F.col("company_count")
    target_count = F.col("target_count")
    window = Window.partitionBy(_FORM).orderBy(SNAPSHOT)
    trend_columns = {
        "target_share": F.try_divide(target_count, company_count),
        "company_change": company_count - F.lag(company_count).over(window),
        "target_change": target_count - F.lag(target_count).over(window),
    }
    return (
        Timeline.of(companies).fill_with_zeros(counts, _FORM).withColumns(trend_columns)
    )


def partner_count_histogram(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Count the company rows at and above each partner count separately, per snapshot and size code."""
    counts = (
        with_profile(companies, partners)
        .groupBy(SNAPSHOT, _SIZE, "qtde_socios")
        .agg(F.count("*").alias("company_rows"))
    )
    window = Window.partitionBy(SNAPSHOT, _SIZE)
    total = F.sum("company_rows").over(window)
    running_total = F.sum("company_rows").over(window.orderBy("qtde_socios"))
    return counts.withColumns(
        {"rows_above": total - running_total, "cumulative_share": running_total / total}
    )


def get_top_targets(
    companies: DataFrame,
    partners: DataFrame,
    top_n: int = 10,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top N targets by capital per snapshot and legal form. Each task shuffles only its local top N."""
    eligible = companies.filter(
        rules.has_target_size(F.col(_SIZE)) & is_finite(F.col("capital_social"))
    )
    window = Window.partitionBy(SNAPSHOT, _FORM).orderBy(
        F.desc("capital_social"), F.desc("qtde_socios"), "cnpj"
    )
    return (
        with_profile(eligible, partners, rules)
        .filter("doc_alvo")
        .groupBy(*COMPANY_KEY, _FORM, "qtde_socios")
        .agg(F.max("capital_social").alias("capital_social"))
        .withColumn("rank_no", F.row_number().over(window))
        .filter(F.col("rank_no") <= top_n)
        .select(SNAPSHOT, _FORM, "rank_no", "cnpj", "capital_social", "qtde_socios")
    )


def summarize_partner_portfolios(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Return each partner's company, target and foreign counts and total capital. Expects a single snapshot."""
    partner_key = ["documento_socio", "nome_socio"]
    capital = F.max(
        F.when(is_finite(F.col("capital_social")), F.col("capital_social"))
    ).alias("capital")
    memberships = partners.select("cnpj", *partner_key).dropna().distinct()
    return (
        lookup(
            memberships,
            non_null_company_totals(companies, partners, rules, [capital]),
            ["cnpj"],
        )
        .groupBy(*partner_key)
        .agg(
            F.count("*").alias("company_count"),
            F.count_if("doc_alvo").alias("target_count"),
            F.count_if("flag_socio_estrangeiro").alias("foreign_count"),
            F.sum("capital").alias("total_capital"),
        )
    )


def stratified_sample(
    companies: DataFrame,
    partners: DataFrame,
    seed: int = 0,
    one_in_n: int = 100,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in_n)`` companies per flag combination from a single snapshot.

    The companies with the lowest seeded hashes are selected, so the sample is deterministic for a given seed
    and set of companies. Only the hash buckets that overlap the sample are sorted.
    """
    strata = ["flag_socio_estrangeiro", "doc_alvo"]
    profiles = materialize(
        non_null_company_totals(companies, partners, rules).select(*PROFILE_COLUMNS)
    )
    ranked = with_group_offset(
        profiles.withColumn("draw", F.xxhash64(F.lit(seed).cast("long"), "cnpj")),
        group=strata,
        order=["draw", "cnpj"],
        band=F.shiftright("draw", 64 - _SAMPLING_BUCKET_BITS),
        bands_wanted=F.col("band_start") * one_in_n < F.col("group_rows"),
    )
    sampled = ranked.filter(F.col("rows_before") * one_in_n < F.col("group_rows"))
    return sampled.select(*PROFILE_COLUMNS, F.col("group_rows").alias("stratum_size"))
