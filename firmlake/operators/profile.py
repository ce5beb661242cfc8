"""Company profiles: partner count, foreign partner flag and target flag.

Company rows and distinct partner documents are unioned and aggregated instead of joined. This avoids a
sort and allows partial aggregation before the shuffle, so hot keys do not cause task skew, even for a
cooperative with a third of all partners or a CNPJ duplicated a billion times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.datasets import GOLD_COLUMNS, SNAPSHOT
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators.skew import lookup, replicate_rows

# CNPJ comes first because Spark sorts fastest on the first key, and a run has few distinct dates.
COMPANY_KEY = ["cnpj", SNAPSHOT]


def distinct_documents(
    partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate each company's documents, including null, setting ``foreign`` if any row has a foreign role."""
    has_foreign_role = F.bool_or(rules.is_foreign(F.col("codigo_qualificacao_socio")))
    return partners.groupBy(*COMPANY_KEY, "documento_socio").agg(
        has_foreign_role.alias("foreign")
    )


def _partner_aggregates() -> list[Column]:
    return [
        F.count("documento_socio").alias("qtde_socios"),
        (F.count_if("foreign") > 0).alias("flag_socio_estrangeiro"),
    ]


def partner_summary(
    partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Return the exact distinct document count and the foreign partner flag per snapshot and CNPJ."""
    return (
        distinct_documents(partners, rules)
        .groupBy(*COMPANY_KEY)
        .agg(*_partner_aggregates())
    )


def company_totals(
    companies: DataFrame,
    documents: DataFrame,
    rules: ProfileRules = DEFAULT_RULES,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate batch or streaming companies and documents into one profile per snapshot and CNPJ.

    ``row_count`` counts the company rows, ``sized_rows`` those with the target size and ``target_rows`` those
    that are targets; ``doc_alvo`` is true if any row is a target. ``measures`` are additional aggregates,
    evaluated over the union of both inputs, where each row has nulls in the other input's columns.
    """
    flagged_companies = companies.withColumn(
        "sized", rules.has_target_size(F.col("cod_porte"))
    )
    counts = F.count("sized").alias("row_count"), F.count_if("sized").alias(
        "sized_rows"
    )
    target_rows = F.when(
        rules.has_enough_partners(F.col("qtde_socios")), F.col("sized_rows")
    ).otherwise(0)
    return (
        flagged_companies.unionByName(
            documents.filter(F.col("cnpj").isNotNull()), allowMissingColumns=True
        )
        .groupBy(*COMPANY_KEY)
        .agg(*_partner_aggregates(), *counts, *measures)
        .filter(F.col("row_count") > 0)
        .withColumns({"target_rows": target_rows, "doc_alvo": target_rows > 0})
    )


def expand_to_gold_rows(totals: DataFrame) -> DataFrame:
    """Expand company totals to one row per source company row; only rows with the target size can be targets."""
    replicated = replicate_rows(totals, "row_count", COMPANY_KEY)
    return replicated.withColumn(
        "doc_alvo", F.col("copy_no") <= F.col("target_rows")
    ).select(*GOLD_COLUMNS)


def company_profiles(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Build one gold row per company row, including duplicates and null CNPJs. Orphan partners are dropped."""
    return expand_to_gold_rows(
        company_totals(companies, distinct_documents(partners, rules), rules)
    )


def non_null_company_totals(
    companies: DataFrame,
    partners: DataFrame,
    rules: ProfileRules = DEFAULT_RULES,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return :func:`company_totals` for companies with a non-null CNPJ."""
    non_null_companies = companies.filter(F.col("cnpj").isNotNull())
    return company_totals(
        non_null_companies, distinct_documents(partners, rules), rules, measures
    )


def with_partner_summary(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Add the partner count and foreign partner flag to every company row; both are null if it has no partners."""
    return lookup(
        companies,
        partner_summary(partners.filter(F.col("cnpj").isNotNull()), rules),
        COMPANY_KEY,
        "left",
    )


def with_profile(
    companies: DataFrame, partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Add the gold columns to every company row, for reports that also need the other company attributes."""
    defaults = {"qtde_socios": 0, "flag_socio_estrangeiro": False}
    enriched = with_partner_summary(companies, partners, rules).fillna(defaults)
    return enriched.withColumn(
        "doc_alvo", rules.is_target(F.col("cod_porte"), F.col("qtde_socios"))
    )
