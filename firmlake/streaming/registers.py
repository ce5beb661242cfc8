"""Incremental updates to the gold table and the partner register from silver streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.datasets import GOLD_COLUMNS, SNAPSHOT
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators.profile import COMPANY_KEY, company_totals, expand_to_gold_rows
from firmlake.sources.keyed import KeyedTable
from firmlake.streaming.distinct import deduplicate_stream
from firmlake.streaming.runner import StreamConfig

_ROLE = "codigo_qualificacao_socio"
_REGISTER_KEY = {"cnpj": "string", "documento_socio": "string"}


def live_profiles(spark: SparkSession, root: str) -> KeyedTable:
    """Return the gold table keyed by snapshot and company number, with a count of source company rows per key."""
    columns = {**GOLD_COLUMNS, "row_count": "bigint", "target_rows": "bigint"}
    return KeyedTable(spark, root, columns, COMPANY_KEY, partition_by=SNAPSHOT)


def read_live_gold(table: KeyedTable) -> DataFrame:
    """Return the gold rows that the monthly job would produce for all data ingested so far."""
    return expand_to_gold_rows(table.read())


def maintain_profiles(
    companies_df: DataFrame,
    partners_df: DataFrame,
    table: KeyedTable,
    config: StreamConfig,
    rules: ProfileRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert the profiles affected by each micro-batch. Company and partner rows may arrive in either order.

    Reuses the monthly job's aggregation, so the state per company is four numbers. Deduplication state is
    keyed per partner document, which spreads a very large company across all state partitions.
    """
    new_documents_df = deduplicate_stream(
        partners_df.select(*COMPANY_KEY, "documento_socio").dropna()
    )
    foreign_partners_df = partners_df.filter(rules.is_foreign(F.col(_ROLE))).select(
        *COMPANY_KEY, F.lit(True).alias("foreign")
    )
    documents_df = new_documents_df.unionByName(
        foreign_partners_df, allowMissingColumns=True
    )
    return config.upsert(company_totals(companies_df, documents_df, rules), table)


def partner_register(spark: SparkSession, root: str) -> KeyedTable:
    columns = {
        **_REGISTER_KEY,
        "first_seen": "date",
        "last_seen": "date",
        "latest_role": "string",
    }
    return KeyedTable(spark, root, columns, list(_REGISTER_KEY))


def maintain_register(
    partners_df: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Maintain the first-seen date, last-seen date and latest role per company and partner document.

    The latest role is chosen by snapshot date, not arrival order, so late data for an older month never overwrites it.
    """
    latest = F.max(
        F.struct(F.col(SNAPSHOT).alias("last_seen"), F.col(_ROLE).alias("latest_role"))
    )
    register_df = (
        partners_df.dropna(subset=list(_REGISTER_KEY))
        .groupBy(*_REGISTER_KEY)
        .agg(F.min(SNAPSHOT).alias("first_seen"), latest.alias("last"))
    )
    return config.upsert(
        register_df.select(*_REGISTER_KEY, "first_seen", "last.*"), table
    )
