"""Ownership graph, company grouping and entity resolution queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import groups, ownership, similarity
from firmlake.operators.timeline import filter_latest_snapshot
from firmlake.sources.tables import read_table


def _read_latest_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_latest_snapshot(read_table(spark, data_dir, "partners"))


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies linked by shared partners or ownership stakes."""
    return groups.find_economic_groups(_read_latest_partners(spark, data_dir))


def company_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities within the economic groups, particularly the giant component."""
    return groups.find_company_communities(_read_latest_partners(spark, data_dir))


def sister_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of companies that share at least two partners."""
    return groups.find_sister_companies(_read_latest_partners(spark, data_dir))


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse corporate ownership chains to find each owned company's ultimate parents."""
    return ownership.find_ultimate_parents(_read_latest_partners(spark, data_dir))


def indirect_foreign_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the foreign flag to every company held directly or indirectly by a foreign partner."""
    return ownership.trace_foreign_ownership(_read_latest_partners(spark, data_dir))


def look_through_partner_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's distinct ultimate partners, resolving corporate partners to any depth."""
    return ownership.look_through_counts(_read_latest_partners(spark, data_dir))


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies in ownership cycles, including direct self-ownership."""
    return ownership.find_ownership_cycles(_read_latest_partners(spark, data_dir))


def ownership_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's influence in the ownership graph from its direct and indirect holdings."""
    return ownership.influence(_read_latest_partners(spark, data_dir))


def partner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partner name variants to a canonical name without merging people who share a masked document number."""
    return similarity.resolve_partner_identities(
        read_table(spark, data_dir, "partners")
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of current legal names within edit distance 2 to detect typos and imitations."""
    return similarity.find_similar_names(
        filter_latest_snapshot(read_table(spark, data_dir, "companies"))
    )
