"""Corporate ownership graph analysis. Every function expects partner rows from a single snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.operators import graph
from firmlake.operators.closure import count_upstream_items
from firmlake.operators.profile import partner_summary
from firmlake.operators.skew import lookup
from firmlake.workspace import materialize

CORPORATE_PARTNER_TYPE = 1


def is_stake() -> Column:
    """Return whether the partner is a company with a 14-digit document, whose first eight digits are its ``cnpj``."""
    is_corporate = F.col("tipo_socio") == CORPORATE_PARTNER_TYPE
    return is_corporate & F.col("documento_socio").rlike(r"\A[0-9]{14}\z")


def ownership_edges(partners: DataFrame) -> DataFrame:
    """Return distinct edges from each owner (``src``) to the company it has a stake in (``dst``)."""
    stakes = partners.filter(F.col("cnpj").isNotNull() & is_stake())
    return stakes.select(
        F.substring("documento_socio", 1, 8).alias("src"), F.col("cnpj").alias("dst")
    ).distinct()


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst"))


def find_ultimate_parents(partners: DataFrame) -> DataFrame:
    """Return each owned company's ultimate parents (ancestors with no owner) and the shortest path length to each."""
    edges = materialize(_drop_self_loops(ownership_edges(partners)))
    roots = graph.degrees(edges).filter(F.col("in_degree") == 0)
    seeds = roots.select(
        "node", F.col("node").alias("parent_cnpj"), F.lit(0).alias("hops")
    )
    reachable = graph.propagate(
        seeds,
        graph.with_shortcut_edges(edges),
        best_by=["hops"],
        separately=["parent_cnpj"],
    )
    return reachable.filter(F.col("hops") > 0).withColumnsRenamed(
        {"node": "cnpj", "hops": "depth"}
    )


def trace_foreign_ownership(
    partners: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Return companies with a direct or indirect foreign partner, and the nearest company with a direct one."""
    foreign_rows = partners.filter(
        F.col("cnpj").isNotNull() & rules.is_foreign(F.col("codigo_qualificacao_socio"))
    )
    seeds = foreign_rows.select(
        F.col("cnpj").alias("node"),
        F.lit(0).alias("hops"),
        F.col("cnpj").alias("via_cnpj"),
    )
    edges = graph.with_shortcut_edges(
        materialize(_drop_self_loops(ownership_edges(partners)))
    )
    return graph.propagate(
        seeds.distinct(), edges, best_by=["hops", "via_cnpj"]
    ).withColumnRenamed("node", "cnpj")


def find_ownership_cycles(partners: DataFrame) -> DataFrame:
    """Return companies that own themselves, directly or indirectly, with their strongly connected component."""
    edges = materialize(ownership_edges(partners))
    self_loops = edges.filter(F.col("src") == F.col("dst")).select(
        F.col("dst").alias("node")
    )
    members = (
        graph.strongly_connected_components(_drop_self_loops(edges))
        .join(self_loops.withColumn("owns_itself", F.lit(True)), "node", "full")
        .withColumn("label", F.coalesce("label", "node"))
        .fillna({"owns_itself": False})
    )
    components = members.groupBy("label").agg(
        F.min("node").alias("ring_cnpj"), F.count("*").alias("ring_size")
    )
    cycle_members = lookup(members, components, ["label"]).filter(
        (F.col("ring_size") > 1) | F.col("owns_itself")
    )
    return cycle_members.select(
        F.col("node").alias("cnpj"), "ring_cnpj", "ring_size", "owns_itself"
    )


def influence(partners: DataFrame) -> DataFrame:
    """Return each company's PageRank on the reversed ownership graph and how many companies it directly owns."""
    reversed_edges = materialize(
        _drop_self_loops(ownership_edges(partners)).toDF("dst", "src")
    )
    return (
        graph.degrees(reversed_edges)
        .join(graph.page_rank(reversed_edges), "node")
        .select(
            F.col("node").alias("cnpj"),
            F.col("in_degree").alias("owned_count"),
            F.col("score").alias("influence"),
        )
    )


def look_through_counts(
    partners: DataFrame, hub_path_threshold: int = 1000
) -> DataFrame:
    """Count the transitive owners and final (non-corporate) partners of each company with a corporate partner.

    Each company's item set contains its own CNPJ and its final partners' documents. The counts come from
    the union of these sets over the company and all its owners.
    """
    edges = materialize(ownership_edges(partners))
    nodes = materialize(graph.degrees(edges))
    final_partners = partners.filter(~is_stake().eqNullSafe(True)).select(
        "cnpj", F.lit("final"), "documento_socio"
    )
    documents = lookup(
        final_partners.toDF("node", "kind", "item").dropna(),
        nodes,
        ["node"],
        "left_semi",
    )
    items = documents.union(nodes.select("node", F.lit("company"), "node"))
    totals = count_upstream_items(
        _drop_self_loops(edges), items, ["company", "final"], hub_path_threshold
    )
    owned_totals = totals.join(
        nodes.filter(F.col("in_degree") > 0), "node", "left_semi"
    )
    counts = owned_totals.groupBy(F.col("node").alias("cnpj")).agg(
        (F.sum(F.when(F.col("kind") == "company", F.col("total"))) - 1).alias(
            "owner_count"
        ),
        F.sum(F.when(F.col("kind") == "final", F.col("total"))).alias("final_partners"),
    )
    return partner_summary(partners).select("cnpj", "qtde_socios").join(counts, "cnpj")
