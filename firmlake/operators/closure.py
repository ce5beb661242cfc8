"""Count the distinct items held by each node of a graph and all of its ancestors.

The full transitive closure is quadratic. To avoid it, cycles are collapsed into single nodes, hubs absorb their
upstream items, and the rest is decomposed into chains. A node's ancestors are then a few chain prefixes
(Jagadish, 1990), counted with running totals along each chain. Only items shared by several chains are enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators import graph
from firmlake.operators.skew import lookup, tiled_join, with_group_offset
from firmlake.workspace import materialize, materialize_with_count

_ITEM = ["kind", "item"]
_PLACE = ["chain", "kind", "position"]
_POSITIONS_PER_BUCKET = 10_000


def count_upstream_items(
    edges: DataFrame, items: DataFrame, kinds: list[str], hub_threshold: int
) -> DataFrame:
    """Return the ``total`` of distinct items held by each ``node`` and its ancestors, per ``kind``.

    ``items`` must have ``node``, ``kind`` and ``item`` columns and at least one row per node. A hub is a node whose
    in-degree times out-degree exceeds ``hub_threshold``, which affects performance but not the result.
    """
    components = materialize(graph.strongly_connected_components(edges))
    edges = graph.relabel(
        graph.relabel(edges, "src", components), "dst", components
    ).filter(F.col("src") != F.col("dst"))
    items = materialize(
        graph.relabel(items.withColumn("member", F.col("node")), "node", components)
    )
    edges, node_items = _split_at_hubs(
        materialize(edges.distinct()), items.drop("member"), hub_threshold
    )
    chains = graph.chain_cover(edges)

    def with_chain_position(df: DataFrame) -> DataFrame:
        return (
            lookup(df, chains, ["node"], "left")
            .withColumn("chain", F.coalesce("chain", "node"))
            .fillna(0)
        )

    members = with_chain_position(items.select("member", "node").distinct()).withColumn(
        "kind", F.explode(F.lit(kinds))
    )
    members = materialize(members.drop("node"))
    first_positions = materialize(
        with_chain_position(node_items)
        .groupBy("chain", *_ITEM)
        .agg(F.min("position").alias("position"))
    )
    deltas = first_positions.select(*_PLACE, F.lit(1).alias("gain")).union(
        members.select(*_PLACE, F.lit(0))
    )
    upstream = materialize(
        _find_upstream_chains(
            with_chain_position(edges.withColumnRenamed("src", "node")), chains
        )
    )
    inherited = lookup(
        upstream,
        _running_totals(deltas).toDF("upper", "kind", "down_to", "gain"),
        ["upper", "down_to"],
    )
    deltas = deltas.union(inherited.select("chain", "kind", F.lit(0), "gain")).union(
        _overcount_corrections(first_positions, upstream)
    )
    return lookup(members, _running_totals(deltas), _PLACE).select(
        F.col("member").alias("node"), "kind", "total"
    )


def _split_at_hubs(
    edges: DataFrame, items: DataFrame, hub_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Copy upstream items to each hub and drop its incoming edges, to avoid pairing ancestors with descendants."""
    is_hub = F.col("in_degree").cast("double") * F.col("out_degree") > hub_threshold
    hubs, hub_count = materialize_with_count(
        graph.degrees(edges).filter(is_hub).select("node", F.col("node").alias("hub"))
    )
    if not hub_count:
        return edges, items
    ancestors = graph.propagate(
        hubs,
        graph.with_shortcut_edges(edges.toDF("dst", "src")),
        best_by=[],
        separately=["hub"],
    )
    hub_items = tiled_join(materialize(ancestors), items, ["node"]).select(
        F.col("hub").alias("node"), *_ITEM
    )
    return lookup(
        edges, hubs.select(F.col("hub").alias("dst")), ["dst"], "left_anti"
    ), items.unionByName(hub_items)


def _find_upstream_chains(outgoing_edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Pair each ``chain`` with every upstream chain (``upper``) and its last position that reaches it (``down_to``)."""
    cross_edges = lookup(
        outgoing_edges, chains.select(F.col("node").alias("dst")), ["dst"], "left_anti"
    )
    last_exits = materialize(
        cross_edges.groupBy("chain", "dst")
        .agg(-F.max("position"))
        .toDF("upper", "node", "height")
    )
    chain_edges = graph.with_shortcut_edges(
        last_exits.select("upper", "node").toDF("src", "dst")
    )
    reached = graph.propagate(
        last_exits, chain_edges, best_by=["height"], separately=["upper"]
    )
    return reached.select(
        F.col("node").alias("chain"), "upper", (-F.col("height")).alias("down_to")
    )


def _running_totals(deltas: DataFrame) -> DataFrame:
    position_deltas = materialize(
        deltas.groupBy(*_PLACE).agg(F.sum("gain").alias("gain"))
    )
    bucket = F.floor(F.col("position") / _POSITIONS_PER_BUCKET)
    with_offsets = with_group_offset(
        position_deltas, ["chain", "kind"], ["position"], bucket, weight="gain"
    )
    return with_offsets.select(
        *_PLACE, (F.col("rows_before") + F.col("gain")).alias("total")
    )


def _overcount_corrections(
    first_positions: DataFrame, upstream: DataFrame
) -> DataFrame:
    """Return negative deltas for items counted more than once across a chain and its upstream chains.

    The upstream chain with the most shared items is probed rather than enumerated, so a very large chain's items
    are never replicated to all of its downstream chains.
    """
    duplicates = first_positions.groupBy(*_ITEM).count().filter(F.col("count") > 1)
    shared_items = materialize(lookup(first_positions, duplicates, _ITEM, "left_semi"))
    upstream_counts = lookup(
        upstream, shared_items.groupBy(F.col("chain").alias("upper")).count(), ["upper"]
    )
    largest = upstream_counts.groupBy("chain").agg(
        F.max(F.struct("count", "upper", "down_to")).alias("largest")
    )
    largest = materialize(largest)
    other_chains = materialize(
        lookup(upstream_counts, largest, ["chain"]).filter(
            F.col("upper") != F.col("largest.upper")
        )
    )
    upstream_items = shared_items.withColumnsRenamed(
        {"chain": "upper", "position": "held_at"}
    )
    in_prefix = F.col("held_at") <= F.col("down_to")
    other_items = (
        tiled_join(other_chains, upstream_items, ["upper"])
        .filter(in_prefix)
        .select("chain", *_ITEM)
    )
    occurrences = (
        other_items.unionByName(shared_items, allowMissingColumns=True)
        .groupBy("chain", *_ITEM)
        .agg(
            F.count_if(F.isnull("position")).alias("in_others"),
            F.min("position").alias("own"),
        )
    )
    probes = lookup(occurrences, largest, ["chain"]).select(
        "*", "largest.upper", "largest.down_to"
    )
    inherited_count = F.col("in_others") + F.when(in_prefix, 1).otherwise(0)
    head_correction = F.struct(
        F.lit(0).alias("position"), (1 - inherited_count).alias("gain")
    )
    own_correction = F.struct(
        F.col("own").alias("position"), F.lit(-1).cast("bigint").alias("gain")
    )
    inherited = lookup(probes, upstream_items, ["upper", *_ITEM], "left").filter(
        inherited_count > 0
    )
    return inherited.select(
        "chain", "kind", F.inline(F.array(head_correction, own_correction))
    ).dropna(subset="position")
