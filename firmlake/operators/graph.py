"""Graph algorithms implemented as joins and aggregations over an edge list with ``src`` and ``dst`` columns.

All algorithms run to convergence, with no depth limit. Every iteration is materialized, so losing an
executor costs at most one iteration. Neighbours are never collected into a list, and high-degree nodes only
go through partial aggregations and joins that Spark can split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.skew import TILE_ROWS, lookup, tiled_join
from firmlake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    union_materialized,
)

_PAGE_RANK_ITERATIONS_PER_JOB = 6


def _bidirectional_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit each edge once per endpoint, as ``node``, ``other`` and an ``outgoing`` flag."""
    directions = F.array(
        F.struct(
            F.col("src").alias("node"),
            F.col("dst").alias("other"),
            F.lit(True).alias("outgoing"),
        ),
        F.struct(
            F.col("dst").alias("node"),
            F.col("src").alias("other"),
            F.lit(False).alias("outgoing"),
        ),
    )
    return edges.select(F.inline(directions), *extra_columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``out_degree`` and ``in_degree`` of every ``node``."""
    outgoing = F.col("outgoing")
    counts = F.count_if(outgoing).alias("out_degree"), F.count_if(~outgoing).alias(
        "in_degree"
    )
    return _bidirectional_edges(edges).groupBy("node").agg(*counts)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving nodes missing from ``labels`` unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    return (
        lookup(df, mapping, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return relabel(relabel(edges, "src", labels), "dst", labels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every ``node`` that has a neighbour, ignoring edge direction.

    Each iteration merges nodes into pseudo-randomly chosen neighbours, so the graph shrinks geometrically
    regardless of its diameter (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        return ordered.filter(F.col("src") != F.col("dst")).distinct()

    edges, edge_count = materialize_with_count(normalize_edges(edges))
    merges = []
    while edge_count or not merges:
        merges.append(materialize(_merge_targets(edges, seed=len(merges))))
        previous_edges = edges
        edges, edge_count = materialize_with_count(
            normalize_edges(_relabel_edges(edges, merges[-1]))
        )
        release(previous_edges)
    return _compose_merges(merges)


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Resolve the final label of each original node. Composing in reverse order keeps the joins small."""
    return reduce(lambda acc, labels: relabel(labels, "label", acc), reversed(merges))


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's own choice, whichever has the lower hash."""

    def hash_priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("lot"), F.col(node).alias("node")
        )

    targets = (
        _bidirectional_edges(edges)
        .groupBy("node")
        .agg(F.min(hash_priority("other"))["node"].alias("label"))
    )
    two_hop = relabel(targets.withColumn("second", F.col("label")), "second", targets)
    return two_hop.select(
        "node",
        F.least(hash_priority("label"), hash_priority("second"))["node"].alias("label"),
    )


def with_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with ``hops`` set to 1, plus shortcut edges for paths of 2, 4, 8, ... hops.

    Each node gets at most one shortcut of each length, along a single chain of non-source predecessors. Hubs
    therefore cause no fan-out, and a chain of any length can be traversed in a logarithmic number of steps.
    """
    edge_sets = [edges.withColumn("hops", F.lit(1))]
    non_source_edges = lookup(
        edges, edges.select(F.col("dst").alias("src")).distinct(), ["src"], "left_semi"
    )
    shortcuts = (
        non_source_edges.groupBy("dst")
        .agg(F.min("src").alias("src"))
        .withColumn("lowest", F.col("dst"))
    )
    while True:
        near = shortcuts.withColumnRenamed("src", "via")
        far = shortcuts.withColumnsRenamed({"dst": "via", "lowest": "far_lowest"})
        # If both halves have the same minimum node, the path wraps around a cycle and the shortcut is redundant.
        doubled = lookup(near, far, ["via"]).filter(
            F.col("lowest") != F.col("far_lowest")
        )
        min_node = F.least("lowest", "far_lowest").alias("lowest")
        shortcuts, shortcut_count = materialize_with_count(
            doubled.select("src", "dst", min_node)
        )
        hops = 2 ** len(edge_sets)
        edge_sets.append(shortcuts.select("src", "dst", F.lit(hops).alias("hops")))
        # Stop when there are too few shortcuts of this length for a path twice as long to exist.
        if shortcut_count <= hops:
            return materialize(reduce(DataFrame.unionByName, edge_sets))


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    best_by: Sequence[str],
    separately: Sequence[str] = (),
) -> DataFrame:
    """Propagate the rows of ``seeds`` from their ``node`` along the edges until convergence.

    For each value of the ``separately`` columns, a node keeps the minimum row ordered by ``best_by``.
    If ``best_by`` includes ``hops``, it accumulates the hops of every edge traversed. Each iteration
    propagates only the rows that just improved and materializes only the nodes they reach.
    """
    keys = ["node", *separately]
    edges = edges.withColumnsRenamed({"src": "node", "hops": "link_hops"})
    message_columns = [
        (F.col(name) + F.col("link_hops")).alias(name) if name == "hops" else name
        for name in best_by
    ]

    def select_best(candidates: DataFrame, *order_by: str) -> DataFrame:
        if not order_by:
            return candidates.distinct()
        return (
            candidates.groupBy(*keys)
            .agg(F.min(F.struct(*order_by)).alias("best"))
            .select(*keys, "best.*")
        )

    # With multiple rows per node, a node with a high out-degree would be a hot key on both sides of the join.
    both_skewed = (
        separately
        and not edges.groupBy("node")
        .count()
        .filter(F.col("count") > TILE_ROWS)
        .isEmpty()
    )
    visited = frontier = materialize(seeds.select(*keys, *best_by))
    while True:
        traversed = (tiled_join if both_skewed else lookup)(edges, frontier, ["node"])
        messages = select_best(
            traversed.select(F.col("dst").alias("node"), *separately, *message_columns),
            *best_by,
        )
        messages, message_count = materialize_with_count(messages)
        if not message_count:
            return select_best(visited, *best_by)
        existing = visited.join(messages, keys, "left_semi").withColumn(
            "fresh", F.lit(False)
        )
        best_rows = select_best(
            existing.unionByName(messages.withColumn("fresh", F.lit(True))),
            *best_by,
            "fresh",
        )
        visited = union_materialized(visited, messages)
        frontier = best_rows.filter("fresh").drop("fresh")


def _single_parent_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose destination has an in-degree of 1."""
    incoming = edges.groupBy("dst").agg(
        F.min("src").alias("src"), F.count("*").alias("edges")
    )
    return incoming.filter(F.col("edges") == 1).select("src", "dst")


def _find_roots(forest: DataFrame) -> DataFrame:
    """Find the root (``top``) and ``depth`` of each non-root ``node``, given at most one parent per node.

    Pointer jumping doubles the distance each iteration. Nodes on or downstream of a cycle have no root and are omitted.
    """
    pointers = forest.select(
        F.col("dst").alias("node"), F.col("src").alias("top"), F.lit(1).alias("depth")
    )
    pointers, pending_count = materialize_with_count(
        pointers.withColumn("arrived", F.lit(False))
    )
    previous_count = None
    while pending_count not in (0, previous_count):
        ancestor_pointers = pointers.toDF("top", "next", "further", "next_arrived")
        advanced = lookup(
            pointers.filter("NOT arrived"), ancestor_pointers, ["top"], "left"
        ).select(
            "node",
            F.coalesce("next", "top"),
            F.col("depth") + F.zeroifnull("further"),
            F.coalesce("next_arrived", F.lit(True)),
        )
        previous_pointers = pointers
        previous_count = pending_count
        pointers, pending_count = materialize_with_count(
            pointers.filter("arrived").union(advanced), where=~F.col("arrived")
        )
        release(previous_pointers)
    return pointers.filter("arrived").drop("arrived")


def _subtree_sizes(forest: DataFrame) -> DataFrame:
    """Compute the subtree ``size`` of each ``dst`` in a forest. Each iteration doubles the levels counted."""
    sizes, pending_count = materialize_with_count(
        forest.select("dst", "src", F.lit(1).cast("bigint").alias("size"))
    )
    while pending_count:
        advanced = lookup(
            sizes, sizes.select("dst", "src").toDF("src", "next"), ["src"], "left"
        )
        contributions = sizes.dropna(subset="src").select("src", F.lit(None), "size")
        grouped = (
            advanced.select("dst", "next", "size").union(contributions).groupBy("dst")
        )
        previous_sizes = sizes
        updated_sizes = grouped.agg(
            F.max("next").alias("src"), F.sum("size").alias("size")
        )
        sizes, pending_count = materialize_with_count(
            updated_sizes, where=F.isnotnull("src")
        )
        release(previous_sizes)
    return sizes.drop("src")


def chain_cover(edges: DataFrame) -> DataFrame:
    """Decompose a DAG into chains, each identified by its head node and entered only through it.

    Returns the ``chain`` and ``position`` of each non-head ``node``. Chains follow the largest subtree (heavy-path
    decomposition: Sleator and Tarjan, 1983), so a path to a tree's root crosses a logarithmic number of chains.
    """
    forest = materialize(_single_parent_edges(edges))
    heavy_child = F.max(F.struct("size", "dst"))["dst"].alias("dst")
    heavy_edges = (
        forest.join(_subtree_sizes(forest), "dst").groupBy("src").agg(heavy_child)
    )
    return _find_roots(heavy_edges).toDF("node", "chain", "position")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``label`` to every ``node`` on a cycle, shared by mutually reachable nodes.

    Nodes that are not on a cycle may also appear, as singleton components. Each node finds its min-hash
    ancestor and descendant. If these are the same node, it belongs to that node's component. If two
    neighbours get different results, their edge is not on a cycle and is dropped.
    """
    components = []
    edges, edge_count = _trim_sources_and_sinks(
        _prune_source_trees(_trim_sources_and_sinks(edges)[0])
    )
    while edge_count or not components:
        min_labels = _propagate_min_labels(edges, seed=len(components))
        is_resolved = F.col("above") == F.col("below")
        components.append(
            min_labels.filter(is_resolved).select("node", F.col("above").alias("label"))
        )
        for end in ("src", "dst"):
            unresolved = (
                min_labels.filter(~is_resolved)
                .select("node", F.struct("above", "below"))
                .toDF(end, f"{end}_side")
            )
            edges = lookup(edges, unresolved, [end])
        edges, edge_count = _trim_sources_and_sinks(
            edges.filter(F.col("src_side") == F.col("dst_side")).select("src", "dst")
        )
    return reduce(DataFrame.unionByName, components)


def _prune_source_trees(edges: DataFrame) -> DataFrame:
    """Drop trees rooted at source nodes, which would take one iteration per level to trim."""
    tree_nodes = lookup(
        _find_roots(_single_parent_edges(edges)),
        edges.select(F.col("dst").alias("top")).distinct(),
        ["top"],
        "left_anti",
    )
    return lookup(
        edges, tree_nodes.select(F.col("node").alias("dst")), ["dst"], "left_anti"
    )


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop the edges of source and sink nodes, repeating while each pass removes at least 10% of the edges."""
    edges, edge_count = materialize_with_count(edges)
    while edge_count:
        previous_edges, previous_count = edges, edge_count
        internal_nodes = degrees(edges).filter(
            (F.col("in_degree") > 0) & (F.col("out_degree") > 0)
        )
        for end in ("src", "dst"):
            edges = lookup(
                edges,
                internal_nodes.select(F.col("node").alias(end)),
                [end],
                "left_semi",
            )
        edges, edge_count = materialize_with_count(edges)
        release(previous_edges)
        if edge_count > 0.9 * previous_count:
            break
    return edges, edge_count


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Propagate min-hash labels forward and backward simultaneously, using two copies of the graph."""

    def tag_direction(node: str, is_forward: Column | bool) -> Column:
        return F.struct(F.col(node).alias("name"), F.lit(is_forward).alias("downward"))

    directions = F.array(
        F.struct(
            tag_direction("src", True).alias("src"),
            tag_direction("dst", True).alias("dst"),
        ),
        F.struct(
            tag_direction("dst", False).alias("src"),
            tag_direction("src", False).alias("dst"),
        ),
    )
    nodes = degrees(edges).select(
        F.col("node").alias("origin"), F.explode(F.lit([True, False])).alias("downward")
    )
    seeds = nodes.withColumns(
        {
            "node": tag_direction("origin", F.col("downward")),
            "lot": F.xxhash64("origin", F.lit(seed)),
        }
    )
    reached = propagate(
        seeds,
        with_shortcut_edges(edges).select(F.inline(directions)),
        best_by=["lot", "origin"],
    )
    return reached.groupBy(F.col("node.name").alias("node")).agg(
        F.max(F.when(F.col("node.downward"), F.col("origin"))).alias("above"),
        F.max(F.when(~F.col("node.downward"), F.col("origin"))).alias("below"),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-4
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, scaled to mean 1, with relative error within ``tolerance``.

    Scores are proportional to the power series of the damped transition matrix applied to a vector of ones.
    Each node's truncation error is at most its score times the largest entry of the latest term, which
    gives the convergence criterion. Each job runs several iterations and inactive edges are then dropped,
    so the graph quickly shrinks to its cycles and the nodes downstream of them.
    """
    nodes = materialize(degrees(edges))
    shares = nodes.select(
        F.col("node").alias("src"),
        F.try_divide(F.lit(damping), "out_degree").alias("share"),
    )
    transitions = lookup(edges, shares, ["src"])
    residuals = nodes.select("node", F.lit(1.0).alias("moving"))
    partial_scores = [residuals.withColumnRenamed("moving", "score")]
    max_residual = 1.0
    while max_residual > tolerance:
        # A self-loop with a null share carries each node's accumulated score into the next iteration.
        active_edges = lookup(
            transitions.dropna(),
            residuals.select(F.col("node").alias("src")),
            ["src"],
            "left_semi",
        )
        job_edges = materialize(
            active_edges.unionByName(
                residuals.select("node", "node").toDF("src", "dst"), True
            )
        )
        release(transitions)
        state = residuals.withColumn("score", F.lit(0.0))
        received = F.zeroifnull(F.sum(F.col("moving") * F.col("share")))
        accumulated = F.sum(F.when(F.isnull("share"), F.col("score"))) + received
        for _ in range(_PAGE_RANK_ITERATIONS_PER_JOB):
            contributions = lookup(
                job_edges, state.withColumnRenamed("node", "src"), ["src"]
            ).groupBy(F.col("dst").alias("node"))
            state = contributions.agg(
                received.alias("moving"), accumulated.alias("score")
            )
        state, metrics = materialize_with_metrics(
            state, largest=F.zeroifnull(F.max("moving"))
        )
        partial_scores.append(state.drop("moving"))
        transitions = job_edges
        residuals = state.filter("moving > 0").drop("score")
        max_residual = metrics["largest"]
    scores = (
        reduce(DataFrame.unionByName, partial_scores)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )
    scores, metrics = materialize_with_metrics(scores, mean=F.avg("score"))
    return scores.withColumn("score", F.col("score") / F.lit(metrics["mean"]))


def detect_communities(
    edges: DataFrame, seed_labels: DataFrame, cohesion: float
) -> tuple[DataFrame, DataFrame]:
    """Return each ``node``'s community ``label`` and the edges between communities. Edges must have a ``weight``.

    A node starts with the neighbour given as its ``label`` in ``seed_labels``, or else as a singleton. In each
    iteration, communities merge into their most densely connected neighbour (affinity clustering: Bateni et al.,
    2017), provided the edge weight is at least ``cohesion`` times their own internal weight. Every
    community is therefore connected, and at convergence no edge between communities meets that threshold.
    Unlike modularity, this criterion does not lose resolution as the graph grows.
    """

    def merge_parallel_edges(pairs: DataFrame) -> DataFrame:
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        return materialize(
            pairs.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))
        )

    merges = []
    edges = merge_parallel_edges(_relabel_edges(edges, seed_labels))
    while True:
        labels, moved_count = materialize_with_count(
            _community_moves(edges, cohesion), where=F.col("node") != F.col("label")
        )
        merges.append(labels)
        if not moved_count:
            break
        previous_edges = edges
        edges = merge_parallel_edges(_relabel_edges(edges, labels))
        release(previous_edges)
    final_labels = materialize(_compose_merges(merges))
    return final_labels.unionByName(relabel(seed_labels, "label", final_labels)), edges


def _community_moves(edges: DataFrame, cohesion: float) -> DataFrame:
    """Run one iteration of :func:`detect_communities`. A self-loop holds a community's internal weight."""
    node, other, weight, label = map(F.col, ["node", "other", "weight", "label"])
    adjacency = _bidirectional_edges(edges, "weight")
    volumes = adjacency.groupBy(node).agg(
        F.sum(weight).alias("volume"),
        (F.sum(F.when(node == other, weight).otherwise(0)) / 2).alias("inner"),
    )
    candidates = lookup(
        lookup(adjacency, volumes, ["node"]),
        volumes.toDF("other", "other_volume", "other_inner"),
        ["other"],
    )
    # Edge ranking is symmetric, so following targets always ends at a mutual pair or a community that does not move.
    density = weight / (F.col("volume").cast("double") * F.col("other_volume"))
    pair = F.least(node, other), F.greatest(node, other)
    target = (
        F.when(weight >= cohesion * F.col("inner"), other).otherwise(node).alias("pick")
    )
    is_eligible = (node != other) & (
        weight >= cohesion * F.least("inner", "other_inner")
    )
    best_edge = F.max(
        F.when(is_eligible, F.struct(density, F.xxhash64(*pair), *pair, target))
    )
    targets = materialize(
        candidates.groupBy(node).agg(F.coalesce(best_edge["pick"], node).alias("label"))
    )
    two_hop = relabel(targets.withColumn("second", label), "second", targets)
    roots = two_hop.filter(F.col("second") == node).select(
        node.alias("label"), F.least(node, label).alias("host")
    )
    # Defer a merge if its target is itself merging elsewhere, so that every community stays connected.
    return lookup(targets, roots, ["label"], "left").select(
        node, F.coalesce("host", node).alias("label")
    )
