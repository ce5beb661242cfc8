"""Exact maximum inner product search (MIPS) using branch and bound on ball trees (Ram and Gray, 2012).

For a query ``q``, scores in a node with centre ``c`` and radius ``r`` have the upper bound ``<q, c> + r |q|``.
Nodes are visited in descending order of that bound and pruned when it is below the query's current kth-best score.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.vectors import (
    Search,
    as_matrix,
    top_k_per_query,
    filter_finite_vectors,
    search_cells,
)
from firmlake.workspace import materialize, materialize_with_metrics

NO_SCORE = -(2**63) + 1
_LEAF_ROWS = 256
_WAVE_GROWTH = 16
# Bounds are computed in floating point, so widen them by a margin well above the rounding error.
_TOLERANCE = 1e-9
# Inner products fit in a long when the squared norms are below this limit.
_MAX_SQUARED_LENGTH = 9.2e18


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    scale: float = 1024,
    shard_rows: int = 16_384,
    block_rows: int = 65_536,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantised to
    ``floor(scale * x)``, so scores are exact. The corpus is hash-partitioned into shards, with one tree per shard,
    and the queries into blocks. Shards are searched in waves of increasing size. Each wave uses the kth-best scores
    so far as thresholds, so its trees can prune from the root and return only candidates that can enter the top k.

    Matches with the query's own ID are excluded, and ties go to the smaller ID. If there are fewer than ``k``
    candidates, all are returned. Missing components are treated as zero. Vectors are dropped if they fail
    :func:`filter_finite_vectors` or their squared norm would overflow a long. If either input is empty, so is
    the result.
    """
    corpus, num_shards, corpus_dimensions = _quantise_vectors(corpus, scale, shard_rows)
    queries, num_blocks, query_dimensions = _quantise_vectors(
        queries, scale, block_rows
    )
    dimensions = max(corpus_dimensions, query_dimensions)

    def index_shard(shard_batch: pa.RecordBatch) -> Search:
        tree = BallTree(
            shard_batch["vec_id"].to_numpy(),
            as_matrix(shard_batch["embedding"], dimensions, np.int64),
        )

        def search(query_batch: pa.RecordBatch) -> pa.RecordBatch:
            query_ids = query_batch["vec_id"].to_numpy()
            thresholds = query_batch["floor"].fill_null(NO_SCORE).to_numpy()
            top_k = TopScores(
                query_ids,
                as_matrix(query_batch["embedding"], dimensions, np.int64),
                thresholds,
                k,
            )
            top_k.search(tree)
            query_idx, rank_idx = np.nonzero(
                (top_k.scores >= thresholds[:, None]) & (top_k.scores > NO_SCORE)
            )
            result_columns = [
                query_ids[query_idx],
                top_k.ids[query_idx, rank_idx],
                top_k.scores[query_idx, rank_idx],
            ]
            return pa.record_batch(result_columns, ["query_id", "vec_id", "score"])

        return search

    sharded_df = corpus.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    replicated_df = sharded_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    cell_id = F.col("shard").cast("long") * num_blocks + F.col("block")
    top_k_df, start_shard = None, 0
    while start_shard < num_shards:
        end_shard = min(max(1, start_shard * _WAVE_GROWTH), num_shards)
        wave_shards = F.explode(F.sequence(F.lit(start_shard), F.lit(end_shard - 1)))
        probes_df = _with_score_thresholds(queries, top_k_df, k).withColumn(
            "shard", wave_shards
        )
        wave_df = replicated_df.filter(
            F.col("shard").between(start_shard, end_shard - 1)
        )
        search_inputs = (
            df.withColumn("cell", cell_id).drop("shard", "block")
            for df in (wave_df, probes_df)
        )
        candidates_df = search_cells(
            *search_inputs, index_shard, "query_id long, vec_id long, score long"
        )
        candidates_df = (
            candidates_df
            if top_k_df is None
            else candidates_df.unionByName(top_k_df.drop("rank"))
        )
        top_k_df = materialize(
            top_k_per_query(candidates_df, "query_id", F.desc("score"), k)
        )
        start_shard = end_shard
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _quantise_vectors(
    df: DataFrame, scale: float, rows_per_partition: int
) -> tuple[DataFrame, int, int]:
    """Quantise vectors to integers. Return the materialized DataFrame, partition count and maximum dimension."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    fits_in_long = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < _MAX_SQUARED_LENGTH
    )
    quantised_df = (
        filter_finite_vectors(df)
        .filter(fits_in_long)
        .withColumn("embedding", F.transform(scaled, lambda x: F.floor(x)))
    )
    materialized_df, metrics = materialize_with_metrics(
        quantised_df, rows=F.count("*"), dimensions=F.max(F.size("embedding"))
    )
    return (
        materialized_df,
        max(1, math.ceil(metrics["rows"] / rows_per_partition)),
        metrics["dimensions"] or 1,
    )


def _with_score_thresholds(
    queries: DataFrame, top_k_df: DataFrame | None, k: int
) -> DataFrame:
    if top_k_df is None:
        return queries.withColumn("floor", F.lit(NO_SCORE))
    thresholds_df = top_k_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
    )
    return queries.join(thresholds_df, "vec_id", "left")


class BallTree:
    """A ball tree split at the median along the axis between two distant points, so duplicates cannot unbalance it."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = _LEAF_ROWS
    ) -> None:
        self.centre = vectors.mean(axis=0)
        offsets = vectors - self.centre
        distances = np.linalg.norm(offsets, axis=1)
        self.radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.halves = ()
        if len(ids) <= leaf_rows:
            self.ids, self.vectors = ids, vectors
            return
        pivot = offsets[distances.argmax()]
        order = np.argsort(offsets @ (pivot - offsets[(offsets @ pivot).argmin()]))
        self.halves = tuple(
            BallTree(ids[child_idx], vectors[child_idx], leaf_rows)
            for child_idx in np.array_split(order, 2)
        )


class TopScores:
    """Track the top-k ``scores`` and ``ids`` for a block of queries, pruning below each query's score threshold."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> None:
        self._own_ids = query_ids
        self._queries = queries
        self._floors = thresholds.copy()
        self._points = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def search(self, root: BallTree) -> None:
        """Search the tree, batching queries by their best depth-3 subtree because they visit nodes in a similar order."""
        subtrees = [root]
        for _ in range(3):
            subtrees = [child for node in subtrees for child in node.halves or [node]]
        best_subtree = (
            self._points @ np.array([node.centre for node in subtrees]).T
        ).argmax(axis=1)
        for subtree_idx in np.unique(best_subtree):
            self._best_first(root, np.flatnonzero(best_subtree == subtree_idx))

    def _best_first(self, root: BallTree, initial_query_idx: np.ndarray) -> None:
        heap, tie_breaker = [], count()

        def push_node(node: BallTree, query_idx: np.ndarray) -> None:
            bounds = (
                self._points[query_idx] @ node.centre
                + self._lengths[query_idx] * node.radius
            )
            heappush(heap, (-bounds.max(), next(tie_breaker), node, query_idx, bounds))

        push_node(root, initial_query_idx)
        while heap:
            _, _, node, query_idx, bounds = heappop(heap)
            query_idx = query_idx[bounds >= self._floors[query_idx]]
            if not len(query_idx):
                continue
            for child in node.halves:
                push_node(child, query_idx)
            if not node.halves:
                self._score_leaf(node, query_idx)

    def _score_leaf(self, leaf: BallTree, query_idx: np.ndarray) -> None:
        scores = self._queries[query_idx] @ leaf.vectors.T
        self.products += scores.size
        scores[self._own_ids[query_idx, None] == leaf.ids] = NO_SCORE
        meets_threshold = scores.max(axis=1) >= self._floors[query_idx]
        query_idx = query_idx[meets_threshold]
        scores = scores[meets_threshold]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(leaf.ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_k_idx, 1
        ), np.take_along_axis(ids, top_k_idx, 1)
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self.scores[query_idx, -1]
        )
