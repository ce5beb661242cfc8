"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, 2001).

Spark sorts all vectors along each of several Hilbert curves. A query's candidates are the vectors within a window
of positions around it on any curve, and they are reranked by exact distance.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.hilbert import HilbertCurve, random_curves
from firmlake.llm.ordering import with_position
from firmlake.llm.vectors import (
    Search,
    as_matrix,
    top_k_per_query,
    filter_finite_vectors,
    search_cells,
)
from firmlake.operators.skew import lookup
from firmlake.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_PAGE_ROWS = 1024
_CANDIDATE_SCHEMA = "asker long, point long, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    curves: int = 24,
    recall: float = 0.96,
    window: int | None = None,
    sample_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed. Two samples of
    at most ``sample_rows`` are collected to the driver: vectors, to centre and scale the curves, and queries, whose
    exact neighbours are used to tune ``window`` to the target ``recall`` when no window is given. Clustered data
    needs only a narrow window; the less structure the data has, the closer the cost gets to brute force.

    Distances are Euclidean, in double precision. A query's own id is excluded, and ties go to the smaller id.
    Missing components are treated as zero. Only nonzero vectors that pass :func:`filter_finite_vectors` are used.
    Duplicate vectors are indexed and searched once. If either input is empty, so is the result.
    """
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    queries = materialize(filter_finite_vectors(queries).filter(is_nonzero))
    points, dimensions = _distinct_points(
        queries, filter_finite_vectors(corpus).filter(is_nonzero), k + 1
    )
    _, sample = _sample_points(points, sample_rows, dimensions)
    positions = _compute_curve_positions(
        points,
        random_curves(
            sample if len(sample) else np.zeros((1, dimensions)), curves, seed
        ),
    )
    if window is None:
        window = _min_window_for_recall(
            recall,
            _find_exact_neighbours(points, sample_rows, dimensions, k),
            positions,
        )
        log.info(
            "a window of %d positions each way reaches a recall of %.2f on the sample",
            window,
            recall,
        )
    candidates = _search_windows(
        positions.join(points, "point"), curves, max(window, k), dimensions, k + 1
    )
    deduped = candidates.groupBy("asker", "vec_id").agg(F.min("score").alias("score"))
    nearest = top_k_per_query(deduped, "asker", F.col("score"), k + 1)
    query_points = points.filter("asked").select(
        "embedding", F.col("point").alias("asker")
    )
    query_to_point = lookup(queries, query_points, ["embedding"]).select(
        F.col("vec_id").alias("query_id"), "asker"
    )
    neighbours = lookup(query_to_point, nearest, ["asker"]).filter(
        F.col("vec_id") != F.col("query_id")
    )
    return top_k_per_query(neighbours, "query_id", F.col("score"), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _distinct_points(
    queries: DataFrame, corpus: DataFrame, max_ids: int
) -> tuple[DataFrame, int]:
    """Deduplicate query and corpus vectors, returning the distinct points and their dimensionality.

    Each row has a ``point`` id, an ``asked`` flag marking query vectors, and the ``max_ids`` smallest corpus ``ids``,
    since only those can win a tie.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first_copies = corpus.withColumn("place", row_number).filter(
        F.col("place") <= max_ids
    )
    points = (
        first_copies.unionByName(queries.select("embedding"), allowMissingColumns=True)
        .groupBy("embedding")
        .agg(
            F.collect_list("vec_id").alias("ids"),
            F.bool_or(F.isnull("vec_id")).alias("asked"),
        )
        .withColumns(
            {"point": F.monotonically_increasing_id(), "lot": F.xxhash64("embedding")}
        )
    )
    materialized, metrics = materialize_with_metrics(
        points, dimensions=F.max(F.size("embedding"))
    )
    return materialized, metrics["dimensions"] or 1


def _sample_points(
    points: DataFrame, sample_rows: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = (
        points.orderBy("lot").limit(sample_rows).select("point", "embedding").toArrow()
    )
    return sample["point"].to_numpy(), as_matrix(
        sample["embedding"].combine_chunks(), dimensions
    )


def _compute_curve_positions(
    points: DataFrame, curves: list[HilbertCurve]
) -> DataFrame:
    """Compute the ``position`` of each ``point`` on each ``curve``. Only keys are sorted, not vectors."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["embedding"], len(curves[0].centre))
            for curve_id, curve in enumerate(curves):
                keys = curve.keys(vectors)
                keys = pa.Array.from_buffers(
                    pa.binary(keys.shape[1]),
                    len(keys),
                    [None, pa.py_buffer(keys.tobytes())],
                )
                columns = [
                    np.full(len(batch), curve_id),
                    keys.cast(pa.binary()),
                    batch["lot"],
                    batch["point"],
                ]
                yield pa.record_batch(columns, ["curve", "key", "lot", "point"])

    keys = points.select("point", "lot", "embedding").mapInArrow(
        compute_keys, "curve long, key binary, lot long, point long"
    )
    return materialize(
        with_position(keys, ["curve"], ["key", "lot", "point"]).select(
            "curve", "point", "position"
        )
    )


def _find_exact_neighbours(
    points: DataFrame, sample_rows: int, dimensions: int, k: int
) -> DataFrame:
    """Find the ``k`` nearest neighbours of a sample of queries by brute force, excluding self-matches."""
    query_points, query_vectors = _sample_points(
        points.filter("asked"), sample_rows, dimensions
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            not_self = query_points[:, None] != batch["point"].to_numpy()
            yield _find_k_nearest(
                batch,
                as_matrix(batch["embedding"], dimensions),
                query_points,
                query_vectors,
                not_self,
                k,
            )

    return top_k_per_query(
        points.filter(F.size("ids") > 0).mapInArrow(search, _CANDIDATE_SCHEMA),
        "asker",
        F.col("score"),
        k,
    )


def _min_window_for_recall(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the smallest window that covers a ``recall`` fraction of the exact neighbours on at least one curve."""
    pairs = materialize(ground_truth.select("asker", "point", "vec_id"))
    pair_points = pairs.select(F.explode(F.array("asker", "point")).alias("point"))
    # Safe to broadcast: there are at most k pairs per sampled query.
    pair_positions = materialize(
        positions.join(F.broadcast(pair_points), "point", "left_semi")
    )
    query_positions = pair_positions.withColumnsRenamed(
        {"point": "asker", "position": "own"}
    )
    joined = pairs.join(pair_positions, "point").join(
        query_positions, ["curve", "asker"]
    )
    gaps = joined.groupBy("asker", "vec_id").agg(
        F.min(F.abs(F.col("position") - F.col("own"))).alias("gap")
    )
    return gaps.agg(F.zeroifnull(F.ceil(F.percentile("gap", recall)))).first()[0]


def _search_windows(
    points: DataFrame, curves: int, window: int, dimensions: int, k: int
) -> DataFrame:
    """Split each curve into fixed-size pages and search the pages that overlap each query's window."""

    def index_page(members: pa.RecordBatch) -> Search:
        vectors = as_matrix(members["embedding"], dimensions)
        positions = members["position"].to_numpy()

        def search(probes: pa.RecordBatch) -> pa.RecordBatch:
            in_window = (
                np.abs(probes["position"].to_numpy()[:, None] - positions) <= window
            )
            query_vectors = as_matrix(probes["embedding"], dimensions)
            return _find_k_nearest(
                members,
                vectors,
                probes["point"].to_numpy(),
                query_vectors,
                in_window,
                k,
            )

        return search

    def page_at(offset: int) -> Column:
        return F.floor(F.greatest(F.col("position") + offset, F.lit(0)) / _PAGE_ROWS)

    common_cols = (
        (F.col("page") * curves + F.col("curve")).alias("cell"),
        "position",
        "point",
        "embedding",
    )
    members = points.filter(F.size("ids") > 0).withColumn("page", page_at(0))
    probes = points.filter("asked").withColumn(
        "page", F.explode(F.sequence(page_at(-window), page_at(window)))
    )
    return search_cells(
        members.select(*common_cols, "ids"),
        probes.select(*common_cols),
        index_page,
        _CANDIDATE_SCHEMA,
    )


def _find_k_nearest(
    members: pa.RecordBatch,
    vectors: np.ndarray,
    query_points: np.ndarray,
    query_vectors: np.ndarray,
    mask: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest ids among the members selected by ``mask``.

    Candidates are shortlisted with a matrix product, allowing for rounding error, then reranked by exact distance.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        centre = np.median(vectors, axis=0)
        centred_queries = query_vectors - centre
        centred_vectors = vectors - centre
        sq_norm_sums = (centred_queries**2).sum(axis=1)[:, None] + (
            centred_vectors**2
        ).sum(axis=1)
        approx_sq_dist = sq_norm_sums - 2 * centred_queries @ centred_vectors.T
        tolerance = sq_norm_sums * 1e-12
        kth = min(k, len(vectors)) - 1
        cutoff = np.partition(
            np.where(mask, approx_sq_dist + tolerance, np.inf), kth, axis=1
        )[:, kth, None]
        query_idx, member_idx = np.nonzero(
            mask & ~(approx_sq_dist - tolerance > cutoff)
        )
        scores = np.linalg.norm(query_vectors[query_idx] - vectors[member_idx], axis=1)
    id_lists = members["ids"].take(member_idx)
    pair_idx = pc.list_parent_indices(id_lists).to_numpy()
    ids = id_lists.flatten().to_numpy()
    order = np.lexsort((ids, scores[pair_idx], query_idx[pair_idx]))
    sorted_query_idx = query_idx[pair_idx[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_idx, sorted_query_idx) < k
    ]
    pair_idx = pair_idx[top_k]
    columns = [
        query_points[query_idx[pair_idx]],
        members["point"].take(member_idx[pair_idx]),
        ids[top_k],
        scores[pair_idx],
    ]
    return pa.record_batch(columns, ["asker", "point", "vec_id", "score"])
