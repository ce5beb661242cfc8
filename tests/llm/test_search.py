from itertools import product

import duckdb
import numpy as np
import pytest

from firmlake.llm import queries, queries_sql
from firmlake.llm.ball_trees import NO_SCORE, BallTree, TopScores, top_inner_products
from firmlake.llm.hilbert import hilbert_keys
from firmlake.llm.neighbours import nearest_neighbours
from tests.llm.support import (
    make_clustered_vectors,
    make_embeddings_df,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal

INVALID_EMBEDDINGS = [
    (None, [1.0, 0.0]),
    (20, None),
    (21, [None, 1.0]),
    (22, [np.nan, 1.0]),
    (23, [-np.inf, 1.0]),
]


def _collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def _brute_force_search(vectors, query_stride, cost_fn, sign=1):
    for query_id in range(0, len(vectors), query_stride):
        costs = cost_fn(vectors, vectors[query_id])
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(costs, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, sign * costs[vec_id].item())
            for rank, vec_id in enumerate(ranked_ids[:10], start=1)
        )


def _euclidean_distances(vectors, query):
    return np.linalg.norm(vectors.astype(np.float64) - query, axis=1)


def _recall(results, vectors, query_stride):
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in _brute_force_search(
            vectors, query_stride, _euclidean_distances
        )
    }
    assert len(results) == len(ground_truth) and results == sorted(
        results, key=lambda row: (row[0], row[3], row[2])
    )
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            _euclidean_distances(vectors[[vec_id]], vectors[query_id])[0], rel=1e-14
        )
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(ground_truth)


def test_top_inner_products_match_brute_force_across_shards_blocks_and_duplicates(
    spark,
):
    vectors = make_clustered_vectors(6000)
    vectors[1::3], vectors[50] = vectors[1], 0
    corpus_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = top_inner_products(
        corpus_df.filter("vec_id % 50 = 0"), corpus_df, shard_rows=300, block_rows=50
    )
    quantized = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    assert _collect_sorted(result_df) == list(
        _brute_force_search(
            quantized, 50, lambda candidates, query: -candidates @ query, sign=-1
        )
    )


def test_ball_tree_prunes_most_candidates_and_shared_bound_prunes_more():
    vectors = (make_clustered_vectors(8000) * 1024).astype(np.int64)
    ids = np.arange(len(vectors))
    tree = BallTree(ids, vectors, leaf_rows=32)
    baseline = TopScores(ids[:50], vectors[:50], np.full(50, NO_SCORE), 10)
    baseline.search(tree)
    with_shared_bound = TopScores(ids[:50], vectors[:50], baseline.scores[:, 0], 10)
    with_shared_bound.search(tree)
    assert with_shared_bound.products < baseline.products < 0.25 * 50 * len(vectors)
    assert np.array_equal(with_shared_bound.ids[:, 0], baseline.ids[:, 0])


def test_top_inner_products_with_edge_case_vectors(spark):
    large_value = 2.0**21
    valid_rows = [
        (1, [large_value, 1 / 1024]),
        (2, [large_value, 1 / 1024]),
        (3, [large_value]),
        (3, [large_value]),
        (4, []),
        (5, [-0.0001, 0.0]),
    ]
    corpus_df = with_conflicting_columns(
        make_embeddings_df(spark, [*INVALID_EMBEDDINGS, *valid_rows, (6, [3e38, 0.0])])
    )
    result_df = top_inner_products(
        corpus_df.filter("vec_id NOT BETWEEN 2 AND 5"), corpus_df
    )
    assert _collect_sorted(result_df) == [
        (1, 1, 2, 2**62 + 1),
        (1, 2, 3, 2**62),
        (1, 3, 4, 0),
        (1, 4, 5, -(2**31)),
    ]


def test_top_inner_products_match_reference_sql_on_sample_table(spark, large_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{large_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries_sql.HIGHEST_INNER_PRODUCTS).to_arrow_table()
    assert_tables_equal(
        queries.highest_inner_products(spark, large_dir).toArrow(), expected
    )


@pytest.mark.parametrize("axes, side", [(1, 256), (2, 256), (3, 16), (5, 4)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, side):
    cells = np.array(list(product(range(side), repeat=axes)), np.uint8)
    curve_indices = [
        int.from_bytes(key.tobytes(), "big") for key in hilbert_keys(cells)
    ]
    assert sorted(curve_indices) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(curve_indices)].astype(int), axis=0)).sum(
            axis=1
        )
        == 1
    ).all()


def test_narrow_window_gives_high_recall_on_low_rank_data(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(9000, 3)) @ rng.normal(size=(3, 24))).astype("f4")
    vectors[1::3] = vectors[1]
    corpus_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    results = _collect_sorted(
        nearest_neighbours(
            corpus_df.filter("vec_id % 100 = 0"), corpus_df, curves=8, window=15
        )
    )
    assert _recall(results, vectors, 100) > 0.95
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 100] == list(
        range(1, 30, 3)
    )


def test_window_calibrated_on_sample_meets_target_recall_across_queries(spark):
    vectors = np.random.default_rng(1).normal(size=(5000, 32)).astype("f4")
    corpus_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    results = _collect_sorted(
        nearest_neighbours(
            corpus_df.filter("vec_id % 10 = 0"), corpus_df, sample_rows=50
        )
    )
    assert 0.9 < _recall(results, vectors, 10) < 1


def test_recall_on_sample_table(spark, large_dir):
    rows = (
        queries.read_corpus_table(spark, large_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        _recall(
            _collect_sorted(queries.nearest_embeddings(spark, large_dir)), vectors, 100
        )
        >= 0.9
    )


def test_nearest_neighbours_with_edge_case_vectors(spark):
    valid_rows = [
        (1, [3.0, 0.0]),
        (4, [3.0, 4.0]),
        (2, [3.0, -4.0]),
        (3, [3.0]),
        (3, [3.0]),
        (5, [3.0, 2.0**120]),
    ]
    corpus_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*INVALID_EMBEDDINGS, *valid_rows, (6, [0.0, -0.0]), (7, [])]
        )
    )
    result_df = nearest_neighbours(
        corpus_df.filter("vec_id NOT BETWEEN 2 AND 5"), corpus_df
    )
    assert _collect_sorted(result_df) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, 4.0),
        (1, 3, 4, 4.0),
        (1, 4, 5, 2.0**120),
    ]
