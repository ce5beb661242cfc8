import random
from collections import Counter
from itertools import accumulate, cycle

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmlake.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset


def _expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sizes if source not in capped
        ]
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def measured(spark):
    rng = random.Random(3)
    counts = {
        "hot": 20_000,
        "B": 9000,
        "a": 3,
        None: 6000,
        "é": 4000,
        "😀": 9000,
        "\uffff": 1500,
        "": 700,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randrange(200)) for doc_id, source in enumerate(sources)
    ] + [(-1, "empty", 0)]
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), size=pa.int64())


@pytest.fixture(scope="module")
def plan(measured):
    return mixing.plan_mix(
        measured, mixing.cyclic_weights(measured, [5, 2, 1]), budgets=[0.1, 1.0, 5.0]
    )


def test_targets_follow_weights_and_redistribute_excess(plan):
    rows = plan.filter("budget = 1").collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        _expected_targets({r.source: r.source_size for r in rows})
    )
    assert plan.filter("budget = 5 AND target != 3 * source_size").isEmpty()


def test_threshold_sampling_matches_sorting_by_hash(measured, plan):
    grouped = mixing.with_copy_counts(measured, plan).groupBy(
        "source", "budget", "target"
    )
    sorted_rows = measured.orderBy(mixing._sampling_hash("doc_id", 0)).collect()
    for source, _, target, sampled_size, max_copies in grouped.agg(
        F.sum(F.expr("row.size * copies")), F.max("copies")
    ).collect():
        totals = accumulate(
            [row.size for row in sorted_rows if row.source == source] * 3, initial=0
        )
        assert (
            abs(sampled_size - target)
            == pytest.approx(min(abs(total - target) for total in totals))
            and max_copies <= 3
        )


def test_smaller_budget_sample_is_subset_of_larger(measured, plan):
    small_df, large_df = (
        mixing.sample_mix(measured, plan, budget) for budget in (0.1, 1.0)
    )
    assert (
        small_df.exceptAll(large_df).isEmpty()
        and 0 < small_df.count() < large_df.count()
    )


def test_persisted_plan_retains_seed(spark, measured, tmp_path):
    weights_df = measured.select("source", F.lit(1).alias("weight")).distinct()
    mixing.plan_mix(measured, weights_df, budgets=[0.3], seed=7).write.parquet(
        f"{tmp_path}/plan"
    )
    copy_counts_df = mixing.with_copy_counts(
        measured, spark.read.parquet(f"{tmp_path}/plan")
    )
    totals = (
        copy_counts_df.groupBy("source", "target")
        .agg(F.sum(F.expr("row.size * copies")))
        .collect()
    )
    assert max(abs(sampled_size - target) for _, target, sampled_size in totals) <= 100


def test_upsamples_edge_case_rows_with_all_columns_and_drops_unweighted_sources(spark):
    weighted_rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, prose(1, 50_000), None)] * 2,
    ]
    input_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*weighted_rows, (50, prose(2, 250_000), "other"), (51, "x", "banned")],
        )
    )
    weights_df = table(
        spark,
        [(None, 1), (None, 2), ("banned", 0), ("absent", 9)],
        source=pa.string(),
        weight=pa.int32(),
    )
    mixed_df = mixing.sample_mix(
        input_df, mixing.plan_mix(mixing.compute_document_sizes(input_df), weights_df)
    )
    assert mixed_df.dtypes == input_df.dtypes
    assert row_multiset(mixed_df) == Counter(
        {
            row: 3 * count
            for row, count in row_multiset(input_df.filter("source IS NULL")).items()
        }
    )


def test_sample_corpus_mix_is_within_half_a_document_of_each_target(spark, medium_dir):
    documents = queries.read_corpus_table(spark, medium_dir, "documents").collect()
    rows = queries.source_mix(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (row.doc_id, len(row.text.encode().split())) for row in documents
    )
    for source, target in _expected_targets(
        {row.source: row.source_size for row in rows}
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target) and source_rows[
            0
        ].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
