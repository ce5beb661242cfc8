import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmlake.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)


def _make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 40),
    ][seed % 3]


def _make_metrics_df(spark, rows):
    metrics_df = make_documents_df(spark, rows).withColumn(
        "statistics", quality.document_statistics("text")
    )
    return with_conflicting_columns(metrics_df)


def _make_labels_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), quality=pa.int32())
    )


TEXTS = [
    prose(seed, 40 + 7 * seed) if seed % 4 else _make_corrupted_text(seed)
    for seed in range(120)
]
LABELS = [int(seed % 4 > 0) for seed in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 0), (1, 1), (500, None), (501, 7), (999, 1)]
    rows = [*enumerate(TEXTS), (None, "x"), (500, None), (501, "")]
    return quality.fit_quality_model(
        _make_metrics_df(spark, rows),
        _make_labels_df(spark, [*enumerate(LABELS), *edge_case_labels]),
    )


def test_scores_match_reference_formula_with_explicit_inverses(model):
    features = np.array([quality.text_statistics(text) for text in TEXTS])
    labels = np.array(LABELS)
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(features)
    log_densities = []
    for samples in features_by_class:
        covariance = 0.97 * (
            0.9 * np.cov(samples.T, bias=True) + 0.1 * pooled_cov
        ) + 0.03 * np.diag(features.var(axis=0) + 1e-6)
        centered = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_densities.append(
            np.log((len(samples) + 1) / 122)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
    np.testing.assert_allclose(
        [model.bad.log_density(features), model.good.log_density(features)],
        log_densities,
        rtol=1e-6,
    )
    np.testing.assert_allclose(
        model.probability(features),
        np.exp(log_densities[1] - np.logaddexp(*log_densities)),
        atol=1e-9,
    )


def test_json_round_trip_preserves_log_densities(model):
    features = np.array([quality.text_statistics(TEXTS[0])])
    loaded_model = quality.QualityModel.from_json(model.to_json())
    assert loaded_model.bad.log_density(features) == model.bad.log_density(features)
    assert loaded_model.good.log_density(features) == model.good.log_density(features)


def test_filter_drops_unseen_corrupted_text_and_preserves_columns_and_duplicates(
    spark, model
):
    rows = [
        (None, prose(900), None),
        (1, prose(901)),
        (1, prose(901)),
        *((2, _make_corrupted_text(seed)) for seed in range(903, 906)),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert (
        quality.filter_by_quality(input_df, model, 0.7).collect()
        == input_df.collect()[:3]
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, "x" * 1_000_000, prose(1) + " $$$" * 200_000]
    scores = dict(
        _make_metrics_df(spark, texts)
        .select("doc_id", model.score("statistics"))
        .collect()
    )
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == len(
        texts
    )
    assert scores[0] == scores[1] and scores[len(texts) - 1] < 0.01


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    metrics_df = _make_metrics_df(spark, TEXTS[:3])
    model = quality.fit_quality_model(metrics_df, _make_labels_df(spark, labels))
    assert [
        score for (score,) in metrics_df.select(model.score("statistics")).collect()
    ] == pytest.approx([expected] * 3)


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    scored_df = queries.quality_scores(spark, large_dir).join(labels_df, "doc_id")
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.03


def test_prefilter_keeps_all_labelled_rows_with_few_false_positives(spark):
    rows = [
        *((doc_id, f"text {doc_id}") for doc_id in range(5000)),
        (7, None),
        (7, None),
        (14, ""),
        (None, "no id"),
    ]
    label_rows = [(doc_id, 1) for doc_id in (*range(0, 5000, 7), 7, None, -1)]
    labels_df = with_conflicting_columns(
        table(spark, label_rows, doc_id=pa.int32(), quality=pa.int32())
    )
    input_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {"word": F.lit(0), "bits": F.lit(0)}
    )
    actual_ids = [
        row.doc_id
        for row in quality.compute_labelled_statistics(input_df, labels_df).collect()
        if row.doc_id is not None
    ]
    expected_ids = sorted([*range(0, 5000, 7), 7, 7, 14])
    assert (
        sorted(doc_id for doc_id in actual_ids if doc_id % 7 == 0) == expected_ids
        and len(actual_ids) <= len(expected_ids) + 5
    )
    assert quality.compute_labelled_statistics(input_df, labels_df.limit(0)).isEmpty()


@pytest.mark.parametrize("words", [1, 1 << 17])
def test_prefilter_does_not_change_model_even_when_saturated(
    spark, small_dir, monkeypatch, words
):
    monkeypatch.setattr(quality, "_SIEVE_WORDS", words)
    corpus_df = queries.read_corpus_table(spark, small_dir, "documents")
    labels_df = queries.training_labels(spark, small_dir)
    metrics_df = corpus_df.select(
        "doc_id", quality.document_statistics("text").alias("statistics")
    )
    baseline_model = quality.fit_quality_model(metrics_df, labels_df)
    prefiltered_model = quality.fit_quality_model(
        quality.compute_labelled_statistics(corpus_df, labels_df), labels_df
    )
    for expected, actual in (
        (baseline_model.bad, prefiltered_model.bad),
        (baseline_model.good, prefiltered_model.good),
    ):
        assert expected.prior == actual.prior and expected.mean == pytest.approx(
            actual.mean
        )
        assert expected.cholesky == pytest.approx(actual.cholesky)
