"""Evaluate models on held-out companies and months, and check for data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmlake.models import codes, outlook, segments
from firmlake.models.store import load_model
from firmlake.operators.timeline import (
    filter_latest_snapshot,
    filter_latest_month,
    get_latest_snapshot,
)
from firmlake.queries import learning
from firmlake.queries.common_sql import LATEST_COMPANY_DATE, COMPANY_PROFILES
from firmlake.sources.tables import read_silver
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_tables_equal,
    row_multiset,
    company_row,
    run_duckdb_query,
    make_df,
    partner_row,
    write_tables,
)

TRAIN_TEST_SPLIT_SQL = "CASE WHEN {} IS NULL THEN 'unknown' WHEN cnpj[-1] IN ('0', '1') THEN 'test' ELSE 'train' END"
KNOWN_CODES = {
    learning.size_code_imputation: (
        "known_size",
        "max(cod_porte) FILTER (cod_porte IN ('01', '03', '05'))",
        "cnpj",
    ),
    learning.legal_form_from_name: (
        "known_form",
        "max(natureza_juridica) FILTER (natureza_juridica > 0)",
        "razao_social",
    ),
}
OUTCOMES = {
    learning.target_propensity: (
        "coalesce(latest.doc_alvo, false) AS became_target",
        "NOT cutoff.doc_alvo",
    ),
    learning.company_exit_risk: ("latest.cnpj IS NULL AS exited", "true"),
}


def _roc_auc(rows):
    labels = np.array([row[1] for row in rows])
    ranks = pd.Series([row.score for row in rows]).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(rows) - num_positives)
    )


@pytest.mark.parametrize("query", KNOWN_CODES)
def test_every_company_in_messy_data_gets_a_code_seen_in_training(
    spark, messy_dir, query
):
    label_col, label_expr, required_col = KNOWN_CODES[query]
    reference_sql = f"""
        SELECT cnpj, {TRAIN_TEST_SPLIT_SQL.format(label_expr)} AS subset, {label_expr} AS {label_col}
        FROM companies WHERE cnpj IS NOT NULL AND snapshot_date = {LATEST_COMPANY_DATE}
        GROUP BY cnpj HAVING count({required_col}) > 0
    """
    result = query(spark, messy_dir)
    assert_tables_equal(
        result.select(result.columns[:3]).toArrow(),
        run_duckdb_query(messy_dir, reference_sql),
    )
    rows = result.collect()
    assert {row[3] for row in rows} <= {row[2] for row in rows if row.subset == "train"}


@pytest.mark.parametrize("query", KNOWN_CODES)
def test_classifier_beats_majority_class_baseline_on_held_out_companies(
    spark, medium_dir, query
):
    rows = query(spark, medium_dir).collect()
    ((majority_class, _),) = Counter(
        label for _, subset, label, _ in rows if subset == "train"
    ).most_common(1)
    gains = [
        (label == predicted) - (label == majority_class)
        for _, subset, label, predicted in rows
        if subset == "test"
    ]
    assert len(gains) >= 200 and np.mean(gains) >= 0.25


def test_size_predictions_ignore_held_out_labels_and_match_saved_model(
    spark, tmp_path, medium_dir
):
    companies, partners = filter_latest_month(*read_silver(spark, medium_dir))
    trained = codes.train_code_classifier(
        codes.size_examples(companies, partners), str(tmp_path)
    )
    predictions = row_multiset(trained.rows.select("cnpj", "predicted"))
    is_held_out = F.col("cnpj").rlike("[01]$") & F.col("cod_porte").isin(
        *codes.SIZE_CODES
    )
    relabeled = companies.withColumn(
        "cod_porte", F.when(is_held_out, "05").otherwise(F.col("cod_porte"))
    ).repartition(3)
    examples = codes.size_examples(relabeled, partners)
    assert (
        row_multiset(
            codes.train_code_classifier(examples, str(tmp_path)).rows.select(
                "cnpj", "predicted"
            )
        )
        == predictions
    )
    assert (
        row_multiset(
            codes.predict_codes(load_model(trained.folder), examples).select(
                "cnpj", "predicted"
            )
        )
        == predictions
    )
    assert (
        spark.read.json(f"{trained.folder}/metrics").first().asDict() == trained.metrics
    )


def test_name_tokenization_ignores_case_and_accents(spark):
    names = [
        "Associação São João",
        "ASSOCIACAO SAO JOAO",
        "associac\u0327a\u0303o são joao",
    ]
    examples = codes.legal_form_examples(
        make_df(
            spark, "companies", [company_row(JAN, name, name=name) for name in names]
        )
    )
    assert examples.select("tokens").distinct().count() == 1


def test_classifier_uses_tokens_seen_once_and_rejects_high_cardinality_labels(
    spark, tmp_path
):
    def fit_predict(rows):
        return codes.train_code_classifier(
            codes.legal_form_examples(make_df(spark, "companies", rows)), str(tmp_path)
        ).rows

    rows = [
        company_row(JAN, "12", name="ALFA", form=1),
        company_row(JAN, "22", name="BRAVO", form=2),
    ]
    predictions = fit_predict(
        [
            *rows,
            company_row(JAN, "10", name="ALFA"),
            company_row(JAN, "20", name="BRAVO"),
        ]
    )
    assert row_multiset(predictions.select("cnpj", "predicted")) == Counter(
        [("12", 1), ("10", 1), ("22", 2), ("20", 2)]
    )
    with pytest.raises(ValueError, match="600 different codes"):
        fit_predict([company_row(JAN, f"{code}2", form=code) for code in range(1, 601)])


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, companies=[company_row(JAN, "10"), company_row(JAN, "12", size="3")]
    )
    assert row_multiset(learning.size_code_imputation(spark, data_dir)) == Counter(
        [("10", "test", "03", None), ("12", "unknown", None, None)]
    )


@pytest.mark.parametrize("query", [*KNOWN_CODES, *OUTCOMES, learning.company_segments])
def test_single_unchanged_company_gets_a_prediction(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path, companies=[company_row(month, "12") for month in (JAN, FEB, MAR)]
    )
    (row,) = query(spark, data_dir).collect()
    assert row[-1] in ("03", 2062, 0.0, 1)


def test_score_defaults_to_one_half_without_historical_examples(spark, tmp_path):
    companies = [company_row(JAN, "1"), company_row(FEB, "2"), company_row(MAR, "3")]
    data_dir = write_tables(
        tmp_path,
        companies=companies,
        partners=[partner_row(JAN, "1", "A"), partner_row(JAN, "1", "B")],
    )
    assert row_multiset(learning.target_propensity(spark, data_dir)) == Counter(
        [("2", False, 0.5)]
    )


@pytest.mark.parametrize("query", OUTCOMES)
def test_every_eligible_company_in_messy_data_is_scored_at_cutoff(
    spark, messy_dir, query
):
    outcome_expr, eligibility_filter = OUTCOMES[query]
    reference_sql = f"""
        SELECT cutoff.cnpj, {outcome_expr}
        FROM {COMPANY_PROFILES} cutoff
        LEFT JOIN (FROM {COMPANY_PROFILES} WHERE snapshot_date = {LATEST_COMPANY_DATE}) latest USING (cnpj)
        WHERE {eligibility_filter} AND cutoff.snapshot_date =
            (SELECT max(snapshot_date) FROM companies WHERE snapshot_date < {LATEST_COMPANY_DATE})
    """
    result = query(spark, messy_dir)
    assert_tables_equal(
        result.drop("score").toArrow(), run_duckdb_query(messy_dir, reference_sql)
    )
    assert all(0 <= row.score <= 1 for row in result.collect())


@pytest.mark.parametrize(
    ("outcome", "floor"), [(outlook.BECOMING_TARGET, 0.8), (outlook.EXITING, 0.65)]
)
def test_forecast_meets_minimum_auc_without_leakage_from_latest_month(
    spark, tmp_path, large_dir, outcome, floor
):
    companies, partners = read_silver(spark, large_dir)
    trained = outlook.forecast(companies, partners, outcome, str(tmp_path))
    assert trained.metrics["area_under_roc"] == pytest.approx(
        _roc_auc(trained.rows.collect())
    )
    assert trained.metrics["area_under_roc"] >= floor
    assert trained.metrics["converged"] == (trained.metrics["iterations"] < 60)

    is_historical = F.col("snapshot_date") < get_latest_snapshot(companies)
    altered_latest = (
        filter_latest_snapshot(companies)
        .where("cod_porte = '01'")
        .withColumn("capital_social", F.lit(1).cast("float"))
    )
    altered_inputs = companies.where(is_historical).union(altered_latest).repartition(
        3
    ), partners.where(is_historical)
    retrained = outlook.forecast(*altered_inputs, outcome, str(tmp_path))
    assert row_multiset(retrained.rows.select("cnpj", "score")) == row_multiset(
        trained.rows.select("cnpj", "score")
    )


def _distances_to_centroids(rows):
    points = np.log1p([[row.capital, row.qtde_socios] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels, assignments = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(labels))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances[np.arange(len(rows)), assignments], squared_distances.min(
        axis=1
    )


@pytest.mark.parametrize("tables", ["messy_dir", "medium_dir"])
def test_segments_are_compact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = learning.company_segments(spark, data_dir)
    reference_sql = f"""
        SELECT cnpj, capital, qtde_socios FROM {COMPANY_PROFILES} WHERE capital >= 0 AND snapshot_date = {LATEST_COMPANY_DATE}
    """
    assert_tables_equal(
        result.drop("segment").toArrow(), run_duckdb_query(data_dir, reference_sql)
    )
    rows = result.collect()
    assigned_distances, nearest_distances = _distances_to_centroids(rows)
    assert {row.segment for row in rows} == set(range(1, 7))
    assert np.mean(
        assigned_distances <= nearest_distances
    ) >= 0.97 and assigned_distances.sum() <= 0.3 * 2 * len(rows)


def test_segments_are_deterministic_and_match_saved_model(spark, tmp_path, small_dir):
    companies, partners = filter_latest_month(*read_silver(spark, small_dir))
    trained = segments.train_segment_model(
        segments.segment_inputs(companies, partners), str(tmp_path)
    )
    rerun_inputs = segments.segment_inputs(
        companies.union(companies.where("cod_porte = '05'")), partners
    ).repartition(3)
    assert row_multiset(
        segments.train_segment_model(rerun_inputs, str(tmp_path)).rows
    ) == row_multiset(trained.rows)
    assert row_multiset(
        segments.assign_segments(load_model(trained.folder), rerun_inputs)
    ) == row_multiset(trained.rows)
