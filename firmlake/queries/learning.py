"""Machine learning queries. Each query saves its model and evaluation metrics to a working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.models import codes, outlook, segments
from firmlake.operators.timeline import filter_latest_snapshot, filter_latest_month
from firmlake.sources.tables import read_silver, read_table
from firmlake.workspace import create_working_folder


def _predict_code(examples: DataFrame, label: str) -> DataFrame:
    predictions = codes.train_code_classifier(
        examples, create_working_folder(examples.sparkSession, "model")
    ).rows
    return predictions.select(
        "cnpj",
        "subset",
        predictions.known.alias(f"known_{label}"),
        predictions.predicted.alias(f"predicted_{label}"),
    )


def size_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on capital, legal form and partner features, and predict every company's size code."""
    return _predict_code(
        codes.size_examples(*filter_latest_month(*read_silver(spark, data_dir))), "size"
    )


def legal_form_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the legal form from the company name to impute unparseable codes and detect inconsistent ones."""
    return _predict_code(
        codes.legal_form_examples(
            filter_latest_snapshot(read_table(spark, data_dir, "companies"))
        ),
        "form",
    )


def target_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each non-target's probability of becoming a target next month, alongside the latest observed outcomes."""
    return outlook.forecast(
        *read_silver(spark, data_dir),
        outlook.BECOMING_TARGET,
        create_working_folder(spark, "model"),
    ).rows


def company_exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's risk of leaving the registry next month, alongside the latest observed outcomes."""
    return outlook.forecast(
        *read_silver(spark, data_dir),
        outlook.EXITING,
        create_working_folder(spark, "model"),
    ).rows


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six segments by capital and partner count, as an alternative to the fixed target rule."""
    features = segments.segment_inputs(
        *filter_latest_month(*read_silver(spark, data_dir))
    )
    return segments.train_segment_model(
        features, create_working_folder(spark, "model")
    ).rows
