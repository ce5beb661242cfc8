"""Persist trained models and their evaluation metrics."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.sources import folders

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """Scored rows from a training run. ``folder`` and ``metrics`` are ``None`` if there was no training data."""

    rows: DataFrame
    folder: str | None = None
    metrics: dict[str, float | None] | None = None


def save_model(model: PipelineModel, store_path: str) -> str:
    """Save a model to a new folder under ``store_path`` and return that folder."""
    folder = folders.new_result_folder(store_path)
    model.save(f"{folder}/model")
    return folder


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/model")


def log_and_save_metrics(
    predictions: DataFrame, folder: str, metrics: dict[str, float | None]
) -> TrainingResult:
    """Log a model's metrics and save them as JSON alongside the model."""
    metric_cols = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    predictions.sparkSession.range(1, numPartitions=1).select(*metric_cols).write.json(
        f"{folder}/metrics"
    )
    log.info("stored a model in %s: %s", folder, metrics)
    return TrainingResult(predictions, folder, metrics)
