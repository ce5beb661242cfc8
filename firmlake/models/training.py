"""Helpers for efficient, reproducible iterative training."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.workspace import materialize_with_metrics

_EXAMPLES_PER_TASK = 200_000


def deduplicate_with_weights(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct examples with their counts as ``weight``, and the total number of examples.

    Each training iteration then scans distinct feature values instead of every company. Partitioning and sort
    order depend only on the data, so seeded training is reproducible regardless of the input layout.
    """
    counts = examples.groupBy(*examples.columns).agg(F.count("*").alias("weight"))
    weighted_df, metrics = materialize_with_metrics(
        counts, cells=F.count("*"), examples=F.zeroifnull(F.sum("weight"))
    )
    num_partitions = metrics["cells"] // _EXAMPLES_PER_TASK + 1
    return (
        weighted_df.repartition(num_partitions, *examples.columns).sortWithinPartitions(
            *examples.columns
        ),
        metrics["examples"],
    )


def area_under_roc(predictions: DataFrame, score_col: str, label_col: str) -> float:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counting as half."""
    counts = predictions.groupBy(
        score_col, F.col(label_col).cast("double").alias("label")
    ).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, weightCol="count", numBins=0
    ).evaluate(counts)


def convergence_metrics(iterations: int, max_iterations: int) -> dict[str, float]:
    """Return the iteration count and whether training converged before ``max_iterations``."""
    return {"iterations": iterations, "converged": float(iterations < max_iterations)}
