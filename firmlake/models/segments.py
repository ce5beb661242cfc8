"""Segment companies by capital and partner count using k-means."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.numbers import is_finite
from firmlake.models.store import TrainingResult, log_and_save_metrics, save_model
from firmlake.models.training import convergence_metrics, deduplicate_with_weights
from firmlake.operators.profile import non_null_company_totals
from firmlake.session import run_concurrently
from firmlake.workspace import materialize_with_metrics

_FEATURE_EXPRESSIONS = {"x": "ln(1 + double(capital))", "y": "ln(1 + qtde_socios)"}
_MAX_ITERATIONS = 100


def segment_inputs(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the capital and partner count of each company in one snapshot with finite, non-negative capital."""
    capital = F.col("capital_social")
    valid_df = companies.filter(is_finite(capital) & (capital >= 0))
    profiles = non_null_company_totals(
        valid_df, partners, measures=[F.max(capital).alias("capital")]
    )
    return profiles.select("cnpj", "capital", "qtde_socios")


def train_segment_model(
    inputs: DataFrame, store_path: str, num_segments: int = 6, num_inits: int = 2
) -> TrainingResult:
    """Fit k-means on standardized log features, keep the best of ``num_inits`` seeded runs and add ``segment``."""
    means = {
        f"{feature}_mean": F.avg(F.expr(expr))
        for feature, expr in _FEATURE_EXPRESSIONS.items()
    }
    stddevs = {
        f"{feature}_deviation": F.stddev_pop(F.expr(expr))
        for feature, expr in _FEATURE_EXPRESSIONS.items()
    }
    inputs, stats = materialize_with_metrics(inputs, **means, **stddevs)
    if stats["x_mean"] is None:
        return TrainingResult(inputs.withColumn("segment", F.lit(1)))

    scaler = _build_scaler(stats)
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    )
    weighted_df, num_companies = deduplicate_with_weights(
        scaler.transform(inputs).select(*_FEATURE_EXPRESSIONS)
    )
    train_df = assembler.transform(weighted_df)
    params = {
        "k": num_segments,
        "weightCol": "weight",
        "maxIter": _MAX_ITERATIONS,
        "tol": 5e-3,
        "solver": "row",
    }
    candidates = run_concurrently(
        inputs.sparkSession,
        lambda seed: KMeans(seed=seed, **params).fit(train_df),
        range(num_inits),
    )
    best_model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    model = PipelineModel([scaler, assembler, best_model])
    metrics = {
        "companies": num_companies,
        "mean_squared_distance": best_model.summary.trainingCost / num_companies,
        **convergence_metrics(best_model.summary.numIter, _MAX_ITERATIONS),
    }
    return log_and_save_metrics(
        assign_segments(model, inputs), save_model(model, store_path), metrics
    )


def _build_scaler(stats: dict[str, float]) -> SQLTransformer:
    """Build a standard scaler, rounding statistics to nine significant digits so summation order has no effect."""
    scaled_exprs = []
    for feature, expr in _FEATURE_EXPRESSIONS.items():
        mean = stats[f"{feature}_mean"]
        stddev = stats[f"{feature}_deviation"] or 1
        scaled_exprs.append(f"({expr} - {mean:.8e}) / {stddev:.8e} AS {feature}")
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )


def assign_segments(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Add the 1-based ``segment`` of the nearest centroid to companies from any month."""
    return model.transform(inputs).select(
        *inputs.columns, (F.col("prediction") + 1).alias("segment")
    )
