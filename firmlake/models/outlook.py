"""Forecast whether a company will become a target or exit next month.

Both probabilities come from a logistic regression on point-in-time company features. The last month is
held out, so the reported metrics measure out-of-time performance.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.datasets import SNAPSHOT
from firmlake.functions.numbers import is_finite
from firmlake.functions.rules import DEFAULT_RULES, ProfileRules
from firmlake.models.store import (
    TrainingResult,
    load_model,
    log_and_save_metrics,
    save_model,
)
from firmlake.models.training import (
    area_under_roc,
    convergence_metrics,
    deduplicate_with_weights,
)
from firmlake.operators.profile import COMPANY_KEY, non_null_company_totals
from firmlake.operators.timeline import Timeline, filter_snapshot
from firmlake.sources.snapshots import create_empty_df
from firmlake.workspace import materialize

_FEATURES = [
    "standing",
    "size",
    "form",
    "capital_sign",
    "magnitude",
    "magnitude_squared",
    "age",
    "well_formed",
    "was_target",
    "partner_trend",
    "capital_trend",
]
# L2 penalty in units of examples: shrinks coefficients of rare values toward zero but barely affects frequent ones.
_PRIOR_STRENGTH = 1.0


class Outcome(NamedTuple):
    """An event to predict, with SQL predicates for eligibility (``exposed``) and a positive label (``happened``)."""

    name: str
    exposed: str
    happened: str


BECOMING_TARGET = Outcome(
    "became_target", exposed="NOT doc_alvo", happened="target_next_month IS TRUE"
)
EXITING = Outcome("exited", exposed="true", happened="target_next_month IS NULL")


def build_monthly_features(
    companies: DataFrame,
    partners: DataFrame,
    timeline: Timeline,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Build features per company and snapshot, using only that snapshot and earlier ones.

    ``target_next_month`` is the only forward-looking column. It is null if the company is not in the next snapshot.
    """
    raw_capital = F.col("capital_social")
    capital = F.col("capital")
    snapshot = F.col(SNAPSHOT)
    measures = [
        F.max("cod_porte").alias("size"),
        F.max("natureza_juridica").alias("form"),
        F.max(F.when(is_finite(raw_capital), raw_capital))
        .cast("double")
        .alias("capital"),
    ]
    window = Window.partitionBy("cnpj").orderBy(SNAPSHOT)
    first_seen = timeline.position(F.min(snapshot).over(window))
    # Centre log10(capital) on 10,000 and bin it in steps of 0.25 so examples deduplicate into weighted rows.
    log_capital = F.when(
        capital > 0,
        F.floor(F.log10(F.least(F.greatest(capital, F.lit(10)), F.lit(1e8))) * 4) / 4
        - 4,
    )
    capped_partner_count = F.least("qtde_socios", F.lit(rules.partner_threshold + 1))
    categorical_features = {
        "standing": F.concat_ws(":", F.col("sized_rows") > 0, capped_partner_count),
        "size": F.col("size"),
        "form": F.col("form"),
        "capital_sign": F.signum(capital),
        "age": F.when(
            first_seen > 0,
            F.least(F.floor((timeline.position(snapshot) - first_seen) / 3), F.lit(4)),
        ),
        "well_formed": F.col("cnpj").rlike(r"\A[0-9]{8}\z"),
        "was_target": F.lag("doc_alvo", default=False).over(window),
        "partner_trend": F.zeroifnull(
            F.signum(F.col("qtde_socios") - F.lag("qtde_socios").over(window))
        ),
        "capital_trend": F.zeroifnull(F.signum(capital - F.lag(capital).over(window))),
    }
    in_next_snapshot = F.lead(snapshot).over(window) == timeline.following(snapshot)
    return non_null_company_totals(companies, partners, rules, measures).select(
        *COMPANY_KEY,
        "doc_alvo",
        F.when(in_next_snapshot, F.lead("doc_alvo").over(window)).alias(
            "target_next_month"
        ),
        F.zeroifnull(log_capital).alias("magnitude"),
        F.zeroifnull(log_capital * log_capital / 2).alias("magnitude_squared"),
        *(
            F.coalesce(value.cast("string"), F.lit("none")).alias(name)
            for name, value in categorical_features.items()
        ),
    )


def forecast(
    companies: DataFrame,
    partners: DataFrame,
    outcome: Outcome,
    store_path: str,
    rules: ProfileRules = DEFAULT_RULES,
) -> TrainingResult:
    """Train on months before the second-latest snapshot, score that snapshot and evaluate against the latest.

    Returns an empty result if there are fewer than three snapshots.
    """
    timeline = Timeline.of(companies)
    if len(timeline.dates) < 3:
        return TrainingResult(
            create_empty_df(
                companies.sparkSession,
                {"cnpj": "string", outcome.name: "boolean", "score": "double"},
            )
        )
    cutoff = timeline.dates[-2]
    features = build_monthly_features(companies, partners, timeline, rules).filter(
        outcome.exposed
    )
    features = materialize(features.withColumn(outcome.name, F.expr(outcome.happened)))
    train_df = features.filter(F.col(SNAPSHOT) < cutoff)
    weighted_df, num_examples = deduplicate_with_weights(
        train_df.select(*_FEATURES, F.col(outcome.name).cast("double").alias("label"))
    )
    if not num_examples:
        return TrainingResult(
            filter_snapshot(features, cutoff).select(
                "cnpj", outcome.name, F.lit(0.5).alias("score")
            )
        )

    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096)
    reg_param = _PRIOR_STRENGTH / num_examples
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, maxIter=60
    )
    model = estimator.fit(hasher.transform(weighted_df))
    folder = save_model(PipelineModel([hasher, model]), store_path)
    # Reload the model: a freshly fitted one still references the SparkSession, which cannot be serialized to tasks.
    scored = materialize(
        score(load_model(folder), filter_snapshot(features, cutoff)).select(
            "cnpj", outcome.name, "score"
        )
    )
    metrics = {
        "training_examples": num_examples,
        "area_under_roc": area_under_roc(scored, "score", outcome.name),
    }
    return log_and_save_metrics(
        scored,
        folder,
        metrics
        | convergence_metrics(model.summary.totalIterations, estimator.getMaxIter()),
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted probability as ``score`` to rows from :func:`build_monthly_features`."""
    probability = 1 - vector_to_array(F.col("probability"))[0]
    return model.transform(features).select(
        *features.columns, F.round(probability, 6).alias("score")
    )
