"""Predict missing size codes and legal forms.

Both models are naive Bayes classifiers over tokens. Training is a single counting pass, and because the
counts are integers, the model is reproducible regardless of partitioning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.names import plain_words
from firmlake.functions.numbers import is_finite
from firmlake.models.store import TrainingResult, log_and_save_metrics, save_model
from firmlake.operators.profile import non_null_company_totals
from firmlake.workspace import materialize, materialize_with_metrics

SIZE_CODES = ("01", "03", "05")

# Well above the size of any real code list. The model stores one parameter per code and hash bucket.
MAX_CODES = 500


def _feature_token(prefix: str, *values: Column) -> Column:
    return F.concat_ws(
        ":",
        F.lit(prefix),
        *(F.coalesce(value.cast("string"), F.lit("")) for value in values),
    )


def size_examples(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each company in one snapshot with its valid size code, if ``known``, and ``tokens`` from other fields."""
    size_code = F.col("cod_porte")
    capital = F.col("capital_social")
    measures = [
        F.max(F.when(size_code.isin(*SIZE_CODES), size_code)).alias("known"),
        F.max(F.when(is_finite(capital), capital)).alias("capital"),
        F.max("natureza_juridica").alias("form"),
    ]
    log_capital = F.log10(F.col("capital") + 1)
    tokens = F.array(
        _feature_token("capital", F.floor(log_capital * 4)),
        _feature_token("form and capital", F.col("form"), F.floor(log_capital * 2)),
        _feature_token(
            "partners",
            F.ceil(F.log2(F.col("qtde_socios") + 1)),
            F.col("flag_socio_estrangeiro"),
        ),
    )
    return non_null_company_totals(companies, partners, measures=measures).select(
        "cnpj", "known", tokens.alias("tokens")
    )


def legal_form_examples(companies: DataFrame) -> DataFrame:
    """Return each named company in one snapshot with its legal form, if ``known``, and ``tokens`` from its name."""
    legal_form = F.col("natureza_juridica")
    words = F.col("words")
    named_companies = (
        companies.groupBy("cnpj")
        .agg(
            F.min("razao_social").alias("name"),
            F.max(F.when(legal_form > 0, legal_form)).alias("known"),
        )
        .dropna(subset=["cnpj", "name"])
        .withColumn("words", plain_words(F.col("name")))
    )
    first_word = F.get(words, 0)
    last_word = F.try_element_at(words, F.lit(-1))
    name_features = F.array(
        _feature_token("first", first_word),
        _feature_token("last", last_word),
        _feature_token("first ends", F.right(first_word, F.lit(3))),
        _feature_token("last ends", F.right(last_word, F.lit(3))),
        _feature_token("words", F.least(F.size(words), F.lit(8))),
    )
    return named_companies.select(
        "cnpj", "known", F.array_union(words, name_features).alias("tokens")
    )


def train_code_classifier(
    examples: DataFrame, store_path: str, hash_buckets: int = 1 << 15
) -> TrainingResult:
    """Train on labelled examples, holding out CNPJs that end in 0 or 1, and predict a code for every company.

    Adds ``subset`` and ``predicted``. The saved metrics compare test accuracy with a majority-class baseline.
    All tokens are used, hashed into ``hash_buckets`` features. Raises ``ValueError`` if there are more than
    ``MAX_CODES`` distinct training codes, which suggests a shifted column.
    """
    label = F.col("known")
    is_test = F.col("subset") == "test"
    subset = (
        F.when(label.isNull(), "unknown")
        .when(F.right("cnpj", F.lit(1)).isin("0", "1"), "test")
        .otherwise("train")
    )
    examples = materialize(examples.withColumn("subset", subset))
    train_df = examples.filter(F.col("subset") == "train")
    counts = train_df.groupBy(label.cast("string").alias("code")).count()
    codes = [
        row.code for row in counts.orderBy(F.desc("count"), "code").take(MAX_CODES + 1)
    ]
    if len(codes) > MAX_CODES:
        raise ValueError(
            f"{counts.count()} different codes are no code list; has a column shifted?"
        )
    if not codes:
        return TrainingResult(
            examples.withColumn(
                "predicted", F.lit(None).cast(examples.schema["known"].dataType)
            )
        )
    model = _fit(train_df, codes, hash_buckets)
    predictions, metrics = materialize_with_metrics(
        predict_codes(model, examples),
        test_companies=F.count_if(is_test),
        accuracy=F.avg(F.when(is_test, label == F.col("predicted")).cast("int")),
        baseline_accuracy=F.avg(
            F.when(is_test, label.cast("string") == codes[0]).cast("int")
        ),
    )
    return log_and_save_metrics(predictions, save_model(model, store_path), metrics)


def predict_codes(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score examples from any month, replacing ``tokens`` with the ``predicted`` code."""
    predicted = F.col("predicted").cast(examples.schema["known"].dataType)
    return model.transform(examples).select(*examples.drop("tokens").columns, predicted)


def _fit(train_df: DataFrame, codes: list[str], hash_buckets: int) -> PipelineModel:
    vectorizer = HashingTF(
        numFeatures=hash_buckets, inputCol="tokens", outputCol="features"
    )
    indexer = StringIndexerModel.from_labels(codes, "known", "label")
    classifier = NaiveBayes(smoothing=0.1).fit(
        indexer.transform(vectorizer.transform(train_df))
    )
    classifier.setRawPredictionCol("").setProbabilityCol("")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=codes
    )
    return PipelineModel([vectorizer, classifier, label_decoder])
