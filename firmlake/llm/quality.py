"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on text statistics.

Good and bad documents are each modelled as a Gaussian with its own covariance. This suits the task because prose
clusters tightly while low-quality text varies in every direction. The features need no word lists, so they are
language-independent.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.columns import normalise_text
from firmlake.operators.skew import lookup

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
# Smoothing term added to the denominator of every ratio, so very short texts do not get extreme values by chance.
_DAMPING = 10
_STOPS = ".,;:。、，"
_CATEGORY_KINDS = {"L": "letters", "M": "letters", "N": "digits"}
# Size of the Bloom filter of labelled ids in 64-bit words: one megabyte, regardless of the number of labels.
_SIEVE_WORDS = 1 << 17


def text_statistics(text: str) -> list[float]:
    """Compute a text's ``STATISTICS``, log-transforming sizes and arcsine-root-transforming ratios for normality."""
    class_counts = Counter()
    code_points, frequencies = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    for code_point, count in zip(code_points.tolist(), frequencies.tolist()):
        class_counts[_classify_character(chr(code_point))] += count
    words = text.lower().split()
    word_counts = Counter(words)
    non_space_count = len(text) - class_counts["spaces"]
    trigram_count = max(len(words) - 2, 0)
    sizes = (
        len(words),
        non_space_count / max(len(words), 1),
        len(words) / (text.count("\n") + 1),
    )
    ratios = (
        (class_counts["capitals"], class_counts["capitals"] + class_counts["letters"]),
        (class_counts["digits"], non_space_count),
        (class_counts["stops"], non_space_count),
        (class_counts["symbols"], non_space_count),
        (
            np.count_nonzero(np.fromiter(map(len, words), np.int64, len(words)) <= 3),
            len(words),
        ),
        (max(word_counts.values(), default=1) - 1, len(words)),
        (sum(map(eq, words, words[1:])), len(words)),
        (len(words) - len(word_counts), len(words)),
        (trigram_count - len(set(zip(words, words[1:], words[2:]))), trigram_count),
    )
    return [
        *map(math.log1p, sizes),
        *(math.asin(math.sqrt(count / (total + _DAMPING))) for count, total in ratios),
    ]


def _classify_character(character: str) -> str:
    if character.isspace():
        return "spaces"
    if character.isupper():
        return "capitals"
    return (
        "stops"
        if character in _STOPS
        else _CATEGORY_KINDS.get(unicodedata.category(character)[0], "symbols")
    )


def document_statistics(text: Column | str) -> Column:
    """Apply :func:`text_statistics` to each text without truncation. Null or empty texts yield all zeros."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_statistics(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return compute_statistics(normalise_text(text))


def compute_labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for every document in ``labels``, plus a few false positives.

    The label set is small relative to the corpus. A single-hash Bloom filter of labelled ids is applied during the
    scan, so fitting avoids shuffling texts or computing statistics for all of them. The join in
    :func:`fit_quality_model` drops the false positives.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("string"))
    word = F.pmod(id_hash, F.lit(_SIEVE_WORDS))
    bit = F.shiftrightunsigned(id_hash, 58).cast("int")
    masks = labels.select(
        word.alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"),
    )
    zero_words = documents.sparkSession.range(_SIEVE_WORDS).select("id", F.lit(0))
    words = masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    candidates = documents.filter(
        F.getbit(F.get(bloom_filter, word.cast("int")), bit) == 1
    )
    return candidates.select("doc_id", document_statistics("text").alias("statistics"))


@dataclass(frozen=True, eq=False)
class Gaussian:
    """The distribution of one class. Stores the covariance's Cholesky factor so scoring is one forward substitution."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for row, factors in enumerate(self.cholesky):
            whitened[row] /= factors[row]
            whitened[row + 1 :] -= self.cholesky[row + 1 :, row, None] * whitened[row]
        mahalanobis = sum(whitened**2)
        return (
            math.log(self.prior)
            - np.log(np.diag(self.cholesky)).sum()
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def to_json(self) -> str:
        """Serialise the model to JSON for scoring later crawls."""
        classes = [
            [dist.prior, dist.mean.tolist(), dist.cholesky.tolist()]
            for dist in (self.bad, self.good)
        ]
        return json.dumps({"statistics": STATISTICS, "classes": classes})

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        payload = json.loads(text)
        if tuple(payload["statistics"]) != STATISTICS:
            raise ValueError("the model was fitted to other statistics")
        return cls(
            *(
                Gaussian(prior, np.array(mean), np.array(factor))
                for prior, mean, factor in payload["classes"]
            )
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of statistics."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, statistics: Column | str) -> Column:
        """Apply :meth:`probability` to a :func:`document_statistics` column. Identical texts get identical scores."""

        @F.arrow_udf("double")
        def score(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(
                    batch.flatten().to_numpy().reshape(-1, len(STATISTICS))
                )
            )

        return score(statistics)


def fit_quality_model(
    features: DataFrame, labels: DataFrame, pooling: float = 0.1, ridge: float = 0.03
) -> QualityModel:
    """Fit a model on the ``statistics`` of all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Spark aggregates the moments per class, so only two rows are collected. Each class covariance is shrunk by
    ``pooling`` towards the pooled covariance, and by ``ridge`` towards the overall feature variances, which keeps
    it invertible for any input.

    Null ids, other label values and extra columns are ignored. Labels are deduplicated, but duplicate documents
    each count. If either class has no examples, the model cannot discriminate and every text's score is the
    smoothed proportion of good labels.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must be from 0 to 1, and ridge above 0 and at most 1")
    num_features = len(STATISTICS)
    feature_cols = [F.col("statistics")[i] for i in range(num_features)]
    valid_labels = labels.select("doc_id", "quality").filter(
        F.isnotnull("doc_id") & F.col("quality").isin(0, 1)
    )
    moments = (
        lookup(
            features.select("doc_id", "statistics"), valid_labels.distinct(), ["doc_id"]
        )
        .groupBy(F.col("quality").cast("int"))
        .agg(
            F.count("*"),
            F.array(*map(F.avg, feature_cols)),
            F.array(
                *(
                    F.covar_pop(a, b)
                    for a, b in combinations_with_replacement(feature_cols, 2)
                )
            ),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, num_features))
    covariances = np.zeros((2, num_features, num_features))
    upper_triangle = np.triu_indices(num_features)
    for label, count, mean, covariance in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label][upper_triangle] = covariances[label].T[upper_triangle] = (
            covariance
        )
    return regularised_model(counts, means, covariances, pooling, ridge)


def regularised_model(
    counts: np.ndarray,
    means: np.ndarray,
    covariances: np.ndarray,
    pooling: float,
    ridge: float,
) -> QualityModel:
    """Build a regularised model from the moments of the bad and good classes."""
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(Gaussian(prior, means[0], np.eye(len(means[0]))) for prior in priors)
        )
    pooled = np.average(covariances, axis=0, weights=counts)
    total_var = (
        np.diag(pooled) + counts.prod() / counts.sum() ** 2 * (means[0] - means[1]) ** 2
    )
    shrunk = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + ridge * np.diag(total_var + 1e-6)
    return QualityModel(*map(Gaussian, priors, means, np.linalg.cholesky(shrunk)))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``. Preserves all columns and requires no shuffle."""
    return documents.filter(model.score(document_statistics("text")) >= threshold)
