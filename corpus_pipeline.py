"""Convert raw documents to training token IDs: filter, deduplicate, sanitise, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the
last preserves its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import mixing, pieces, quality, queries, simhash
from firmlake.llm.sanitising import sanitise
from firmlake.llm.segments import vocabulary_file
from firmlake.session import build_session
from firmlake.workspace import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents in ``sf_dir`` and use it to filter ``docs``.

    Null text is scored as empty text. Duplicate rows get the same result; IDs and other columns do not affect it.
    """
    corpus = queries.read_corpus_table(spark, sf_dir, "documents")
    labels = queries.training_labels(spark, sf_dir)
    model = quality.fit_quality_model(
        quality.compute_labelled_statistics(corpus, labels), labels
    )
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers and terms that could reveal them. No rows are dropped; rows without matches are unchanged."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Upsampled rows keep their ID."""
    _, plan = queries.plan_standard_mix(docs)
    return mixing.sample_mix(docs, plan)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, SentencePiece ``ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    token_ids = pieces.piece_ids("text", vocabulary_file(queries.PIECE_VOCABULARY))
    return docs.select("doc_id", "source", token_ids.alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet. Empty input yields empty output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    run_pipeline(
        SparkSession.getActiveSession() or build_session("corpus pipeline"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
