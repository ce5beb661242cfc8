"""Predefined queries that run the training-data operators on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text). Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import (
    attribution,
    ball_trees,
    chats,
    mixing,
    neighbours,
    pieces,
    quality,
    simhash,
    token_files,
)
from firmlake.llm.identifiers import DETECTORS
from firmlake.llm.sanitising import sanitise
from firmlake.llm.segments import vocabulary_file
from firmlake.workspace import materialize, create_working_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
NEIGHBOURS = 10
QUERY_ID_MODULUS = 100


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def plan_standard_mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and a mix plan for the same total word count, using cyclic source weights."""
    sizes = mixing.compute_document_sizes(documents)
    return sizes, mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training without the :func:`held_out` labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    features = materialize(
        documents.select(
            "doc_id", quality.document_statistics("text").alias("statistics")
        )
    )
    model = quality.fit_quality_model(features, training_labels(spark, data_dir))
    scored = features.select(
        "doc_id", held_out().alias("held_out"), model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = f"{create_working_folder(spark, 'tokens')}/corpus"
    token_files.write_token_files(
        documents, output_dir, vocabulary_file(BYTE_VOCABULARY), END_ID
    )
    stored_tokens = token_files.read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redacted PII per document: identifier counts by kind, a hash of the identifier spans, and all spans."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitise(documents, spans_column="spans").select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids and decoded text."""
    round_trip = pieces.piece_round_trip("text", vocabulary_file(PIECE_VOCABULARY))
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("pieces"))
        .select(
            "doc_id",
            F.size("pieces.ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256
            ).alias("ids_sha256"),
            F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        )
    )


def _read_queries_and_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), embeddings


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-10 maximum inner product search for every hundredth embedding, excluding self-matches."""
    return ball_trees.top_inner_products(
        *_read_queries_and_corpus(spark, data_dir), k=NEIGHBOURS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Hilbert curves to find ten nearest neighbours for every hundredth embedding, excluding self-matches."""
    return neighbours.nearest_neighbours(
        *_read_queries_and_corpus(spark, data_dir), k=NEIGHBOURS
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping duplicates and prefixes of other conversations."""
    return chats.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix, with its source's size and target."""
    mix = mixing.with_copy_counts(
        *plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    )
    word_count = F.col("row.size") * F.col("copies")
    return mix.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        word_count.alias("taken"),
        "source",
        "copies",
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by section: the lead sentence and each paragraph."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sections = attribution.split_lead_and_paragraphs("text")
    return attribution.count_section_tokens(
        documents, sections, vocabulary_file(BYTE_VOCABULARY)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
