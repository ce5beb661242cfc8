"""Helpers for building small test corpora. All texts and vectors in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from firmlake.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from firmlake.llm.segments import vocabulary_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\n\x0b\x0c end ",
    "It's they'LL 'tis o'clock, x's.",
    "naïve ÉCOLE İstanbul ΣΟΦΟΣ straße привет",
    "no\u00a0break \u2003 em\u0085next\u2028line",
    "漢字かな 😀👩\u200d👩\u200d👧 𝒳 e\u0301",
    "\ufeffmark ▁under▁ \x00nul \ufffd",
    "<|endoftext|> a<|endoftext|>b <s> </s> <unk> <0x41>",
    "12345 1,5 a1b2 " + " " * 70 + "=" * 70,
]
# Names that the operators use for temporary columns.
CONFLICTING_COLUMNS = """
    row key spans terms term size bucket draw copies target weight threshold budget fingerprint identity label keeper
    ids score rank statistics position point cell part digest start end sections counts count _range
""".split() + ["a.b", "with space"]

_SYLLABLES = "ta re mi so lu ven dor ash ing pel qui nor bra est".split()
_FUNCTION_WORDS = "the of and to in a is it".split()


def byte_vocabulary():
    return vocabulary_file(BYTE_VOCABULARY)


def piece_vocabulary():
    return vocabulary_file(PIECE_VOCABULARY)


def prose(seed, words=120):
    rng = random.Random(seed)

    def generate_word():
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        separator = rng.choice([*[" "] * 14, ". ", ".\n"])
        return (
            rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else content_word
        ) + separator

    return "".join(generate_word() for _ in range(words)).strip().capitalize()


def table(spark, rows, **columns):
    """Create a DataFrame with up to three partitions from tuples, given an Arrow type for each column."""
    column_values = list(zip(*rows)) or [[]] * len(columns)
    arrow_table = pa.table(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(columns.items(), column_values)
        }
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def make_documents_df(spark, rows):
    """Create a documents DataFrame from texts (assigned sequential IDs) or (id, text[, source]) tuples."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def with_conflicting_columns(rows):
    return rows.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        )
    )


def make_clustered_vectors(
    num_vectors, dimensions=12, num_clusters=30, cluster_std=0.05
):
    rng = np.random.default_rng(num_vectors)
    centroids = rng.normal(size=(num_clusters, dimensions))
    return (
        centroids[rng.integers(num_clusters, size=num_vectors)]
        + cluster_std * rng.normal(size=(num_vectors, dimensions))
    ).astype("f4")
