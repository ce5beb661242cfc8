import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from firmlake.llm import queries, simhash
from firmlake.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset

_NORMALIZATION_TABLE = str.maketrans(
    string.ascii_uppercase + "\t\n\x0b\x0c\r", string.ascii_lowercase + " " * 5
)


def _reference_simhash(text):
    words = [
        word for word in (text or "").translate(_NORMALIZATION_TABLE).split(" ") if word
    ]
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _brute_force_components(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(bits)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels.tolist()


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "a b c d",
        "a b c d e",
        "ho " * 70_000 + prose(1),
    ]
    for text, fingerprint in (
        make_documents_df(spark, texts)
        .select("text", simhash.fingerprint("text"))
        .collect()
    ):
        assert fingerprint % 2**64 == _reference_simhash(text)


@pytest.mark.parametrize("blocks", [5, 6, 9])
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(blocks):
    masks = simhash.block_masks(blocks, 4)
    for flipped_bits in combinations([0, 1, 2, 3, 4, 5, 6, 7, 8, 31, 62, 63], 4):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_block_count_grows_with_corpus_size():
    assert [
        simhash.block_count(count, 4) for count in (0, 10**6, 10**8, 10**10)
    ] == [6, 6, 7, 8]


@pytest.mark.parametrize("blocks, strip_rows", [(6, 64), (5, 1)])
def test_components_match_brute_force_for_dense_clusters_and_chains(
    spark, monkeypatch, blocks, strip_rows
):
    monkeypatch.setattr(simhash, "_TILE_ROWS", 100)
    rng = random.Random(4)

    def flip_random_bits(value, num_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([4] * 9 + [5])))
    cluster = [
        flip_random_bits(centre, rng.randint(0, 9), bit_width=30) for _ in range(900)
    ]
    fingerprints = list({*chain, *cluster, *(rng.getrandbits(64) for _ in range(500))})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(
        table(
            spark, [(value,) for value in signed_fingerprints], fingerprint=pa.int64()
        )
    )
    labels = dict(
        simhash.hamming_components(fingerprints_df, 4, blocks, strip_rows).collect()
    )
    first_index_by_label = {}
    assert [
        first_index_by_label.setdefault(labels[value], i)
        for i, value in enumerate(signed_fingerprints)
    ] == _brute_force_components(fingerprints)


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = prose(1, 5000)
    retained_rows = [
        (1, long_text.upper()),
        (2, ""),
        (4, prose(2)),
        (4, prose(3)),
        (None, prose(4), None),
    ]
    duplicate_rows = [
        (7, long_text),
        (None, f"{long_text} more"),
        (3, None),
        (9, " \n"),
        (4, prose(2)),
        (None, prose(4), None),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, duplicate_rows + retained_rows)
    )
    assert row_multiset(simhash.drop_near_duplicates(input_df)) == row_multiset(
        with_conflicting_columns(make_documents_df(spark, retained_rows))
    )
    groups = row_multiset(
        simhash.near_duplicate_groups(input_df).select("doc_id", "component_id")
    )
    assert groups == Counter(
        [
            (1, 1),
            (7, 1),
            (None, 1),
            (2, 2),
            (3, 2),
            (9, 2),
            *[(4, 4)] * 3,
            *[(None, None)] * 2,
        ]
    )


def test_deduplication_shuffles_texts_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(session, map(prose, range(9)))
    )
    # One of the two shuffles on the key is for the join side that identifies the rows to retain.
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(key")
        == 2
    )


def test_heavily_duplicated_text_forms_one_group(spark):
    text_col = F.when(F.col("id") % 3 == 1, "the same words again").otherwise(
        F.col("id").cast("string")
    )
    groups_df = simhash.near_duplicate_groups(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text_col.alias("text"))
    )
    assert (
        groups_df.filter("component_id = if(doc_id % 3 = 1, 1, doc_id)").count()
        == 30_000
    )


def test_near_duplicates_match_brute_force_on_sample_corpus(spark, small_dir):
    rows = sorted(
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = [_reference_simhash(row.text) for row in rows]
    expected = [
        (row.doc_id, f"{fingerprint:016x}", rows[root].doc_id)
        for row, fingerprint, root in zip(
            rows, fingerprints, _brute_force_components(fingerprints)
        )
    ]
    assert row_multiset(queries.near_duplicates(spark, small_dir)) == Counter(expected)
