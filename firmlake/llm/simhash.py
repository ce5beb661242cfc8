"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into ``b`` blocks, two fingerprints within Hamming distance ``d`` match on at least ``b - d`` blocks. Each
fingerprint is assigned to one bucket per combination of ``b - d`` blocks and is only compared within those buckets.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graph import connected_components, relabel
from firmlake.operators.skew import lookup
from firmlake.session import get_target_parallelism
from firmlake.workspace import materialize, materialize_with_count

_HASH_SEED = 42
_SHINGLES_PER_COUNT = (1 << 16) - 1
# Approximate upper bound on the number of unrelated fingerprints per bucket.
_STRANGERS = 4
_TILE_ROWS = 2048


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the full text as a long, by strict bitwise majority over XXH64 word shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` words is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_text(raw: bytes) -> bytes:
        words = raw.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(raw.as_py() or b"") for raw in texts), "<i8"
            )
        )

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Null and empty texts are
    matched like any other text, and duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints, labelled, representatives = _build_duplicate_groups(
        documents, shingle_words, max_distance
    )
    grouped = lookup(
        fingerprints, lookup(labelled, representatives, ["label"]), ["fingerprint"]
    )
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns regardless of their names.

    The row with the smallest id is kept. Exactly one row is kept even if ids are tied or all null.
    """
    *_, representatives = _build_duplicate_groups(
        documents, shingle_words, max_distance
    )
    # A string key lets the deduplication and the join share one shuffle; a struct key would be cast between them.
    deduplicated = (
        documents.select(_row_key().cast("string"), F.struct("*"))
        .toDF("key", "row")
        .dropDuplicates(["key"])
    )
    return deduplicated.join(
        representatives.select(F.col("keeper").cast("string").alias("key")),
        "key",
        "left_semi",
    ).select("row.*")


def _row_key() -> Column:
    """Build a row key that sorts by id, nulls last, and uses a text hash to distinguish duplicate or null ids."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")
    ).alias("identity")


def _build_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprint per row, the ``label`` per distinct fingerprint and the ``keeper`` row key per label."""
    fingerprints = materialize(
        documents.select(
            _row_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct, count = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    labelled = hamming_components(
        distinct, max_distance, block_count(count, max_distance)
    )
    return (
        fingerprints,
        labelled,
        labelled.groupBy("label").agg(F.min("first").alias("keeper")),
    )


def block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count that limits bucket collisions. The count does not affect which pairs match."""
    num_blocks = max_distance + 2
    while num_fingerprints > _STRANGERS * 2 ** (
        64 * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    return num_blocks


def block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``num_blocks - max_distance`` blocks."""
    if not 0 <= max_distance < num_blocks <= 64:
        raise ValueError(
            "there must be more blocks than differing bits, and at most 64"
        )
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(selected) ^ 1 << 63) - (1 << 63)
        for selected in combinations(masks, num_blocks - max_distance)
    ]


def hamming_components(
    distinct: DataFrame, max_distance: int, num_blocks: int, rows_per_salt: int = 64
) -> DataFrame:
    """Add a connected-component ``label`` to a materialized DataFrame with distinct ``fingerprint`` values.

    Buckets larger than ``rows_per_salt`` are salted into sub-buckets of about that size before the self-join. This
    pass is linear and connects almost all of a large near-duplicate cluster. Only edges between components remain to
    be found, so just the few members outside a bucket's largest component are compared against the full bucket.
    """
    masks = F.lit(block_masks(num_blocks, max_distance)).cast("array<long>")

    def assign_buckets(rows: DataFrame) -> DataFrame:
        bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        return (
            rows.select("*", F.explode(masks).alias("mask"))
            .withColumn("bucket", bucket)
            .drop("mask")
        )

    members = assign_buckets(distinct.select("fingerprint"))
    skewed_buckets, num_skewed = materialize_with_count(
        members.groupBy("bucket").count().filter(F.col("count") > rows_per_salt)
    )
    salted = lookup(members, skewed_buckets, ["bucket"], "left").select(
        "fingerprint",
        (
            F.col("bucket").bitwiseXOR(
                F.zeroifnull(_bucket_salt("count", rows_per_salt))
            )
        ).alias("strip"),
    )
    candidates = salted.toDF("src", "strip").join(
        salted.toDF("dst", "strip").hint("merge"), "strip"
    )
    edges = candidates.filter(
        (F.col("src") < F.col("dst"))
        & _within_hamming_distance("src", "dst", max_distance)
    )
    labelled = distinct.withColumn("label", F.col("fingerprint"))
    labelled = materialize(relabel(labelled, "label", connected_components(edges)))
    if not num_skewed:
        return labelled
    skewed_rows = materialize(
        lookup(
            assign_buckets(labelled.select("fingerprint", "label")),
            skewed_buckets,
            ["bucket"],
        )
    )
    cross_edges, num_cross_edges = materialize_with_count(
        _link_skewed_buckets(skewed_rows, max_distance)
    )
    return (
        materialize(relabel(labelled, "label", connected_components(cross_edges)))
        if num_cross_edges
        else labelled
    )


def _within_hamming_distance(
    left_col: str, right_col: str, max_distance: int
) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col))) <= max_distance


def _bucket_salt(count: str, rows: int) -> Column:
    return F.pmod(F.xxhash64("fingerprint", "bucket"), F.ceil(F.col(count) / rows))


def _link_skewed_buckets(skewed_rows: DataFrame, max_distance: int) -> DataFrame:
    """Return the label pairs connected by an edge within a skewed bucket, comparing rows in bounded-size tiles."""
    component_sizes = skewed_rows.groupBy("bucket", "label").agg(
        F.count("*").alias("size")
    )
    largest = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "label"))["label"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
    )
    members = lookup(
        skewed_rows, materialize(largest.filter(F.col("outsiders") > 0)), ["bucket"]
    )

    def explode_salts(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / _TILE_ROWS) - 1))

    tile_keys = ["bucket", "row", "column"]
    num_partitions = get_target_parallelism(skewed_rows.sparkSession)
    outside_largest = members.filter(F.col("label") != F.col("largest"))
    src_df = outside_largest.select(
        "bucket",
        _bucket_salt("outsiders", _TILE_ROWS),
        explode_salts("count"),
        "fingerprint",
        "label",
    )
    dst_df = members.select(
        "bucket",
        explode_salts("outsiders"),
        _bucket_salt("count", _TILE_ROWS),
        "fingerprint",
        "label",
    )
    src_df = src_df.toDF(*tile_keys, "one", "src").repartition(
        num_partitions, *tile_keys
    )
    candidates = (
        dst_df.toDF(*tile_keys, "other", "dst")
        .repartition(num_partitions, *tile_keys)
        .join(src_df.hint("merge"), tile_keys)
    )
    is_cross_edge = (F.col("src") != F.col("dst")) & _within_hamming_distance(
        "one", "other", max_distance
    )
    return candidates.filter(is_cross_edge).select("src", "dst").distinct()
