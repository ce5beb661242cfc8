"""An exact edit-distance join, used for fuzzy company name matching and partner entity resolution.

A string split into k + 1 segments keeps at least one intact under k edits, so only strings that share a
segment at nearly the same position can match (Pass-Join: Li, Deng, Wang and Feng, 2011). Suffixes such as
``COMERCIOLTDA`` are shared by too many names for pairwise comparison. Oversized buckets are therefore split
repeatedly on the remainder of their strings, until each string has only a few candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.names import plain_form
from firmlake.operators import graph
from firmlake.operators.skew import lookup
from firmlake.workspace import materialize, materialize_with_count


def find_similar_pairs(
    texts: DataFrame, max_edits: int, within: Sequence[str] = (), max_anchors: int = 24
) -> DataFrame:
    """Return all pairs ``text_a < text_b`` at most ``max_edits`` apart, with their edit ``distance``.

    ``texts`` must have distinct rows of ``text`` and the ``within`` columns, blocking keys that a pair must share.
    A bucket is split again if it has more than ``max_anchors`` anchors; this affects performance, not the result.

    A bucket's *anchors* are strings of equal length. Its other rows are candidate matches that are
    ``surplus`` characters longer or have the segment at a shifted position.
    """
    length_diff = F.col("surplus")
    df = texts.withColumn(
        "surplus",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(max_edits), F.length("text")))),
    )
    df = df.withColumns(
        {
            "rest": F.col("text"),
            "anchor": length_diff == 0,
            "bucket": F.xxhash64(*within, F.length("text") - length_diff),
        }
    )
    final_buckets, oversized_count = [], True
    while oversized_count:
        df, oversized_count = materialize_with_count(
            _flag_oversized_buckets(
                _bucket_by_segment(df, max_edits), max_edits, max_anchors
            ),
            where=F.col("crowded"),
        )
        final_buckets.append(df.filter(~F.col("crowded")))
        df = _strip_common_affixes(df.filter("crowded").drop("crowded"))
    return _verify_candidate_pairs(
        reduce(DataFrame.unionByName, final_buckets), max_edits, within
    )


def _bucket_by_segment(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into one bucket per potentially unedited segment, removing that segment from ``rest``."""
    remainder, length_diff, segment, shift = map(
        F.col, ["rest", "surplus", "segment", "shift"]
    )
    # Bound the shifts: at least one intact segment has no more edits than segments on each side of it.
    shifts = F.sequence(
        F.greatest(-segment, length_diff - max_edits + segment),
        F.least(segment, length_diff + max_edits - segment),
    )
    anchor_length = F.length(remainder) - length_diff
    start, end = (
        (anchor_length * bound / (max_edits + 1)).cast("int") + shift
        for bound in (segment, segment + 1)
    )
    return (
        df.withColumn("segment", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("shift", F.explode(shifts))
        .filter((start >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {
                "bucket": F.xxhash64(
                    "bucket", segment, F.substr(remainder, start + 1, end - start)
                ),
                "rest": F.concat(
                    F.left(remainder, start), F.substr(remainder, end + 1)
                ),
                "anchor": F.col("anchor") & (shift == 0),
            }
        )
        .drop("segment", "shift")
    )


def _flag_oversized_buckets(
    df: DataFrame, max_edits: int, max_anchors: int
) -> DataFrame:
    """Keep the buckets that can produce a pair, flagging as ``crowded`` those that are oversized and splittable."""
    bucket_stats = df.groupBy("bucket").agg(
        F.count("*").alias("rows"),
        F.count_if("anchor").alias("anchors"),
        F.min(F.length("rest") - F.col("surplus")).alias("width"),
    )
    should_split = (
        (F.col("anchors") > max_anchors) & (F.col("width") > max_edits)
    ).alias("crowded")
    candidate_buckets = bucket_stats.filter(
        (F.col("anchors") > 0) & (F.col("rows") > 1)
    )
    return lookup(df, candidate_buckets.select("bucket", should_split), ["bucket"])


def _strip_common_affixes(df: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, since segments there cannot split the bucket."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = F.split(F.min(text), "")
        max_chars = F.split(F.max(text), "")
        mismatches = F.array_append(
            F.zip_with(min_chars, max_chars, lambda a, b: ~a.eqNullSafe(b)), True
        )
        return (F.array_position(mismatches, True) - 1).cast("int")

    remainder = F.col("rest")
    prefix_length = common_prefix_length(remainder)
    suffix_length = F.least(
        common_prefix_length(F.reverse(remainder)),
        F.min(F.length(remainder)) - prefix_length,
    )
    affix_lengths = df.groupBy("bucket").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    stripped = F.substr(
        remainder,
        F.col("head") + 1,
        F.length(remainder) - F.col("head") - F.col("tail"),
    )
    return (
        lookup(df, affix_lengths, ["bucket"])
        .withColumn("rest", stripped)
        .drop("head", "tail")
    )


def _verify_candidate_pairs(
    df: DataFrame, max_edits: int, within: Sequence[str]
) -> DataFrame:
    text = F.col("text")
    anchor_text = F.col("anchor_text")
    anchors = df.filter("anchor").select("bucket", *within, text.alias("anchor_text"))
    ordered_pair = F.least(text, anchor_text).alias("text_a"), F.greatest(
        text, anchor_text
    ).alias("text_b")
    return (
        df.join(anchors, ["bucket", *within])
        .filter(
            F.when(F.col("anchor"), text < anchor_text).otherwise(text != anchor_text)
        )
        .withColumn("distance", F.levenshtein(text, anchor_text, max_edits))
        .filter(F.col("distance") > 0)
        .select(*within, *ordered_pair, "distance")
        .distinct()
    )


def find_similar_names(companies: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return pairs of normalized legal names at most ``max_edits`` apart, with the company count for each name."""
    normalized = companies.dropna(subset=["cnpj", "razao_social"]).withColumn(
        "text", plain_form(F.col("razao_social"))
    )
    names = materialize(
        normalized.groupBy("text").agg(F.count_distinct("cnpj").alias("companies"))
    )
    pairs = find_similar_pairs(
        names.filter(F.col("text") != "").select("text"), max_edits
    ).toDF("name_a", "name_b", "distance")
    for side in "ab":
        pairs = lookup(
            pairs, names.toDF(f"name_{side}", f"companies_{side}"), [f"name_{side}"]
        )
    return pairs


def resolve_partner_identities(partners: DataFrame, max_edits: int = 1) -> DataFrame:
    """Map each (document, name) pair to a canonical name, the most frequent variant in its connected component.

    Names are connected when they share a document and their normalized forms are at most ``max_edits`` apart, so
    different people with the same masked document are not merged. A name that normalizes to empty matches nothing.
    """
    document_col = "documento_socio"
    name_col = "nome_socio"
    name_counts = (
        partners.dropna(subset=[document_col, name_col])
        .groupBy(document_col, name_col)
        .count()
    )
    variants = materialize(name_counts.withColumn("text", plain_form(F.col(name_col))))
    text = F.col("text")

    def make_node(name: Column) -> Column:
        return F.struct(document_col, name.alias("text"))

    matches = find_similar_pairs(
        variants.filter(text != "").select(document_col, "text").distinct(),
        max_edits,
        within=[document_col],
    )
    edges = matches.select(
        make_node(F.col("text_a")).alias("src"), make_node(F.col("text_b")).alias("dst")
    )
    node_id = make_node(F.when(text != "", text).otherwise(F.col(name_col)))
    members = graph.relabel(
        variants.withColumn("identity", node_id),
        "identity",
        graph.connected_components(edges),
    )
    identities = members.groupBy("identity").agg(
        F.min(F.struct(-F.col("count"), name_col))[name_col].alias("canonical_name"),
        F.count("*").alias("variant_count"),
    )
    return lookup(members, identities, ["identity"]).select(
        document_col, name_col, "canonical_name", "variant_count"
    )
