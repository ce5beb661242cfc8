"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame operations.

Masking an identifier is not enough if it can be inferred from the surrounding words. Across the corpus, a
term ``t`` discloses the fraction ``PMI(c; t) / IC(c)`` of the information in a protected entity ``c``::

    PMI(c; t) = log(p(c | t) / p(c))        IC(c) = -log p(c)

That fraction exceeds a threshold ``d`` if and only if ``p(c | t) > p(c) ** (1 - d)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.columns import cumulative_max_ends, let, match_spans, replace_spans
from firmlake.llm.identifiers import (
    DETECTORS,
    Detector,
    contains_identifier,
    identifier_spans,
    span,
)
from firmlake.operators.skew import lookup
from firmlake.workspace import materialize, materialize_with_count

TERM = r"[\p{L}\p{N}\p{M}]+"
GENERALISED, REMOVED = "generalised", "removed"


def stem(term: Column) -> Column:
    """Generalise a term to its first three characters followed by ``*``."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for identifier detection and disclosure limits.

    A term may disclose up to ``max_disclosure`` of an entity's information. The two must co-occur in at least
    ``min_support`` distinct texts, since a word seen in only one text correlates with everything else in it.
    ``generalise`` maps a lowercase term to a broader term.
    """

    max_disclosure: float = 0.9
    min_support: int = 2
    detectors: Sequence[Detector] = DETECTORS
    generalise: Callable[[Column], Column] = stem

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure < 1 or self.min_support < 1:
            raise ValueError(
                "max_disclosure must lie between 0 and 1, and min_support be at least 1"
            )


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    spans_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Redact identifiers, and the terms that disclose them, from each document's ``text``.

    An identifier is replaced with its kind, e.g. ``[EMAIL]``. A term that discloses too much about an entity in the
    same document is generalised, or replaced with ``[REMOVED]`` if the broader term also exceeds the threshold.
    Documents with no entities are unchanged and never shuffled, but still count towards the estimates.
    ``spans_column`` adds or replaces a column with the ``start``, ``end``, ``kind`` and ``replacement`` of each span
    of the original text. ``length_column`` names a column to update with the new length when a text changes.

    Each input row yields one output row, including duplicates and null ids, and other columns are preserved
    regardless of name. Null texts stay null and, like empty texts, have no spans. Long texts are scanned in full.
    Spans with the same start follow detector order, with terms last. Empty input yields empty output.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.make_valid_utf8("text").alias("text")
    )
    has_identifier = contains_identifier(F.col("text"), policy.detectors)
    flagged = materialize(
        rows.filter(has_identifier).select(
            "row", F.unhex(F.sha2("text", 224)).alias("key")
        )
    )
    flagged = flagged.withColumn("text", F.make_valid_utf8("row.text"))
    term_spans = _term_spans(flagged, documents, policy)

    def build_mask_span(match: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(match["kind"]), F.lit("]"))
        return span(
            match["start"], match["rank"], match["end"], match["kind"], replacement=mask
        )

    mask_spans = F.transform(
        identifier_spans(F.col("text"), policy.detectors), build_mask_span
    )
    spans = _drop_covered_terms(
        F.sort_array(F.concat(mask_spans, F.coalesce("terms", F.array())))
    )
    spans = F.transform(spans, lambda s: s.dropFields("rank"))
    with_spans = lookup(flagged, term_spans, ["key"], "left").withColumn("spans", spans)
    redacted_row = F.col("row").withField(
        "text", replace_spans(F.col("text"), F.col("spans"))
    )
    redacted = with_spans.select(redacted_row.alias("row"), "spans")
    if length_column:
        length = F.length("row.text").cast(documents.schema[length_column].dataType)
        redacted = redacted.withColumn(
            "row", F.col("row").withField(length_column, length)
        )
    result = (
        rows.filter(~has_identifier)
        .select("row", F.array().alias("spans"))
        .unionByName(redacted)
    )
    row = (
        F.col("row").withField(spans_column, F.col("spans"))
        if spans_column
        else F.col("row")
    )
    return result.select(row.alias("row")).select("row.*")


def _drop_covered_terms(spans: Column) -> Column:
    """Drop term spans contained in an identifier span, since its mask already covers them."""

    def filter_spans(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda s, i: ~s["kind"].isin(GENERALISED, REMOVED)
            | (s["end"] > max_ends[i]),
        )

    return let(
        spans,
        lambda ordered: let(
            cumulative_max_ends(ordered), lambda ends: filter_spans(ordered, ends)
        ),
    )


def _term_spans(
    flagged: DataFrame, corpus: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the spans of disclosing ``terms`` per flagged text ``key``, omitting texts that have none."""
    texts = materialize(
        flagged.groupBy("key").agg(
            F.count("*").alias("copies"), F.first("text").alias("text")
        )
    )
    mentions = materialize(_find_entity_mentions(texts, policy))
    texts, text_count = materialize_with_count(texts.join(mentions, "key", "left_semi"))
    # If no entity meets min_support, no term can disclose one, so skip the corpus scan.
    disclosing_terms = materialize(
        _find_disclosing_terms(texts, mentions, corpus if text_count else texts, policy)
    )

    matches = texts.select(
        "key", F.inline(match_spans(F.col("text"), TERM))
    ).withColumn("term", F.lower("value"))
    matches = lookup(matches, disclosing_terms, ["key", "term"]).withColumn(
        "broader", policy.generalise(F.col("term"))
    )
    unsafe_replacements = disclosing_terms.select(
        "key", F.col("term").alias("broader"), F.lit(REMOVED).alias("kind")
    )
    replacement = F.when(F.isnull("kind"), F.col("broader")).otherwise(
        f"[{REMOVED.upper()}]"
    )
    kind = F.coalesce("kind", F.lit(GENERALISED))
    term_span = span(
        F.col("start"),
        len(policy.detectors),
        F.col("end"),
        kind,
        replacement=replacement,
    )
    classified_matches = lookup(
        matches, unsafe_replacements, ["key", "broader"], "left"
    )
    return materialize(
        classified_matches.groupBy("key").agg(F.collect_list(term_span).alias("terms"))
    )


def _find_entity_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return (``key``, ``entity``) pairs for entities that meet ``min_support``, with their document frequency.

    Entities that occur in exactly the same texts have identical statistics, so only one representative is kept.
    A recurring mailing list is therefore joined to its terms once rather than once per address.
    """
    entities = F.array_distinct(
        identifier_spans(F.col("text"), policy.detectors)["entity"]
    )
    mentions = texts.select("key", "copies", F.explode(entities).alias("entity"))
    key_set_hash = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "key")).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    protected_entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_documents"),
            F.count("*").alias("texts"),
            key_set_hash.alias("whereabouts"),
        )
        .filter(F.col("texts") >= policy.min_support)
        .groupBy("whereabouts", "entity_documents")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup(mentions, protected_entities, ["entity"]).select(
        "key", "entity", "entity_documents"
    )


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, corpus: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each text's ``key`` with every ``term``, plain or generalised, that discloses one of its entities."""
    num_docs = F.lit(float(max(corpus.count(), 1)))

    def count_with_min_support(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            F.sum("copies").alias("together"), F.count("*").alias("texts")
        )
        return counts.filter(F.col("texts") >= policy.min_support)

    def is_disclosing(entity_doc_count: Column) -> Column:
        return F.col("together") / F.col("term_documents") > F.pow(
            entity_doc_count / num_docs, 1 - policy.max_disclosure
        )

    lowercased = F.transform(
        F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), 0)),
        lambda term: F.lower(term),
    )
    all_forms = let(
        lowercased,
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda t: policy.generalise(t))
        ),
    )
    term = F.explode(all_forms).alias("term")
    frequencies = (
        corpus.select(term).groupBy("term").agg(F.count("*").alias("term_documents"))
    )
    text_terms = texts.select("key", "copies", term)
    # Prune common terms before pairing: they would not exceed the threshold even if all their candidate texts
    # mentioned the rarest possible entity.
    candidates = (
        count_with_min_support(text_terms, "term")
        .join(frequencies, "term")
        .filter(is_disclosing(F.lit(policy.min_support)))
    )
    pairs = materialize(
        lookup(
            lookup(text_terms, candidates.select("term", "term_documents"), ["term"]),
            mentions,
            ["key"],
        )
    )
    pair_counts = count_with_min_support(
        pairs, "entity", "term", "entity_documents", "term_documents"
    )
    disclosing_pairs = pair_counts.filter(
        is_disclosing(F.col("entity_documents"))
    ).select("entity", "term")
    return (
        lookup(pairs, disclosing_pairs, ["entity", "term"], "left_semi")
        .select("key", "term")
        .distinct()
    )
