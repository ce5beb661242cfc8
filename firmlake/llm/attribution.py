"""Attribute tokens to fields or sections so that the counts sum to the document's total token count.

Tokenizing sections separately changes the tokens at their boundaries. Instead, each document is encoded once and
its token spans are joined to its section spans by character offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from firmlake.llm.byte_pairs import BytePairEncoder, read_tokenizer
from firmlake.llm.columns import match_spans, prefix_scan, normalise_text

# Rules for assigning a token that spans several sections: the section with the largest overlap (ties go to
# the earlier section), the first section, or the last section.
ATTRIBUTION_RULES = ("largest", "first", "last")
_LEAD_OR_LINE = r"\A[^\n]*?[.!?] +|[^\n]+\n*"
_SECTION_COUNTS_SCHEMA = "array<struct<section string, start long, end long, n_tokens long, n_crossing long>>"


def split_lead_and_paragraphs(text: Column | str) -> Column:
    """Split plain text into a ``lead`` (first sentence) and ``paragraph`` sections, including trailing whitespace."""

    def to_section(match: Column, index: Column) -> Column:
        name = F.when(index == 0, "lead").otherwise("paragraph")
        return F.struct(
            name.alias("name"), match["start"].alias("start"), match["end"].alias("end")
        )

    return F.transform(match_spans(normalise_text(text), _LEAD_OR_LINE), to_section)


def concat_fields_with_sections(
    fields: Mapping[str, Column | str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the fields joined by ``separator`` and one section per field. Null fields are treated as empty."""
    texts = [normalise_text(field) for field in fields.values()]
    end_offsets = prefix_scan(
        F.array(*(F.length(text) + len(separator) for text in texts))
    )

    def build_section(index: int, name: str) -> Column:
        end = end_offsets[index] - len(separator)
        return F.struct(
            F.lit(name).alias("name"),
            (end - F.length(texts[index])).alias("start"),
            end.alias("end"),
        )

    return F.concat_ws(separator, *texts), F.array(
        *(build_section(*field) for field in enumerate(fields))
    )


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_file: str,
    text: Column | str = "text",
    rule: str = "largest",
) -> DataFrame:
    """Count the tokens in each section of each document.

    Returns ``doc_id``, ``section_no``, ``section``, ``start``, ``end``, ``n_tokens`` and ``n_crossing``.

    ``sections`` is an array of (``name``, ``start``, ``end``) structs with offsets in code points. Each token is
    counted exactly once, in the section it overlaps. If it overlaps several, ``rule`` selects one (see
    ``ATTRIBUTION_RULES``). ``n_crossing`` counts a section's tokens that cross its boundaries. Tokens outside all
    sections are counted in a final row with a null section and span. A document without sections has only that row.

    Sections are sorted by start and clipped to the text; overlapping characters belong to the earlier section.
    Sections with a null start or end are dropped. Null text is treated as empty, and long text is not truncated.
    Duplicate rows and rows with null IDs are processed independently. Empty input yields empty output, and other
    columns are ignored. No shuffle is required.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    tokenizer_config = read_tokenizer(tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(tokenizer_config)
        for batch, ids in chain.from_iterable(map(encoder.encode, batches)):
            counts = _attribute_tokens(
                batch,
                ids.value_lengths().to_numpy(),
                encoder.character_spans(batch["text"], ids),
                rule,
            )
            yield pa.record_batch([batch["doc_id"], counts], ["doc_id", "counts"])

    def to_sortable_section(section: Column) -> Column:
        start, end = (
            section[bound].cast("long").alias(bound) for bound in ("start", "end")
        )
        name = section["name"].cast("string").alias("name")
        return F.when(start.isNotNull() & end.isNotNull(), F.struct(start, end, name))

    sorted_sections = F.coalesce(
        F.sort_array(F.array_compact(F.transform(sections, to_sortable_section))),
        F.array(),
    )
    df = documents.select(
        "doc_id", normalise_text(text).alias("text"), sorted_sections.alias("sections")
    )
    df = df.mapInArrow(
        count_tokens,
        df.select("doc_id").schema.add(
            "counts", DataType.fromDDL(_SECTION_COUNTS_SCHEMA)
        ),
    )
    df = df.select("doc_id", F.posexplode("counts").alias("section_no", "counts"))
    should_keep = (
        F.isnotnull("start") | (F.col("n_tokens") > 0) | (F.col("section_no") == 0)
    )
    return df.select("doc_id", "section_no", "counts.*").filter(should_keep)


def _attribute_tokens(
    batch: pa.RecordBatch,
    token_totals: np.ndarray,
    token_spans: tuple[np.ndarray, np.ndarray],
    rule: str,
) -> pa.Array:
    """Return each document's token counts per section, followed by its count of unassigned tokens.

    ``token_spans`` holds offsets into the concatenated texts of the batch.
    """
    sections = batch["sections"].flatten()
    sections_per_doc = batch["sections"].value_lengths().to_numpy()
    doc_idx = np.arange(len(batch)).repeat(sections_per_doc)
    lengths = pc.utf8_length(batch["text"]).to_numpy().astype(np.int64)
    doc_offsets = (np.cumsum(lengths) - lengths)[doc_idx]
    start, end = (
        doc_offsets + np.clip(sections.field(bound).to_numpy(), 0, lengths[doc_idx])
        for bound in ("start", "end")
    )
    end = np.maximum.accumulate(np.maximum(start, end))
    start[1:] = np.maximum(start[1:], end[:-1])
    assigned_counts, crossing_counts = allocate_tokens(token_spans, (start, end), rule)

    insert_positions = np.cumsum(sections_per_doc)
    is_unassigned = np.insert(np.zeros(len(sections), bool), insert_positions, True)
    section_idx = pa.array(np.cumsum(~is_unassigned) - 1, mask=is_unassigned)
    unassigned_counts = token_totals - np.bincount(
        doc_idx, assigned_counts, len(batch)
    ).astype(np.int64)
    fields = {
        "section": sections.field("name").take(section_idx),
        "start": pa.array(start - doc_offsets).take(section_idx),
        "end": pa.array(end - doc_offsets).take(section_idx),
        "n_tokens": np.insert(assigned_counts, insert_positions, unassigned_counts),
        "n_crossing": np.insert(crossing_counts, insert_positions, 0),
    }
    offsets = np.concatenate([[0], np.cumsum(sections_per_doc + 1)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def allocate_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    section_spans: tuple[np.ndarray, np.ndarray],
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of tokens assigned to each section and how many of them cross its boundaries.

    Performs an interval merge join, so both inputs must be sorted start and end offsets. Tokens fully inside a
    section form a contiguous range and are only counted. Tokens that cross a boundary are enumerated because they
    may also overlap another section.
    """
    (token_start, token_end), (start, end) = token_spans, section_spans
    first = np.searchsorted(token_end, start, side="right")
    stop = np.where(end > start, np.searchsorted(token_start, end), first)
    first_inside = np.minimum(np.searchsorted(token_start, start), stop)
    stop_inside = np.clip(
        np.searchsorted(token_end, end, side="right"), first_inside, stop
    )
    range_starts = np.concatenate([first, stop_inside])
    range_sizes = np.concatenate([first_inside - first, stop - stop_inside])
    section_idx = np.tile(np.arange(len(start)), 2).repeat(range_sizes)
    token_idx = np.arange(range_sizes.sum()) + (
        range_starts - np.cumsum(range_sizes) + range_sizes
    ).repeat(range_sizes)
    overlap = np.minimum(token_end[token_idx], end[section_idx]) - np.maximum(
        token_start[token_idx], start[section_idx]
    )
    priority_order = np.lexsort(
        (
            section_idx,
            {"largest": -overlap, "first": section_idx, "last": -section_idx}[rule],
            token_idx,
        )
    )
    assigned_sections = section_idx[
        priority_order[np.unique(token_idx[priority_order], return_index=True)[1]]
    ]
    crossing_counts = np.bincount(assigned_sections, minlength=len(start))
    return stop_inside - first_inside + crossing_counts, crossing_counts
