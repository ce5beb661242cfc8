import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmlake.llm import attribution, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    byte_vocabulary,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import row_multiset

_SECTIONS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_vocabulary())


def _counted(spark, rows, rule="largest"):
    input_df = with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), outline=_SECTIONS_TYPE)
    )
    return attribution.count_section_tokens(
        input_df, input_df["outline"], byte_vocabulary(), rule=rule
    )


def _brute_force_attribution(tokenizer, doc_id, text, sections, rule):
    token_counts = Counter()
    crossing_counts = Counter()
    for token_start, token_end in tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets:
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (_, start, end) in enumerate(sections)
        }
        candidates = [i for i, overlap in overlaps.items() if overlap > 0] or [None]
        section_index = {
            "first": candidates[0],
            "last": candidates[-1],
            "largest": max(candidates, key=overlaps.get),
        }[rule]
        token_counts[section_index] += 1
        crossing_counts[section_index] += (
            overlaps.get(section_index, 0) < token_end - token_start
        )
    yield from (
        (doc_id, i, *section, token_counts[i], crossing_counts[i])
        for i, section in enumerate(sections)
    )
    if token_counts[None] or not sections:
        yield doc_id, len(sections), None, None, None, token_counts[None], 0


@pytest.mark.parametrize("rule", attribution.ATTRIBUTION_RULES)
def test_counts_match_tokenizer_offsets_for_random_sections_with_gaps(
    spark, library, rule
):
    rng, rows = random.Random(6), []
    for doc_id, text in enumerate(
        [
            *EDGE_CASE_TEXTS * 15,
            *(prose(seed, 12) for seed in range(60)),
            prose(0, 80_000),
        ]
    ):
        length = len(text or "")
        boundaries = sorted(
            rng.sample(
                range(length + 1),
                min(length + 1, 4 if length > 999 else rng.randrange(20)),
            )
        )
        sections = [
            (f"s{start}", start, end)
            for start, end in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id or None, text, sections))
    rows += rows[5:9]
    expected = Counter(
        row
        for document in rows
        for row in _brute_force_attribution(library, *document, rule)
    )
    assert row_multiset(_counted(spark, rows, rule)) == expected


def test_handles_unsorted_overlapping_and_invalid_sections(spark):
    sections = [("b", 4, 99), ("a", -5, 7), ("inner", 1, 2), ("open", 3, None), None]
    assert sorted(
        map(
            tuple,
            _counted(
                spark, [(1, "one two three", sections), (2, "one", None)]
            ).collect(),
        )
    ) == [
        (1, 0, "a", 0, 7, 2, 0),
        (1, 1, "inner", 7, 7, 0, 0),
        (1, 2, "b", 7, 13, 1, 0),
        (2, 0, None, None, None, 1, 0),
    ]


def test_concatenated_fields_are_tokenized_as_one_document(spark):
    input_df = table(
        spark,
        [(1, "Hello", "world again"), (2, None, "x")],
        doc_id=pa.int64(),
        title="string",
        body="string",
    )
    text, sections = attribution.concat_fields_with_sections(
        {"title": "title", "body": "body"}, separator=" "
    )
    counts_df = attribution.count_section_tokens(
        input_df, sections, byte_vocabulary(), text
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, 0, "title", 0, 5, 1, 0),
        (1, 1, "body", 6, 17, 2, 1),
        (2, 0, "title", 0, 0, 0, 0),
        (2, 1, "body", 1, 2, 1, 1),
    ]


def test_section_counts_sum_to_document_totals_on_sample_corpus(
    spark, library, small_dir
):
    rows = queries.read_corpus_table(spark, small_dir, "documents").collect()
    counts = (
        queries.section_token_counts(spark, small_dir)
        .groupBy("doc_id")
        .sum("n_tokens", "n_crossing")
        .collect()
    )
    expected = {
        row.doc_id: len(library.encode(row.text, add_special_tokens=False))
        for row in rows
    }
    assert {doc_id: n_tokens for doc_id, n_tokens, _ in counts} == expected and any(
        n_crossing for *_, n_crossing in counts
    )
