from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from firmlake.llm import pieces, queries
from firmlake.llm.segments import ID_LISTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    piece_vocabulary,
    prose,
    table,
    with_conflicting_columns,
)

_EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" ▁\n\t.”—ae1é漢😀", "    ", "the", "ing", "<s>", "<0x41>", "----"]
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_vocabulary())


@pytest.fixture(scope="module")
def unchecked():
    return pieces.PieceVocabulary(Path(piece_vocabulary()).read_bytes(), check=False)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(_EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map(
            "".join
        ),
        min_size=1,
        max_size=6,
    )
)
def test_unchecked_encode_matches_sentencepiece(library, unchecked, texts):
    (ids,) = unchecked.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


def test_merge_ties_in_repeated_spaces_resolve_left_to_right(library, unchecked):
    texts = [" " * length + suffix for length in range(70) for suffix in ("", "a")]
    assert next(unchecked.encode(pa.array(texts))).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 172, 198, 259, 28705])
            | st.integers(0, 31_999)
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(library, unchecked, id_lists):
    assert unchecked.decode(pa.array(id_lists, ID_LISTS)).to_pylist() == [
        library.decode(ids) or "" for ids in id_lists
    ]


def test_incorrect_merges_raise_library_mismatch():
    vocabulary = pieces.PieceVocabulary(Path(piece_vocabulary()).read_bytes())
    del vocabulary._priorities[" the"]
    with pytest.raises(pieces.LibraryMismatch):
        list(vocabulary.encode(pa.array(["the"])))


def test_column_functions_round_trip_edge_case_long_and_duplicate_texts(spark, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 100_000, prose(0, 80_000)]
    df = with_conflicting_columns(make_documents_df(spark, texts))
    df = df.withColumn("ids", pieces.piece_ids("text", piece_vocabulary()))
    result = df.select(
        "text", "ids", pieces.piece_text("ids", piece_vocabulary())
    ).collect()
    assert len(result) == len(texts)
    for text, ids, decoded in result:
        assert ids == library.encode(text or "") and decoded == (text or "").replace(
            "▁", " "
        )


def test_null_and_unknown_ids_are_skipped(spark):
    df = table(spark, [(None,), ([None, -1, 272, 32_000],)], ids=ID_LISTS)
    assert [
        text
        for (text,) in df.select(pieces.piece_text("ids", piece_vocabulary())).collect()
    ] == ["", "the"]


def test_sample_corpus_digests_match_sentencepiece(spark, library, small_dir):
    def compute_digests(text):
        ids = library.encode(text)
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )

    rows = queries.read_corpus_table(spark, small_dir, "documents").collect()
    expected = sorted((row.doc_id, *compute_digests(row.text)) for row in rows)
    assert (
        sorted(map(tuple, queries.sentence_pieces(spark, small_dir).collect()))
        == expected
    )
