import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from firmlake.llm import queries
from firmlake.llm.byte_pairs import BytePairEncoder, read_tokenizer
from firmlake.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptData,
    decode_blocks,
    encode_blocks,
)
from firmlake.llm.segments import vocabulary_file
from firmlake.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    byte_vocabulary,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

_EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r'.,<|>sltAé×я1\u00a0\u0085\x1c漢😀", "'ll", "  ", "<|endoftext|>", " the"]
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(read_tokenizer(byte_vocabulary()))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(_EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map(
            "".join
        ),
        min_size=1,
        max_size=8,
    )
)
def test_segmented_encoding_matches_reference_ids_and_offsets(library, encoder, texts):
    ((batch, token_ids),) = encoder.encode(pa.record_batch([texts], ["text"]))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert token_ids.to_pylist() == [encoding.ids for encoding in expected]
    text_offsets = accumulate(map(len, texts), initial=0)
    spans = [
        (offset + start, offset + end)
        for offset, encoding in zip(text_offsets, expected)
        for start, end in encoding.offsets
    ]
    assert list(zip(*encoder.character_spans(batch["text"], token_ids))) == spans


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(vocabulary_file("word_bpe_49k.json"))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1, max_size=90),
        min_size=1,
        max_size=5,
    )
)
def test_blocks_round_trip_independently(blocks):
    encoded_blocks = encode_blocks([np.array(ids) for ids in blocks])
    assert [block.tolist() for block in decode_blocks(encoded_blocks)] == blocks
    assert encode_blocks([np.array(blocks[-1])]) == encoded_blocks[-1:]
    assert decode_blocks(encoded_blocks[-1:])[0].tolist() == blocks[-1]


def test_each_context_order_compresses_sequences_of_that_order():
    rng = np.random.default_rng(0)
    block_size = MAX_BLOCK_IDS
    fibonacci_ids = [1, 1]
    while len(fibonacci_ids) < block_size:
        fibonacci_ids.append((fibonacci_ids[-1] + fibonacci_ids[-2]) % 23)
    blocks = {
        "distinct": rng.permutation(50_000)[:block_size],
        "uniform": rng.integers(64, size=block_size),
        "order 0": rng.geometric(0.5, block_size),
        "order 1": np.resize(rng.permutation(64), block_size),
        "order 2": np.array(fibonacci_ids),
        "constant": np.full(block_size, 50_256),
    }
    encoded_blocks = encode_blocks(list(blocks.values()))
    assert all(
        np.array_equal(*pair)
        for pair in zip(decode_blocks(encoded_blocks), blocks.values())
    )
    bits_per_token = {
        name: 8 * len(block) / block_size for name, block in zip(blocks, encoded_blocks)
    }
    assert 6 < bits_per_token["uniform"] < 6.2 and bits_per_token["order 0"] < 2.15
    assert (
        bits_per_token["order 1"] < 0.2
        and bits_per_token["order 2"] < 0.2
        and bits_per_token["constant"] < 0.05
    )


def test_detects_truncation_or_bit_flip_at_every_byte():
    (block,) = encode_blocks([np.arange(40) % 7])
    for i in range(len(block)):
        for corrupt_block in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptData):
                decode_blocks([corrupt_block])


def test_token_files_store_all_documents_in_doc_id_order(spark, library, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(0, 90_000), "z" * 50_000, *map(prose, range(30))]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)]
    rows += [(60, "twice"), (60, "twice"), (None, "no id")]
    output_dir = str(tmp_path / "tokens")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = with_conflicting_columns(make_documents_df(session, rows))
    index_df = write_token_files(
        input_df,
        output_dir,
        byte_vocabulary(),
        end_id=70_000,
        block_ids=64,
        frame_ids=500,
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    sequences = [
        [*library.encode(text or "", add_special_tokens=False).ids, 70_000]
        for _, text in rows
    ]
    start_offsets = accumulate(map(len, sequences), initial=0)
    assert list(map(tuple, stored_rows)) == [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, start_offsets, sequences)
    ]
    assert index_df.count() > index_df.select("file").distinct().count() > 1
    with pytest.raises(FileExistsError):
        write_token_files(input_df, output_dir, byte_vocabulary(), 2)

    token_file = min((tmp_path / "tokens").glob("*.tok"))
    token_file.write_bytes(token_file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, output_dir).collect()


def test_stored_checksums_match_reference_tokenizer_on_sample_corpus(
    spark, library, small_dir
):
    rows = sorted(
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sequences = [
        np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in rows
    ]
    start_offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row.doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for row, start, token_ids in zip(rows, start_offsets, sequences)
    ]
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, small_dir).collect()))
        == expected
    )
