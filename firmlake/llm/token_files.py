"""Read and write a corpus as compressed token id files, ordered by document id.

A token folder contains one ``part-<n>.tok`` file per range partition and a Parquet ``index``. Each file is a sequence
of frames, and documents never span frames. The frame layout is (little-endian)::

    "TOK1" | u32 directory size
    directory: u32 CRC-32 of the rest | u32 non-null id count | u32 document count | u32 block count
               i64 per non-null document id | u32 token count per document | u32 size per block
    encoded blocks (see range_coder)

The index has one row per frame, with ``file``, ``offset``, ``size``, ``first_doc_id``, ``last_doc_id``,
``n_tokens`` and ``start`` (the total token count of all preceding frames).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.llm.byte_pairs import BytePairEncoder, read_tokenizer
from firmlake.llm.columns import normalise_text
from firmlake.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptData,
    decode_blocks,
    encode_blocks,
    add_checksum,
    verify_and_strip_checksum,
)
from firmlake.operators.skew import with_group_offset
from firmlake.session import get_target_parallelism
from firmlake.sources import folders
from firmlake.sources.files import StoredFile, write_file
from firmlake.workspace import materialize

_MAGIC = b"TOK1"
_OPENING, _OPENING_BYTES = "<4sI", 8
_COUNTS, _COUNTS_BYTES = "<III", 12
_BLOCKS_PER_BATCH = 256
_TOKENS_PER_BATCH = 1 << 19
_FRAME_NUMERIC_COLUMNS = ("offset", "size", "first_doc_id", "last_doc_id", "n_tokens")
_FRAME_INDEX_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in _FRAME_NUMERIC_COLUMNS)]
)

# (document ids, token count per document, concatenated tokens)
_DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = MAX_BLOCK_IDS,
    frame_ids: int = 8_000_000,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the tokens in ascending ``doc_id`` order and return the index.

    ``folder`` must not exist. Each task buffers one frame of about ``frame_ids`` tokens at a time. Files are committed
    by rename and retries are idempotent. The index is written last, so its presence marks the folder as complete.

    Null or empty texts produce only the end id, and long texts span multiple blocks. Rows with duplicate ids are all
    written, ordered by text hash, and null ids sort last. Empty input produces an empty index. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"block_ids must be between 1 and {MAX_BLOCK_IDS}")
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_definition = read_tokenizer(tokenizer_file)
    root = folders.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            token_batches = _tokenize_batches(
                chain([first], batches), BytePairEncoder(tokenizer_definition), end_id
            )
            file_name = f"part-{TaskContext.get().partitionId():08d}.tok"
            yield _write_frames(
                root, file_name, _group_into_frames(token_batches, frame_ids), block_ids
            )

    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    texts = documents.select(
        F.col("doc_id").cast("long"), normalise_text("text").alias("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    frames = materialize(
        sorted_texts.mapInArrow(write_partition, from_arrow_schema(_FRAME_INDEX_SCHEMA))
    )
    with_offsets = with_group_offset(
        frames, [], ["offset"], band=F.col("file"), weight="n_tokens"
    )
    with_offsets.select(
        *frames.columns, F.col("rows_before").alias("start")
    ).write.parquet(f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is true. Frames are read in parallel, even
    within a single file. A corrupt frame fails the job with :class:`CorruptData`.
    """
    root = folders.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_file = StoredFile(f"{root}/{frame['file']}")
            token_file.seek(frame["offset"])
            yield from _to_record_batches(
                _deserialize_frame(token_file.read(frame["size"])),
                frame["start"],
                packed,
            )

    frames = spark.read.parquet(f"{root}/index").repartitionByRange(
        get_target_parallelism(spark), "start"
    )
    ids_type = "binary" if packed else "array<int>"
    return frames.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: BytePairEncoder, end_id: int
) -> Iterator[_DocumentBatch]:
    for batch, token_ids in chain.from_iterable(map(encoder.encode, batches)):
        offsets = token_ids.offsets.to_numpy()
        tokens = np.insert(token_ids.flatten().to_numpy(), offsets[1:], end_id)
        # Copy the document ids so they don't keep the batch's text buffers in memory.
        yield pa.concat_arrays([batch["doc_id"]]), np.diff(offsets) + 1, tokens.astype(
            np.min_scalar_type(tokens.max())
        )


def _group_into_frames(
    batches: Iterator[_DocumentBatch], frame_ids: int
) -> Iterator[_DocumentBatch]:
    """Concatenate consecutive document batches until each frame reaches ``frame_ids`` tokens or the input ends."""
    for first in batches:
        buffered, num_tokens = [first], len(first[2])
        while num_tokens < frame_ids and (batch := next(batches, None)):
            buffered.append(batch)
            num_tokens += len(batch[2])
        doc_ids, lengths, tokens = zip(*buffered)
        buffered, tokens = None, np.concatenate(tokens)
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), tokens


def _write_frames(
    root: str, file_name: str, frames: Iterable[_DocumentBatch], block_ids: int
) -> pa.RecordBatch:
    index_rows = []

    def serialize_frames() -> Iterator[bytes]:
        offset = 0
        for doc_ids, lengths, tokens in frames:
            frame = _serialize_frame(doc_ids, lengths, tokens, block_ids)
            index_values = (
                offset,
                len(frame),
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                len(tokens),
            )
            index_rows.append(
                {"file": file_name, **dict(zip(_FRAME_NUMERIC_COLUMNS, index_values))}
            )
            offset += len(frame)
            yield frame

    write_file(f"{root}/{file_name}", serialize_frames())
    return pa.RecordBatch.from_pylist(index_rows, _FRAME_INDEX_SCHEMA)


def _split_into_chunks(items, size: int) -> list:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _serialize_frame(
    doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray, block_ids: int
) -> bytes:
    blocks = list(
        chain.from_iterable(
            map(
                encode_blocks,
                _split_into_chunks(
                    _split_into_chunks(tokens, block_ids), _BLOCKS_PER_BATCH
                ),
            )
        )
    )
    non_null_ids = doc_ids.drop_null().to_numpy().astype("<i8")
    sizes = np.concatenate([lengths, [len(block) for block in blocks]]).astype("<u4")
    counts = struct.pack(_COUNTS, len(non_null_ids), len(lengths), len(blocks))
    directory = add_checksum(counts + non_null_ids.tobytes() + sizes.tobytes())
    return b"".join([struct.pack(_OPENING, _MAGIC, len(directory)), directory, *blocks])


def _deserialize_frame(frame: bytes) -> _DocumentBatch:
    if len(frame) < _OPENING_BYTES or not frame.startswith(_MAGIC):
        raise CorruptData("this is not a frame of token ids")
    blocks_offset = _OPENING_BYTES + struct.unpack_from(_OPENING, frame)[1]
    directory = verify_and_strip_checksum(frame[_OPENING_BYTES:blocks_offset])
    num_ids, num_docs, _ = struct.unpack_from(_COUNTS, directory)
    doc_ids = np.frombuffer(directory, "<i8", num_ids, _COUNTS_BYTES).tolist() + [
        None
    ] * (num_docs - num_ids)
    sizes = np.frombuffer(directory, "<u4", offset=_COUNTS_BYTES + 8 * num_ids).astype(
        np.int64
    )
    blocks = [
        frame[start:end]
        for start, end in pairwise(np.cumsum([blocks_offset, *sizes[num_docs:]]))
    ]
    tokens = np.concatenate(
        list(
            chain.from_iterable(
                map(decode_blocks, _split_into_chunks(blocks, _BLOCKS_PER_BATCH))
            )
        )
    )
    return pa.array(doc_ids, pa.int64()), sizes[:num_docs], tokens


def _to_record_batches(
    documents: _DocumentBatch, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths, tokens = documents
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for first, last in pairwise(
        [
            0,
            *np.flatnonzero(np.diff(offsets[1:] // _TOKENS_PER_BATCH)) + 1,
            len(lengths),
        ]
    ):
        batch_offsets = (offsets[first : last + 1] - offsets[first]).astype(np.int32)
        batch_tokens = tokens[offsets[first] : offsets[last]]
        if packed:
            ids = pa.Array.from_buffers(
                pa.binary(),
                last - first,
                [None, pa.py_buffer(4 * batch_offsets), pa.py_buffer(batch_tokens)],
            )
        else:
            ids = pa.ListArray.from_arrays(batch_offsets, batch_tokens.view(np.int32))
        columns = (
            doc_ids[first:last],
            start + offsets[first:last],
            lengths[first:last],
            ids,
        )
        yield pa.record_batch(list(columns), ["doc_id", "start", "n_tokens", "ids"])
