"""Batch tokenization with segment deduplication.

Every vocabulary has boundaries that no token crosses. Splitting a text at those boundaries yields roughly
word-sized segments that can be tokenized independently, most of which occur many times in a batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BoundaryDetector = Callable[[np.ndarray], np.ndarray]

ID_LISTS = pa.list_(pa.int32())
_SLICE_BYTES = 1 << 19
_SEGMENTS_PER_CALL = 4096


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def batch_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of whole texts, each small enough to process its tokens as Python objects."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
        )
    ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text's start and the last text's end."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_by_segments(
    batches: Iterable[pa.Array],
    detect_boundaries: BoundaryDetector,
    encode: Callable[[pa.Array], pa.ListArray],
) -> Iterator[pa.ListArray]:
    """Yield token ids for each batch of texts, passing each distinct segment to ``encode`` once across all batches.

    ``detect_boundaries`` returns, for every byte except the last, whether a segment may end after it.
    """
    split_batches = [_split_segments(texts, detect_boundaries) for texts in batches]
    offsets_by_batch = [text_offsets for _, text_offsets in split_batches]
    # The leading empty segment guarantees that a dictionary exists even if all texts are empty.
    dict_encoded = pa.chunked_array(
        [pa.array([""]), *(segments for segments, _ in split_batches)]
    ).dictionary_encode()
    del split_batches
    dictionary = dict_encoded.chunks[-1].dictionary
    chunk_starts = range(0, len(dictionary), _SEGMENTS_PER_CALL)
    segment_tokens = pa.concat_arrays(
        [encode(dictionary.slice(start, _SEGMENTS_PER_CALL)) for start in chunk_starts]
    )
    segment_indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
    position = 1
    for text_offsets in offsets_by_batch:
        ids = segment_tokens.take(
            segment_indices.slice(position, text_offsets[-1]).combine_chunks()
        )
        position += int(text_offsets[-1])
        yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _split_segments(
    texts: pa.Array, detect_boundaries: BoundaryDetector
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments and return it with each text's offset into that array."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = detect_boundaries(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
    return segments, np.searchsorted(bounds, offsets)
