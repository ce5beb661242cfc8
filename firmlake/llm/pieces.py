"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

The text is first split into characters. Each adjacent pair that forms a piece is pushed onto a priority queue,
ordered by piece score and then by position. The best pair is merged and the new adjacent pairs are pushed, until the
queue is empty. The ``sentencepiece`` library is used to load the model, normalize text and verify each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from firmlake.llm.columns import normalise_text
from firmlake.llm.segments import ID_LISTS, encode_by_segments, batch_slices

# The marker SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
# 0xFE and 0xFF never occur in valid UTF-8, so both are mapped to 0xFE, freeing 0xFF as a sentinel for control pieces.
# The sentinel decodes to an empty string but stops the bytes on either side from combining into a character.
_CONTROL = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDCFF), "\ufffd") | {
    0xDCFF: ""
}
_LISTS_PER_CHECK = 128


class LibraryMismatch(RuntimeError):
    """Raised when a result differs from the ``sentencepiece`` library's, for example with a non-BPE model."""


def piece_ids(text: Column | str, model_path: str, check: bool = True) -> Column:
    """Encode each full text as piece ids, without BOS or EOS. With ``check``, fail on any mismatch with the library.

    Null or empty text produces no ids. Runs in O(n log n) in the text length, even for text without spaces. Score
    ties are broken by merging the leftmost pair. As a column expression, this preserves other columns and duplicate
    rows.
    """
    model = _read_model(model_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PieceVocabulary(model, check)
        for texts in batches:
            yield from vocabulary.encode(texts)

    return encode(normalise_text(text))


def piece_text(ids: Column | str, model_path: str, check: bool = True) -> Column:
    """Decode each list of piece ids to text. Null lists are treated as empty; null and out-of-range ids are skipped."""
    model = _read_model(model_path)
    max_id = SentencePieceProcessor(model_proto=model).get_piece_size() - 1

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PieceVocabulary(model, check)
        for id_lists in batches:
            for start in range(0, len(id_lists), _LISTS_PER_CHECK):
                yield vocabulary.decode(id_lists.slice(start, _LISTS_PER_CHECK))

    return decode(
        F.coalesce(
            F.filter(ids, lambda piece_id: piece_id.between(0, max_id)), F.array()
        ).cast("array<int>")
    )


def piece_round_trip(text: Column | str, model_path: str, check: bool = True) -> Column:
    """Return a struct of ``ids`` (:func:`piece_ids`) and ``decoded`` (:func:`piece_text`), computed in one pass."""
    model = _read_model(model_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PieceVocabulary(model, check)
        for texts in batches:
            for ids in vocabulary.encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, vocabulary.decode(ids)], ["ids", "decoded"]
                )

    return round_trip(normalise_text(text))


def _read_model(path: str) -> bytes:
    """Read and validate a model. It is shipped with the tasks, so executors do not need the file."""
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError(f"{path} has no byte fallback")
    return model


class PieceVocabulary:
    """Encoder and decoder for a SentencePiece model. Pieces are stored with plain spaces instead of space markers."""

    def __init__(self, model: bytes, check: bool = True) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._check = check
        all_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        special_bytes = {
            piece_id: bytes([min(byte, 0xFE)])
            for byte, piece_id in enumerate(self._byte_ids)
        }
        special_bytes |= dict.fromkeys(
            np.flatnonzero(processor.is_control(all_ids)).tolist(), _CONTROL
        )
        special_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special_bytes
        }
        # A heap entry is one packed integer: the score rank in the high bits and the pair's position in the low 32.
        ranks = np.unique(
            np.negative(processor.get_score(all_ids)), return_inverse=True
        )[1].tolist()
        self._priorities = {
            piece: ranks[piece_id] + 1 << 32 for piece, piece_id in self._ids.items()
        }

        self._in_no_piece = np.ones((256, 256), bool)
        self._in_no_piece[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._in_no_piece[pair] = False

        piece_bytes = [
            special_bytes.get(piece_id, piece.encode())
            for piece_id, piece in enumerate(pieces)
        ]
        prefix = b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        unprefixed = [
            special_bytes.get(piece_id, raw.removeprefix(prefix))
            for piece_id, raw in enumerate(piece_bytes)
        ]
        self._spellings = pa.array(piece_bytes + unprefixed, pa.binary())
        self._visible = np.array([raw != _CONTROL for raw in piece_bytes])

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode the texts in small chunks, yielding the piece ids of each chunk."""
        chunks = [texts[row_slice] for row_slice in batch_slices(texts)]
        encoded = encode_by_segments(
            map(self._normalized, chunks), self._may_cut, self._encode_segments
        )
        for chunk, ids in zip(chunks, encoded):
            if self._check and ids != pa.array(
                self._library.encode(chunk.to_pylist(), num_threads=1), ID_LISTS
            ):
                raise LibraryMismatch(
                    "the merge agenda and the sentencepiece library give different ids"
                )
            yield ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, stripping the dummy prefix space from its first non-control piece."""
        ids, offsets = id_lists.flatten().to_numpy().copy(), id_lists.offsets.to_numpy()
        offsets = offsets - offsets[0]
        visible_idx = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        original_ids = (
            [ids[start:end].tolist() for start, end in pairwise(offsets)]
            if self._check
            else []
        )
        ids[first_visible_idx[first_visible_idx < offsets[1:]]] += len(self._visible)
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids)), b""
        )
        texts = [_decode_utf8(raw) for raw in text_bytes.to_pylist()]
        if self._check and texts != [
            self._library.decode(row_ids) if row_ids else "" for row_ids in original_ids
        ]:
            raise LibraryMismatch(
                "the pieces and the sentencepiece library give different texts"
            )
        return pa.array(texts, pa.string())

    def _normalized(self, texts: pa.Array) -> pa.Array:
        normalized = map(self._library.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.string()
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._in_no_piece.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._numbered(self._merged(segment)) for segment in segments.to_pylist()],
            ID_LISTS,
        )

    def _merged(self, segment: str) -> list[str]:
        """Apply BPE merges in priority order. Merged symbols keep the left position; stale heap entries are skipped."""
        get_priority = self._priorities.get
        length = len(segment)
        symbols = list(segment)
        prev_pos = list(range(-1, length))
        active_entries = [
            get_priority(segment[i : i + 2], 0) + i for i in range(length - 1)
        ] + [0]
        heap = [entry for entry in active_entries if entry > length]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            if active_entries[left] != entry:
                continue
            right = left + len(symbols[left])
            symbols[left] = merged = symbols[left] + symbols[right]
            symbols[right], active_entries[left], active_entries[right] = "", 0, 0
            if (next_pos := left + len(merged)) < length:
                prev_pos[next_pos] = left
                if priority := get_priority(merged + symbols[next_pos]):
                    active_entries[left] = entry = priority + left
                    heappush(heap, entry)
            if (left := prev_pos[left]) >= 0:
                active_entries[left] = 0
                if priority := get_priority(symbols[left] + merged):
                    active_entries[left] = entry = priority + left
                    heappush(heap, entry)
        return list(filter(None, symbols))

    def _numbered(self, symbols: list[str]) -> list[int]:
        ids = []
        for symbol in symbols:
            if (piece_id := self._ids.get(symbol)) is not None:
                ids.append(piece_id)
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte and dropping control sentinels."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
