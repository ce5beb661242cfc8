"""Byte-level BPE tokenization of Arrow batches using the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from firmlake.llm.segments import encode_by_segments, batch_slices, utf8_bytes

# Latin and Cyrillic characters that every Unicode version classifies as letters.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE = np.array(
    [byte == 32 or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _UNPRINTABLE, 255 + np.cumsum(_UNPRINTABLE), np.arange(256)
).astype("<u2")


def read_tokenizer(path: str) -> str:
    """Read and validate a tokenizer definition. It is shipped with the tasks, so executors do not need the file.

    Raises ``ValueError`` unless the tokenizer uses the standard byte-level pre-tokenizer and preserves the input bytes.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pretok = config.get("pre_tokenizer") or {}
    is_standard = (
        pretok.get("type") == "ByteLevel"
        and pretok.get("use_regex", True)
        and not pretok["add_prefix_space"]
    )
    crosses_boundary = any(map(_crosses_segment_boundary, config["added_tokens"]))
    if (
        not is_standard
        or crosses_boundary
        or config.get("normalizer")
        or config["model"].get("dropout")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _crosses_segment_boundary(token: dict) -> bool:
    prefixed_bytes = np.frombuffer(f"a{token['content']}".encode(), np.uint8)
    return (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _may_cut(prefixed_bytes)[1:].any()
    )


def _may_cut(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed pre-tokenizer split points: before whitespace, after a word and after a single newline."""

    def in_range(values: np.ndarray, first: str, last: str) -> np.ndarray:
        return values - ord(first) <= ord(last) - ord(first)

    is_accented = data == 0xC3
    is_newline = data == ord("\n")
    ends_letter = in_range(data | 0x20, "a", "z")
    # 0xC3 is the UTF-8 lead byte of U+00C0 to U+00FF, all letters except the multiplication and division signs.
    ends_letter[1:] |= is_accented[:-1] & (data[1:] | 0x20 != 0xB7)
    is_visible = ends_letter | in_range(data, "!", "~")
    can_split = is_visible[:-1] & (is_newline | (data == ord(" ")))[1:] | ends_letter[
        :-1
    ] & in_range(data[1:], "!", "@")
    can_split[1:] |= is_visible[:-2] & is_newline[1:-1] & (is_visible | is_accented)[2:]
    return can_split


class BytePairEncoder:
    """Produces the same token ids and offsets as running ``tokenizers`` on full texts without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Split a batch into small slices and pair each with the token ids of its ``text`` column."""
        chunks = [batch[row_slice] for row_slice in batch_slices(batch["text"])]
        return zip(
            chunks,
            encode_by_segments(
                (chunk["text"] for chunk in chunks), _may_cut, self._encode_segments
            ),
        )

    def character_spans(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated texts.

        A character split across several tokens is included in each of their spans.
        """
        char_counts = np.cumsum((utf8_bytes(texts)[0] & 0xC0) != 0x80)
        byte_lengths = self._token_bytes.take(ids.flatten().to_numpy())
        byte_ends = np.cumsum(byte_lengths)
        return char_counts.take(byte_ends - byte_lengths) - 1, char_counts.take(
            byte_ends - 1
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments. Plain words are single pre-tokens, so they skip the pre-tokenizer, which is much faster."""
        is_plain_word = pc.match_substring_regex(segments, _PLAIN_WORD)
        words = segments.filter(is_plain_word)
        others = segments.filter(pc.invert(is_plain_word))
        data, offsets = utf8_bytes(words)
        chars = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        tokens = chain.from_iterable(
            map(
                tokenize,
                [chars[start:end] for start, end in pairwise(offsets.tolist())],
            )
        )
        (encoded,) = self._tokenizer.encode_batch_fast(
            [others.tolist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(chain(map(attrgetter("id"), tokens), encoded.ids), np.int32)
        byte_offsets = utf8_bytes(pa.concat_arrays([words, others]))[1]
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, side="right"
        )
        original_order = np.argsort(
            pc.array_sort_indices(is_plain_word, order="descending")
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids).take(
            original_order
        )
