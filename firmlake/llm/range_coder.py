"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id is a weighted sum of three predictions:

* order 0: the frequency of each id in the block so far;
* order 1: the id that last followed the previous id;
* order 2: the id that last followed the previous two.

After each id, every weight is updated towards its prediction's contribution to that id's probability. There is
a weight set for each pattern of recent hits and of agreement between orders 1 and 2, so a repeated passage
quickly costs very few bits. All results are exact integers, so the output is byte-identical across machines.

Each block starts from a fresh model and can be decoded independently. It is split into equal-length lanes that
share the model but each have their own range. Coding is vectorised across the lanes of many blocks, with one array
element per lane. Block layout (little-endian unless noted)::

    u32 CRC-32 of the rest | u32 number of ids | u32 CRC-32 of the ids | u32 metadata size
    metadata: each lane's word count, then the block's delta-encoded distinct ids; split into byte planes, deflated
    each lane's encoded stream, as big-endian 32-bit words
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

MAX_BLOCK_IDS = 1 << 14

_HEADER, _HEADER_BYTES = "<III", 12
# Probabilities are scaled by 2 ** _PRECISION. The range has _WINDOW bits and is renormalised in 32-bit words.
_PRECISION = 22
_WINDOW = 62
_KEPT_BITS = _WINDOW - 32
# Contributions are in units of 1/256. At maximum weight, orders 1 and 2 still leave order 0 one unit per count.
_WEIGHT_PER_SHARE = 15_800
_MIN_WEIGHT = 1 << 14
_LEARNING_SHIFT = 5
_WEIGHT_SETS = 32
# A set's initial weight doubles for each recent hit in its pattern.
_INITIAL_WEIGHTS = np.array(
    [120_000 << (pattern >> 1).bit_count() for pattern in range(_WEIGHT_SETS)], np.int32
)
_PAIR_SLOTS = 1 << 14
# Sharing a model across lanes keeps the tables in the CPU cache and the arrays long enough to vectorise.
_LANES = 15
_SYMBOLS = np.arange(MAX_BLOCK_IDS, dtype=np.uint16)

# A block's per-lane word counts and its concatenated encoded words.
_Code = tuple[np.ndarray, bytes]


class CorruptData(ValueError):
    """Stored bytes do not match their checksum."""


def add_checksum(payload: bytes) -> bytes:
    return struct.pack("<I", zlib.crc32(payload)) + payload


def verify_and_strip_checksum(stored: bytes) -> bytes:
    if len(stored) <= 4 or stored != add_checksum(stored[4:]):
        raise CorruptData("stored bytes do not match their checksum")
    return stored[4:]


def _floor_divide(dividend: np.ndarray | int, divisor: np.ndarray) -> np.ndarray:
    """Floor-divide positive 32-bit integers using doubles, which is still exact and several times faster."""
    return (dividend / divisor).astype(np.int32)


class _MixtureModel:
    """Models for a batch of blocks, stored in concatenated tables. A symbol is an index into its block's alphabet.

    In the cumulative distribution, each symbol's interval is ``_unit`` wide per count, preceded by the weight of
    each higher order that predicts it.
    """

    def __init__(self, alphabet_sizes: Sequence[int], symbols: np.ndarray) -> None:
        self.seen = symbols
        self._sizes = np.array(alphabet_sizes)
        num_blocks = len(self._sizes)
        num_symbols = self._sizes.sum()
        lane_to_block = np.arange(num_blocks).repeat(_LANES)
        self._first = (np.cumsum(self._sizes) - self._sizes)[lane_to_block]
        self._counts = np.ones(num_symbols, np.int64)
        self._counted = 0
        self._next_count = 0
        self._followers = np.zeros(num_symbols + num_blocks * _PAIR_SLOTS, np.uint16)
        self._pair_slots = num_symbols + lane_to_block * _PAIR_SLOTS
        self._contexts = np.stack([self._first, self._pair_slots])
        self._previous = np.zeros(len(lane_to_block), np.uint16)
        self._all_weights = np.tile(_INITIAL_WEIGHTS, 2 * num_blocks)
        self._first_set = (
            np.stack([2 * lane_to_block, 2 * lane_to_block + 1]) * _WEIGHT_SETS
        )
        self._recent_hits = np.zeros(len(lane_to_block), np.uint8)

    def predict(self, step: int) -> None:
        if step == self._next_count:
            self._count_up_to(step)
        self._guesses = self._followers.take(self._contexts)
        orders_agree = (self._guesses[0] == self._guesses[1]).view(np.uint8)
        self._chosen = self._first_set + (self._recent_hits + orders_agree)
        self._weights = self._all_weights.take(self._chosen)
        self._unit = _floor_divide(
            (1 << _PRECISION) - self._weights[0] - self._weights[1], self._totals
        )

    def _count_up_to(self, step: int) -> None:
        """Update the order-0 tables. This takes a full pass, so it runs only when the coded length grows by half."""
        new_slots = self.seen[self._counted : step] + self._first
        self._counts += 2 * np.bincount(new_slots.ravel(), minlength=len(self._counts))
        self._counted, self._next_count = step, step + max(2, step // 2)
        self._totals = (self._sizes + 2.0 * _LANES * step).repeat(_LANES)
        cumulative_counts = np.cumsum(self._counts) - self._counts
        self._block_start = cumulative_counts[self._first]
        cumulative_counts -= self._block_start[::_LANES].repeat(self._sizes)
        self._before, self._count = cumulative_counts.astype(
            np.int32
        ), self._counts.astype(np.int32)
        self._owners = None

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative probability interval contains ``point``."""
        if self._owners is None:
            self._owners = np.concatenate(
                [_SYMBOLS[:size] for size in self._sizes]
            ).repeat(self._counts)
        starts = self._before.take(self._first + self._guesses) * self._unit
        second_is_lower = self._guesses[1] < self._guesses[0]
        starts[0] += self._weights[1] * second_is_lower
        starts[1] += self._weights[0] * ~second_is_lower
        offsets = np.minimum(np.maximum(point, starts) - starts, self._weights)
        return self._owners.take(
            self._block_start
            + _floor_divide(point - offsets[0] - offsets[1], self._unit)
        )

    def accept(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the symbol's current interval, and update the model with the symbol."""
        slot = self._first + symbol
        hits = self._guesses == symbol
        hit_weights = self._weights * hits
        lower_weights = self._weights * (self._guesses < symbol)
        start = (
            self._before.take(slot) * self._unit + lower_weights[0] + lower_weights[1]
        )
        width = self._count.take(slot) * self._unit + hit_weights[0] + hit_weights[1]
        target_weights = (
            hit_weights * _floor_divide(1 << 30, width) >> 22
        ) * _WEIGHT_PER_SHARE + _MIN_WEIGHT
        self._weights += target_weights - self._weights >> _LEARNING_SHIFT
        # When several lanes write to the same index, the last write wins.
        self._all_weights[self._chosen.ravel()] = self._weights.ravel()
        hits = hits.view(np.uint8)
        self._recent_hits = ((self._recent_hits + hits[1]) * 2 + hits[0]) * 2 & (
            _WEIGHT_SETS - 1
        )
        self._followers[self._contexts[0]] = self._followers[self._contexts[1]] = symbol
        self._contexts[0] = slot
        self._contexts[1] = self._pair_slots + (
            self._previous * 2531 + symbol & (_PAIR_SLOTS - 1)
        )
        self._previous = symbol
        return start, width


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode blocks of 1 to ``MAX_BLOCK_IDS`` token ids. Each block's output is independent of the others."""
    lengths = [len(block) for block in blocks]
    if not 0 < min(lengths) <= max(lengths) <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    alphabets, symbols = _ids_to_symbols(blocks)
    model = _MixtureModel([len(alphabet) for alphabet in alphabets], symbols)
    encoded_blocks = []
    for block, alphabet, (word_counts, code) in zip(
        blocks, alphabets, _range_encode(model, lengths)
    ):
        metadata_values = np.concatenate(
            [word_counts, alphabet[:1], np.diff(alphabet)]
        ).astype("<u4")
        metadata = zlib.compress(
            metadata_values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        )
        header = struct.pack(
            _HEADER, len(block), zlib.crc32(block.astype("<u4")), len(metadata)
        )
        encoded_blocks.append(add_checksum(header + metadata + code))
    return encoded_blocks


def decode_blocks(stored: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block to token ids. Raises :class:`CorruptData` if the bytes or ids fail their checksum."""
    lengths, checksums, alphabets, codes = zip(*map(_parse_block, stored))
    symbols = np.zeros((_lane_length(max(lengths)), len(stored) * _LANES), np.uint16)
    _range_decode(
        _MixtureModel([len(alphabet) for alphabet in alphabets], symbols),
        lengths,
        codes,
    )
    blocks = [
        alphabet.take(lanes[: _lane_length(length)].T.ravel()[:length])
        for alphabet, lanes, length in zip(
            alphabets, np.hsplit(symbols, len(stored)), lengths
        )
    ]
    if tuple(map(zlib.crc32, blocks)) != checksums:
        raise CorruptData("decoded ids do not match their checksum")
    return blocks


def _lane_length(block_length: int) -> int:
    """Return the length of a block's lanes. Positions beyond the block's ids are padded with symbol 0."""
    return -(-block_length // _LANES)


def _ids_to_symbols(
    blocks: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's alphabet (sorted distinct ids) and a matrix of alphabet indices, one column per lane."""
    alphabets = []
    symbols = np.zeros(
        (_lane_length(max(map(len, blocks))), len(blocks) * _LANES), np.uint16
    )
    id_to_symbol = np.empty(max(int(block.max()) for block in blocks) + 1, np.uint16)
    for block, lanes in zip(blocks, np.hsplit(symbols, len(blocks))):
        sorted_ids = np.sort(block.astype(np.uint32))
        alphabets.append(
            alphabet := sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])]
        )
        id_to_symbol[alphabet] = _SYMBOLS[: len(alphabet)]
        padded = np.append(
            id_to_symbol.take(block), np.zeros(-len(block) % _LANES, np.uint16)
        )
        lanes[: _lane_length(len(block))] = padded.reshape(_LANES, -1).T
    return alphabets, symbols


def _parse_block(stored: bytes) -> tuple[int, int, np.ndarray, _Code]:
    payload = verify_and_strip_checksum(stored)
    length, checksum, metadata_size = struct.unpack_from(_HEADER, payload)
    planes = np.frombuffer(
        zlib.decompress(payload[_HEADER_BYTES : _HEADER_BYTES + metadata_size]),
        np.uint8,
    )
    metadata_values = planes.reshape(4, -1).T.ravel().view("<u4")
    code = metadata_values[:_LANES], payload[_HEADER_BYTES + metadata_size :]
    return length, checksum, np.cumsum(metadata_values[_LANES:], dtype="<u4"), code


def _blocks_by_last_step(lengths: Sequence[int]) -> dict[int, np.ndarray]:
    last_steps = np.array([_lane_length(length) - 1 for length in lengths])
    return {
        step: np.flatnonzero(last_steps == step) for step in set(last_steps.tolist())
    }


def _range_encode(model: _MixtureModel, lengths: Sequence[int]) -> list[_Code]:
    """Range-encode each block. Words are emitted with their carry bit, and carries are propagated at the end."""
    num_steps, num_lanes = model.seen.shape
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, 1 << _WINDOW)
    words = np.empty((num_steps + 1) * num_lanes, np.int64)
    write_pos = np.arange(num_lanes)
    ending_blocks = _blocks_by_last_step(lengths)
    codes = [None] * len(lengths)
    for step in range(num_steps):
        model.predict(step)
        start, width = model.accept(model.seen[step])
        range_size >>= _PRECISION
        low += range_size * start
        range_size *= width
        (renorm_lanes,) = (range_size < 1 << _KEPT_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        positions = write_pos[renorm_lanes]
        words[positions], write_pos[renorm_lanes] = (
            renorm_low >> _KEPT_BITS,
            positions + num_lanes,
        )
        low[renorm_lanes] = (renorm_low & (1 << _KEPT_BITS) - 1) << 32
        range_size[renorm_lanes] <<= 32
        for block in ending_blocks.get(step, ()):
            lanes = slice(block * _LANES, (block + 1) * _LANES)
            words[write_pos[lanes]], counts = (
                -(-low[lanes] >> _KEPT_BITS),
                write_pos[lanes] // num_lanes + 1,
            )
            digits = words.reshape(-1, num_lanes)[: counts.max(), lanes].T[
                np.arange(counts.max()) < counts[:, None]
            ]
            base, carries = (
                int.from_bytes(part.astype(">u4").tobytes(), "big")
                for part in (digits, digits >> 32)
            )
            codes[block] = counts, (base + (carries << 32)).to_bytes(
                4 * len(digits), "big"
            )
    return codes


def _range_decode(
    model: _MixtureModel, lengths: Sequence[int], codes: Sequence[_Code]
) -> None:
    """Decode ``codes`` into ``model.seen``. Finished blocks read trailing zero padding for the remaining steps."""
    num_steps, num_lanes = model.seen.shape
    counts = np.concatenate([word_counts for word_counts, _ in codes], dtype=np.int64)
    words = np.frombuffer(
        b"".join(code for _, code in codes) + bytes(4 * (num_steps + 1)), ">u4"
    ).astype(np.uint32)
    words = np.insert(words, np.cumsum(counts), 0)
    read_pos = np.cumsum(counts + 1) - counts - 1
    # The window is not word-aligned, so each refill combines the end of one word with the start of the next.
    refills = words[:-1] << _KEPT_BITS | words[1:] >> 32 - _KEPT_BITS
    offset = words[read_pos].astype(np.int64) << _KEPT_BITS | refills[read_pos]
    range_size = np.full(num_lanes, 1 << _WINDOW)
    ending_blocks = _blocks_by_last_step(lengths)
    for step in range(num_steps):
        model.predict(step)
        range_size >>= _PRECISION
        model.seen[step] = symbol = model.symbol_at(
            (offset // range_size).astype(np.int32)
        )
        start, width = model.accept(symbol)
        offset -= range_size * start
        range_size *= width
        (renorm_lanes,) = (range_size < 1 << _KEPT_BITS).nonzero()
        read_pos[renorm_lanes] = positions = read_pos[renorm_lanes] + 1
        offset[renorm_lanes] = offset[renorm_lanes] << 32 | refills[positions]
        range_size[renorm_lanes] <<= 32
        if step in ending_blocks:
            offset.reshape(-1, _LANES)[ending_blocks[step]] = 0
            read_pos.reshape(-1, _LANES)[ending_blocks[step]] = (
                len(words) - num_steps - 1
            )
