"""Static rANS entropy coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ids are encoded in blocks of ``BLOCK_IDS`` that share only a frequency table. Block layout:

    uint32 number of ids | uint32 CRC-32 of the ids | 64 x uint64 lane state | uint32 words ...

All fields are little-endian. The stored states initialize the decoder, so blocks can be decoded in
parallel. Id ``i`` of a block belongs to lane ``i % 64``, and all lanes share one word stream.
"""

import struct
import zlib
from collections.abc import Sequence
from typing import Self

import numpy as np

from orderlake.llm.tokens import ID_TYPE

BLOCK_IDS = 1 << 16

_LANES = 64
_HEADER = "<II"
_STATES_OFFSET = struct.calcsize(_HEADER)
_WORDS_OFFSET = _STATES_OFFSET + 8 * _LANES
_WORD_BITS = 32
# States stay between 2**31 and 2**63, so renormalization never needs more than one word.
_MIN_STATE = 1 << 31
_STATE_BITS = 63


class CorruptTokenFile(ValueError):
    """Raised when stored token data fails its checksum or is incomplete."""


class FrequencyTable:
    """Token id frequencies, normalized to sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def fit(cls, ids: np.ndarray) -> Self:
        """Build a table from token ids. Every observed id gets a frequency of at least 1."""
        counts = np.bincount(ids)
        n_distinct = int(np.count_nonzero(counts))
        total = 1 << min(max(n_distinct.bit_length() + 5, 12), 28)
        frequencies = counts * (total - n_distinct) // len(ids) + (counts > 0)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a table written by :meth:`to_bytes`."""
        try:
            return cls(np.frombuffer(zlib.decompress(data), "<u4"))
        except zlib.error as error:
            raise CorruptTokenFile("a frequency table fails its checksum") from error

    def to_bytes(self) -> bytes:
        """Serialize frequencies as 32-bit integers in a zlib stream, which has its own checksum."""
        return zlib.compress(self.frequencies.astype("<u4").tobytes())


def encode(ids: np.ndarray, table: FrequencyTable) -> list[bytes]:
    """Encode a non-empty array of ids in reverse order, vectorized across all blocks and lanes."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    n_steps = -(-min(len(ids), BLOCK_IDS) // _LANES)
    # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
    frequencies = np.append(table.frequencies, 1 << table.bits)
    starts = np.append(table.starts, 0)
    symbols = np.full(n_blocks * n_steps * _LANES, len(table.frequencies), np.uint32)
    symbols[: len(ids)] = ids
    symbols = symbols.reshape(n_blocks, n_steps, _LANES)

    states = np.full((n_blocks, _LANES), _MIN_STATE, np.int64)
    words = np.empty(symbols.shape, "<u4")
    emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        frequency = frequencies.take(symbol)
        renorm = states >> (_STATE_BITS - table.bits) >= frequency
        words[:, step], emitted[:, step] = states, renorm
        quotient, remainder = np.divmod(states >> (renorm * _WORD_BITS), frequency)
        states = (quotient << table.bits) + remainder + starts.take(symbol)

    blocks = []
    for block in range(n_blocks):
        raw_ids = ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].astype(ID_TYPE)
        checkpoint = states[block].astype("<u8").tobytes()
        stream = words[block][emitted[block]].tobytes()
        blocks.append(
            struct.pack(_HEADER, len(raw_ids), zlib.crc32(raw_ids))
            + checkpoint
            + stream
        )
    return blocks


def decode(blocks: Sequence[bytes], table: FrequencyTable) -> np.ndarray:
    """Decode one or more blocks into a flat id array. Raise ``CorruptTokenFile`` on corruption."""
    if any(len(block) < _WORDS_OFFSET or len(block) % 4 for block in blocks):
        raise CorruptTokenFile("a block is cut short")
    counts, checksums = zip(*(struct.unpack_from(_HEADER, block) for block in blocks))
    states = np.stack(
        [np.frombuffer(block, "<i8", _LANES, _STATES_OFFSET) for block in blocks]
    )
    words = np.frombuffer(b"".join(blocks), "<u4")
    sizes = np.array([len(block) for block in blocks])
    last_read = ((np.cumsum(sizes) - sizes + _WORDS_OFFSET) // 4 - 1)[:, None]

    slot_to_symbol = np.repeat(
        np.arange(len(table.frequencies), dtype=ID_TYPE), table.frequencies
    )
    ids = np.empty(
        (len(blocks), -(-min(max(counts), BLOCK_IDS) // _LANES), _LANES), ID_TYPE
    )
    for step in range(ids.shape[1]):
        slot = states & ((1 << table.bits) - 1)
        ids[:, step] = symbol = slot_to_symbol.take(slot).astype(np.intp)
        states = table.frequencies.take(symbol) * (states >> table.bits)
        states += slot - table.starts.take(symbol)
        renorm = states < _MIN_STATE
        word_idx = last_read + renorm.cumsum(axis=1)
        states = np.where(
            renorm, states << _WORD_BITS | words.take(word_idx, mode="clip"), states
        )
        last_read = word_idx[:, -1:]

    decoded = [block.reshape(-1)[:count] for block, count in zip(ids, counts)]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptTokenFile("a block fails its checksum")
    return np.concatenate(decoded)
