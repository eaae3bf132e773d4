"""Vectorized hashing of short byte strings, and a compact hash table for fingerprint lookups."""

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.batches import byte_view

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64
_INSERT_CHUNK_SIZE = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte span in ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    salts = mix64(np.arange(1, _LONG_SPAN + 2, dtype=np.uint64) + (seed << 32))
    first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk ^ salts[np.minimum(lengths, _LONG_SPAN)])

    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] :][: lengths[span]], seed
        )
    return hashes


def compute_fingerprints(values: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each string or binary value, as two rows of 64-bit integers."""
    data, offsets = byte_view(values)
    return np.stack(
        [hash_spans(data, offsets[:-1], np.diff(offsets), seed) for seed in (1, 2)]
    )


class FingerprintIndex:
    """An open-addressing hash table that assigns IDs to fingerprints in insertion order."""

    def __init__(self):
        self._count = 0
        self._keys = np.zeros((2, 1), np.uint64)
        self._slots = np.full(2, -1, np.int32)

    def __len__(self) -> int:
        return self._count

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the ID of each fingerprint, or -1 if it is not in the index."""
        result = np.full(keys.shape[1], -1)
        pending = np.arange(keys.shape[1])
        slots = self._wrap(keys[0])
        while len(pending):
            ids = self._slots[slots]
            is_match = self._keys[0, ids] == keys[0, pending]
            is_match &= self._keys[1, ids] == keys[1, pending]
            result[pending[is_match]] = ids[is_match]
            is_collision = ~is_match & (ids >= 0)
            pending = pending[is_collision]
            slots = self._wrap(slots[is_collision] + 1)
        return result

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert fingerprints and return their IDs. They must be distinct and not yet indexed."""
        first_id = insert_from = self._count
        self._count += keys.shape[1]
        if self._count > self._keys.shape[1]:
            capacity = 1 << (self._count - 1).bit_length()
            old_keys, self._keys = self._keys[:, :first_id], np.zeros(
                (2, capacity), np.uint64
            )
            self._keys[:, :first_id] = old_keys
            self._slots, insert_from = np.full(2 * capacity, -1, np.int32), 0
        self._keys[:, first_id : self._count] = keys
        for start in range(insert_from, self._count, _INSERT_CHUNK_SIZE):
            self._place(np.arange(start, min(start + _INSERT_CHUNK_SIZE, self._count)))
        return np.arange(first_id, self._count)

    def _place(self, ids: np.ndarray) -> None:
        slots = self._wrap(self._keys[0, ids])
        while len(ids):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = ids[is_free]
            is_collision = self._slots[slots] != ids
            ids = ids[is_collision]
            slots = self._wrap(slots[is_collision] + 1)

    def _wrap(self, positions: np.ndarray) -> np.ndarray:
        return (positions & (len(self._slots) - 1)).astype(np.int64)
