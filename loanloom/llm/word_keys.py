"""Words as 64-bit keys, hashed directly from the text buffer and looked up in vectorised batches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from loanloom.llm.texts import HASH_SEED

# xxHash64 constants. The algorithm takes a different path for inputs of at least one stripe.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32

MAX_PREFIX_BITS = 22


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of bytes other than ASCII whitespace."""
    is_word_byte = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` for each span of ``data``. Only long spans are hashed individually."""
    sizes = np.minimum(lengths, _STRIPE_BYTES).astype(np.uint8) & _STRIPE_BYTES - 1
    state = sizes + np.uint64(HASH_SEED + _P5)
    for offset in range(0, int(sizes.max(initial=0)) - 7, 8):
        indices = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_and_multiply(
            _unaligned_view(data, "<u8")[starts[indices] + offset] * np.uint64(_P2),
            31,
            _P1,
        )
        state[indices] = _rotate_and_multiply(
            state[indices] ^ lane, 27, _P1
        ) + np.uint64(_P4)
    indices = np.flatnonzero(sizes & 4 > 0)
    lane = _unaligned_view(data, "<u4")[starts[indices] + (sizes[indices] & 24)].astype(
        np.uint64
    )
    state[indices] = _rotate_and_multiply(
        state[indices] ^ lane * np.uint64(_P1), 23, _P2
    ) + np.uint64(_P3)
    tail_starts = starts + (sizes & 28)
    for offset in range(3):
        indices = np.flatnonzero(sizes & 3 > offset)
        lane = data[offset:].take(tail_starts[indices]).astype(np.uint64)
        state[indices] = _rotate_and_multiply(
            state[indices] ^ lane * np.uint64(_P5), 11, _P1
        )
    for bits, factor in ((33, _P2), (29, _P3)):
        state ^= state >> bits
        state *= np.uint64(factor)
    state ^= state >> 32

    indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    view = memoryview(data)
    spans = map(
        slice, starts[indices].tolist(), (starts[indices] + lengths[indices]).tolist()
    )
    state[indices] = np.fromiter(
        (xxhash.xxh64_intdigest(view[span], HASH_SEED) for span in spans), np.uint64
    )
    return state.view(np.int64)


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the ``dtype`` value starting at each byte offset."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def _rotate_and_multiply(values: np.ndarray, bits: int, factor: int) -> np.ndarray:
    """Rotate ``values`` left by ``bits`` and multiply by ``factor``, in place."""
    high_bits = values >> 64 - bits
    values <<= bits
    values |= high_bits
    values *= np.uint64(factor)
    return values


@dataclass(frozen=True)
class WordHashIndex:
    """Index of sorted hashes. They are uniformly distributed, so a key's prefix nearly always locates it."""

    keys: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or -1 if it is missing."""
        if not len(self):
            return np.full(len(hashes), -1)
        indices = self._first_places.take(self._prefixes(hashes)).astype(np.int64)
        candidates = self.keys.take(indices, mode="clip")
        collisions = np.flatnonzero(candidates < hashes)
        indices[collisions] += 1
        unresolved = collisions[
            self.keys.take(indices[collisions], mode="clip") < hashes[collisions]
        ]
        indices[unresolved] = np.searchsorted(self.keys, hashes[unresolved])
        candidates[collisions] = self.keys.take(indices[collisions], mode="clip")
        indices[np.flatnonzero(candidates != hashes)] = -1
        return indices

    @property
    def _bits(self) -> int:
        return min(len(self).bit_length() + 1, MAX_PREFIX_BITS)

    def _prefixes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits) + 2 ** (self._bits - 1)

    @cached_property
    def _first_places(self) -> np.ndarray:
        prefix_gaps = np.diff(
            self._prefixes(self.keys), prepend=-1, append=2**self._bits - 1
        )
        return np.repeat(np.arange(len(self) + 1, dtype=np.int32), prefix_gaps)
