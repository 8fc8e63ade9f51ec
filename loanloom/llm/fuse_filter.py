"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys.

Each key maps to three cells in adjacent segments, whose XOR is the key's fingerprint. A large
filter uses about 9 bits per key, has no false negatives, and has a false positive rate of 1/256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from loanloom.llm.arrays import mix64, count_unique

ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """A filter's cell array, with the seed and segment length used to index it."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys`` (duplicates allowed), trying new seeds until peeling succeeds."""
        keys = count_unique(keys)[0]
        size = max(len(keys), 2)
        # Segment length and size factor from the paper, for arity 3.
        segment_length = min(2 ** int(math.log(size, 3.33) + 2.25), 2**18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_cells = max(math.ceil(capacity / segment_length), ARITY) * segment_length
        for seed in count():
            cell_indices, fingerprints = _hash_keys(
                keys, seed, segment_length, num_cells
            )
            layers = _peel(cell_indices, num_cells)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                cells = np.zeros(num_cells, np.uint8)
                for peeled, assigned_cells in reversed(layers):
                    other_cells_xor = np.bitwise_xor.reduce(
                        cells[cell_indices[:, peeled]]
                    )
                    cells[assigned_cells] = fingerprints[peeled] ^ other_cells_xor
                return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        cells = np.frombuffer(self.cells, np.uint8)
        cell_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(cells)
        )
        return np.bitwise_xor.reduce(cells[cell_indices]) == fingerprints


def _hash_keys(
    keys, seed: int, segment_length: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    first_hash = mix64(keys.view(np.uint64) ^ mix64(np.array([seed], np.uint64)))
    second_hash = mix64(first_hash).view(np.int64)
    first_cell = (
        first_hash % np.uint64(num_cells - (ARITY - 1) * segment_length)
    ).view(np.int64)
    second_cell = (first_cell + segment_length) ^ (
        second_hash >> 8 & segment_length - 1
    )
    third_cell = (first_cell + 2 * segment_length) ^ (
        second_hash >> 32 & segment_length - 1
    )
    return np.array(
        [first_cell, second_cell, third_cell], np.int32
    ), second_hash.astype(np.uint8)


def _peel(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton cells, returning each layer's key indices and those cells."""
    key_counts = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    for cells in cell_indices:
        np.add.at(key_index_sums, cells, np.arange(len(cells)))
    layers = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled, singleton_cells[first_indices]))
        affected_cells = cell_indices[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, ARITY))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return layers
