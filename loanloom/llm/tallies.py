"""Sharded aggregation of sparse counts over many integer-indexed cells, using a few bytes per cell.

Each row holds ``size`` cells of one ``shard`` in ascending order. Cell indices are delta-encoded and
shifted left by one bit, with the low bit set if the count exceeds 1. Only those counts are stored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.arrays import run_offsets
from loanloom.llm.texts import chunk_ranges
from loanloom.llm.transport import encode_varints, decode_varints

SPARSE_COUNTS_SCHEMA = "shard long, size long, gaps binary, counts binary"


def sum_by_cell(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``cells`` and the sum of ``counts`` for each."""
    if not len(cells):
        return cells, counts
    min_cell = cells.min()
    count_bits = int(counts.max()).bit_length()
    if int(cells.max() - min_cell).bit_length() + count_bits < 64:
        # Sorting bit-packed (cell, count) pairs is several times faster than argsort.
        packed = (cells - min_cell) << count_bits | counts
        packed.sort()
        cells = (packed >> count_bits) + min_cell
        counts = packed & 2**count_bits - 1
    else:
        order = np.argsort(cells)
        cells, counts = cells[order], counts[order]
    last_indices = run_offsets(cells)[1:] - 1
    if len(last_indices) == len(cells):
        return cells, counts
    return cells[last_indices], np.diff(
        np.cumsum(counts, out=counts)[last_indices], prepend=0
    )


def encode_sparse_counts(
    cells: np.ndarray, counts: np.ndarray, span: int
) -> pa.RecordBatch:
    """Encode sparse counts as one row per shard, where each shard covers ``span`` cells.

    ``cells`` must be ascending and below 2**62, and ``counts`` must be positive.
    """
    shard_ids = cells // span
    shard_offsets = run_offsets(shard_ids)
    gaps = cells.copy()
    repeated_indices = np.flatnonzero(counts > 1)
    gaps[1:] -= cells[:-1]
    gaps[shard_offsets[:-1]] = cells[shard_offsets[:-1]]
    gaps <<= 1
    gaps |= counts > 1
    return pa.record_batch(
        {
            "shard": shard_ids[shard_offsets[:-1]],
            "size": np.diff(shard_offsets),
            "gaps": encode_varints(gaps, shard_offsets),
            "counts": encode_varints(
                counts[repeated_indices],
                np.searchsorted(repeated_indices, shard_offsets),
            ),
        }
    )


def decode_sparse_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``batch`` into cells and counts, concatenated in row order."""
    gaps, offsets = decode_varints(batch["gaps"])
    counts = np.ones(len(gaps), np.int64)
    counts[np.flatnonzero(gaps.astype(np.uint8) & 1 == 1)] = decode_varints(
        batch["counts"]
    )[0]
    gaps >>= 1
    if len(batch) > 1:
        # Subtract the previous row's last cell from each row's first gap so one cumsum decodes all rows.
        gaps[offsets[1:-1]] -= np.add.reduceat(gaps, offsets[:-1])[:-1]
    return np.cumsum(gaps, out=gaps), counts


def iter_sparse_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the decoded cells and counts of each row."""
    return (
        decode_sparse_counts(batch[i : i + 1])
        for batch in batches
        for i in range(len(batch))
    )


def merge_sparse_counts(counts_df: DataFrame, span: int) -> DataFrame:
    """Merge partial counts into one row per shard, summing the counts for each cell."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        cells = counts = np.zeros(0, np.int64)
        for batch in shard.combine_chunks().to_batches():
            for row_slice in chunk_ranges(batch["gaps"]):
                chunk_cells, chunk_counts = decode_sparse_counts(batch[row_slice])
                cells, counts = sum_by_cell(
                    np.append(cells, chunk_cells), np.append(counts, chunk_counts)
                )
        return pa.table(encode_sparse_counts(cells, counts, span))

    return counts_df.groupBy("shard").applyInArrow(merge_shard, SPARSE_COUNTS_SCHEMA)
