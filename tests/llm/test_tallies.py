"""Test sparse count encoding and aggregation against reference counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.tallies import (
    merge_sparse_counts,
    encode_sparse_counts,
    iter_sparse_counts,
    decode_sparse_counts,
    sum_by_cell,
)
from loanloom.llm.transport import encode_varints, decode_varints
from loanloom.llm.word_classes import PAIRS_PER_SHARD, BigramIndexer


@pytest.mark.parametrize(
    "values", [[], [0], [2**bits - delta for bits in range(63) for delta in (0, 1)]]
)
def test_varints_of_every_length_round_trip_with_row_offsets(values):
    size = len(values)
    blobs = encode_varints(
        np.array([300, *values], np.int64), np.array([0, 1, 1, size + 1, size + 1])
    )
    decoded, offsets = decode_varints(blobs[1:])
    assert (decoded.tolist(), offsets.tolist()) == (values, [0, 0, size, size])


@pytest.mark.parametrize("size", [0, 1, 40])
def test_large_cell_indices_and_counts_round_trip(size):
    cells = 2**62 - 7 * np.arange(size, 0, -1)
    counts = 3 ** np.arange(size)
    decoded = decode_sparse_counts(encode_sparse_counts(cells, counts, span=10))
    assert [array.tolist() for array in decoded] == [cells.tolist(), counts.tolist()]


@pytest.mark.parametrize("bits", [2, 52, 53, 54, 62])
def test_sum_by_cell_handles_wide_index_ranges(bits):
    low, high = 2**62 - 2**bits, 2**62 - 1
    actual = sum_by_cell(
        np.array([high, low, high, low + 1, low]), np.array([1023, 1, 1023, 5, 2])
    )
    assert [array.tolist() for array in actual] == [[low, low + 1, high], [3, 5, 2046]]


def test_skewed_bigrams_are_counted_in_balanced_shards(spark, monkeypatch):
    monkeypatch.setattr("loanloom.llm.texts.CHUNK_BYTES", 200)
    texts = np.random.default_rng(1).integers(0, 500, (6, 2000))
    texts[:, ::2] = 17
    indexer = BigramIndexer(n_words=500, n_tokens=6 * PAIRS_PER_SHARD)
    partial_counts = pa.Table.from_batches(
        [indexer.tallies(text[:-1], text[1:]) for text in texts]
    )
    totals = merge_sparse_counts(
        spark.createDataFrame(partial_counts), indexer.span
    ).toArrow()
    actual = [
        row
        for cells, counts in iter_sparse_counts(totals.to_batches())
        for row in zip(*indexer.words(cells), counts)
    ]
    expected = Counter(bigram for text in texts for bigram in zip(text, text[1:]))
    assert sorted(actual) == sorted(
        (*bigram, count) for bigram, count in expected.items()
    )
    assert len(totals) == 7 and max(totals["size"].to_pylist()) < len(expected) / 6
