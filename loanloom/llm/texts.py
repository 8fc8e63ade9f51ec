"""Executor-side text utilities: batch whole documents into bounded chunks and split them into words.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Expensive work runs once per distinct word in a chunk and is mapped back by index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from loanloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    count_unique,
)

CHUNK_BYTES = 2**21

# Use the seed of Spark's xxhash64 so that hashes computed in Python match those computed in SQL.
HASH_SEED = 42


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``CHUNK_BYTES``, unless the session already sets a limit.

    Both the JVM and Python buffer several times the maximum batch size, which defaults to 64 MB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 2 * CHUNK_BYTES)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def chunk_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, end) for start, end in pairwise(run_offsets(starts // CHUNK_BYTES))
    )


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks based on the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_ranges(batch["text"])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column="text"
) -> Column:
    """Apply ``func`` to the sanitized text ``column`` as an Arrow UDF, one chunk at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[row_slice])
            for texts in batches
            for row_slice in chunk_ranges(texts)
        )

    return arrow_udf(apply, return_type)(sanitize_text(column))


def to_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a Python ``bytes`` object."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one flat byte array, along with per-text offsets."""
    binary = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary) + 1, 4 * binary.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a Spark-compatible ``xxhash64`` for each text."""
    digests = map(xxhash.xxh64_intdigest, to_bytes(texts), repeat(HASH_SEED))
    return np.fromiter(digests, np.uint64, len(texts)).view(np.int64)


def byte_class_ratios(texts: pa.Array, classes: Sequence[bytes]) -> np.ndarray:
    """Return the fraction of each text's bytes that falls in each byte class."""
    byte_to_class = np.full(256, len(classes), np.uint8)
    for class_id, class_bytes in enumerate(classes):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = flatten_bytes(texts)
    class_ids = byte_to_class[data]
    positions = np.flatnonzero(class_ids < len(classes))
    flat_indices = (
        offsets_to_row_indices(np.searchsorted(positions, offsets)) * len(classes)
        + class_ids[positions]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * len(classes)).reshape(
        len(texts), -1
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split ``texts`` on ASCII whitespace and dictionary-encode the words."""
        return cls.from_parts(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_parts(cls, parts: pa.ListArray) -> EncodedWords:
        """Dictionary-encode pre-split texts, dropping empty strings."""
        words = parts.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = pc.dictionary_encode(
            words if is_nonempty.all() else words.filter(is_nonempty)
        )
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def bags(
        self, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a bag of words for each text as ``(keys, counts, offsets)``.

        ``keys`` optionally maps each distinct word to an integer below 2**32 to count by instead.
        """
        word_keys = self.codes if keys is None else keys[self.codes]
        packed, counts = count_unique(
            offsets_to_row_indices(self.offsets) << 32 | word_keys
        )
        offsets = np.searchsorted(packed, np.arange(len(self.offsets)) << 32)
        return packed & 0xFFFFFFFF, counts, offsets
