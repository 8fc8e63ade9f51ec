"""Serialisation between tasks: arrays as binary values, and rows as size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.arrays import lengths_to_offsets
from loanloom.llm.texts import flatten_bytes

# Rows converted to Python objects at a time, and the output flush threshold in values or bytes.
ROWS_PER_SLICE = 128
BATCH_VALUES = 2**20


def encode_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged numeric array as a binary column, which Spark treats as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_blobs(
    blobs: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_blobs`` into values and offsets."""
    data, byte_offsets = flatten_bytes(blobs.combine_chunks())
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``encode_blobs``, but encode non-negative integers as varints with seven bits per byte."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return encode_blobs(data, byte_offsets[offsets])


def decode_varints(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into values and offsets."""
    data, byte_offsets = flatten_bytes(blobs)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    pending = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(end_positions, byte_offsets)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dictionaries."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield from batch[start : start + ROWS_PER_SLICE].to_pylist()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to an iterator over the rows of each partition."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, Sized) else 8 for value in row.values()
            )
            if buffer_size >= BATCH_VALUES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)
