"""Pack documents into training sequences with best-fit decreasing bin packing.

A document longer than a sequence is first split into full-length pieces and a remainder; other
documents are never split. Pieces are hash-partitioned into shards of bounded size, so every shard
has the corpus's length distribution. Each shard assigns its pieces, longest first, to the open
sequence with the tightest fit, found with a segment tree over remaining capacity.
"""

import math
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanloom.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from loanloom.llm.texts import iter_chunks, sanitize_text
from loanloom.llm.token_ids import TokenEncoder
from loanloom.sources.scratch import stored

SEQUENCE_TOKENS = 4096
# Compared with a single global packing, each shard wastes about one extra partly filled sequence.
PIECES_PER_SHARD = 2**13

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class CapacitySegmentTree:
    """Index of sequences by remaining capacity; each node counts the sequences in its range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._waiting: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, remaining: int) -> None:
        """Record that ``sequence_id`` has capacity for ``remaining`` more tokens."""
        self._waiting[remaining].append(sequence_id)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` as (id, remaining capacity), or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._waiting[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Pack pieces in the given order and return the sequence id and offset of each."""
    open_sequences = CapacitySegmentTree(capacity)
    n_sequences = 0
    placements = []
    for length in lengths:
        sequence_id, remaining = open_sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences += sequence_id == n_sequences
        placements.append((sequence_id, capacity - remaining))
        if remaining > length:
            open_sequences.add(sequence_id, remaining - length)
    return placements


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Each piece has the columns in ``PIECE_SCHEMA``, plus ``ids`` if ``with_ids`` is set. The checksum
    covers the ids as little-endian 32-bit integers. A null or empty text yields only ``eos_id``. Every
    row is a document, even with a null or duplicate ``doc_id``, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in iter_chunks(batches):
            encoder = encoder or TokenEncoder(tokenizer_json)
            ids, offsets = from_list_array(encoder(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            first_piece = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_row_indices(first_piece)
            starts = (np.arange(len(doc_indices)) - first_piece[doc_indices]) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            pieces = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
                ],
                "doc_tokens": doc_lengths[doc_indices],
            }
            yield pa.record_batch(
                pieces
                | ({"ids": to_list_array(ids, piece_offsets)} if with_ids else {})
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        split_documents, PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Sequence ids are unique but not consecutive. Pieces of equal length are packed in document
    order. Empty input produces no rows.

    Each shard is loaded fully into memory, so it gets only the columns in ``PIECE_SCHEMA``. Other
    columns, such as ``ids``, are streamed through a join with the resulting placements.
    """
    columns = pieces.columns
    metadata_cols = [
        name for name in columns if name in StructType.fromDDL(PIECE_SCHEMA).names
    ]
    pieces = stored(
        pieces.withColumn("_piece", monotonically_increasing_id()), "pieces"
    )
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    tie_breakers = "doc_id", "start", "ids_crc32", "_piece"
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in tie_breakers),
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        local_ids, offsets = np.array(
            pack_best_fit(shard["length"].to_pylist(), capacity)
        ).T
        sequence_ids = pa.array(local_ids * n_shards + shard["shard"][0].as_py())
        assigned = shard.drop_columns("shard").append_column(
            "sequence_id", sequence_ids
        )
        return assigned.append_column("offset", pa.array(offsets))

    metadata = pieces.select(*metadata_cols, "_piece")
    schema = f"{metadata.schema.toDDL()}, sequence_id long, offset long"
    sharded = metadata.withColumn("shard", pmod(xxhash64("_piece"), n_shards))
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    if metadata_cols != columns:
        packed = pieces.join(packed.drop(*metadata_cols).hint("shuffle_hash"), "_piece")
    return packed.drop("_piece")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity=SEQUENCE_TOKENS
) -> DataFrame:
    """Return each ``sequence_id`` with its padded ``ids`` and piece ``lengths`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    grouped = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    padding = f"array_repeat({pad_id}, int({capacity} - n_tokens))"
    return grouped.selectExpr(
        "sequence_id",
        f"concat(flatten(pieces.ids), {padding}) AS ids",
        "pieces.length AS lengths",
    )
