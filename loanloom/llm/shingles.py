"""Word shingling, and a prefilter that identifies documents that cannot have a near-duplicate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from loanloom.grouping import compute_num_partitions
from loanloom.llm.arrays import mix64, lengths_to_offsets, run_offsets
from loanloom.llm.texts import EncodedWords, iter_chunks, hash_texts
from loanloom.llm.transport import encode_blobs, decode_blobs

# Minimum and maximum bytes of text per shard. A task compares one shard's shingles at a time.
SHARD_TEXT_BYTES = (2**20, 2**25)
# Number of witnesses (sampled shingles) a task buffers before partitioning them into shards.
BLOCK_WITNESSES = 2**20

# Partial statistics that a task computes for the rows of one key.
SHINGLE_STATS_DTYPE = np.dtype(
    [("key", "<i8"), ("rows", "<i4"), ("n_shingles", "<i4"), ("witnesses", "<i4")]
)


@dataclass(frozen=True)
class SimilarityParams:
    """Near-duplicate criteria: shingle width in ``words`` and minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def links(self, overlap, size, other_size):
        """Return whether two sets with the given sizes and ``overlap`` meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or
    none if it has no words.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    # Zero-pad each text so short texts fill a shingle and no shingle spans two texts.
    padded_hashes = np.insert(
        hash_texts(words.distinct).view(np.uint64)[words.codes],
        np.repeat(words.offsets[1:], width),
        0,
    )
    window_hashes = padded_hashes[:-width]
    for step in range(1, width):
        window_hashes = mix64(window_hashes) + padded_hashes[step : step - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    shingles = window_hashes[
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
    ].view(np.int64)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def encode_shingles(shingles: np.ndarray, num_shards: int) -> np.ndarray:
    """Encode each shingle as a shard ID (high 32 bits) and a truncated hash (low 32 bits)."""
    return (shingles >> 40 & 0xFFFFFF) * num_shards >> 24 << 32 | shingles & 0xFFFFFFFF


def screen(texts_df: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Flag each ``key`` in the output of ``build_keyed_texts`` as ``isolated`` or not.

    An isolated key identifies a single document that provably has no near-duplicate. The returned
    ``n_shingles`` is only meaningful for isolated keys.

    A shingle that occurs once in the corpus cannot be in any intersection, so a document with too
    many such singletons cannot meet the threshold even against the union of all other documents.
    Only a hash-based sample of the shingles (the witnesses) is shuffled, truncated as in
    ``encode_shingles``. Sampling and truncation can only undercount singletons, so a document may
    remain a candidate unnecessarily but is never wrongly marked as isolated.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = compute_num_partitions(
        texts_df.sparkSession, total_bytes, *SHARD_TEXT_BYTES
    )

    def partition_witnesses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stats, witnesses in _iter_witness_blocks(batches, similarity):
            yield _partition_by_witness(stats, witnesses, num_shards)
            stats["witnesses"] = 0
            yield _partition_by_key(_sum_stats_by_key(stats), num_shards)

    def count_singletons(shard: pa.Table) -> pa.Table:
        return pa.table(
            _partition_by_key(_count_singleton_witnesses(shard), num_shards)
        )

    def aggregate_stats(shard: pa.Table) -> pa.Table:
        totals = _sum_stats_by_key(
            decode_blobs(shard["tallies"], SHINGLE_STATS_DTYPE)[0]
        )
        return pa.table(
            {name: totals[name].astype(np.int64) for name in SHINGLE_STATS_DTYPE.names}
        )

    shuffle_schema = "shard long, tallies binary, codes binary"
    # Witness counts are only valid for single-row keys. A row with a null ID counts as two rows.
    totals_df = (
        texts_df.selectExpr("key", "if(doc_id IS NULL, 2, 1) AS rows", "text")
        .mapInArrow(partition_witnesses, shuffle_schema)
        .groupBy("shard")
        .applyInArrow(count_singletons, shuffle_schema)
        .groupBy("shard")
        .applyInArrow(
            aggregate_stats, "key long, rows long, n_shingles long, witnesses long"
        )
    )
    below_threshold = f"100 * (n_shingles - witnesses) < {similarity.percent} * n_shingles OR n_shingles = 0"
    return totals_df.selectExpr(
        "key", "n_shingles", f"rows = 1 AND ({below_threshold}) AS isolated"
    )


def _iter_witness_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityParams
) -> Iterator[tuple]:
    """Yield blocks of per-row statistics with their witnesses, concatenated in row order."""
    # Sample twice the fraction of singleton shingles needed to prove a document isolated.
    sample_rate = 2 * max(100 - similarity.percent, 1) / 100
    stats, witnesses = [], []
    for batch in iter_chunks(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], similarity.words)
        is_sampled = shingles >> 32 & 0xFF < 256 * sample_rate
        columns = (
            batch["key"],
            batch["rows"],
            np.diff(offsets),
            np.diff(lengths_to_offsets(is_sampled)[offsets]),
        )
        stats.append(np.rec.fromarrays(columns, SHINGLE_STATS_DTYPE))
        witnesses.append(shingles[is_sampled])
        if sum(map(len, witnesses)) >= BLOCK_WITNESSES:
            block = (np.concatenate(stats), np.concatenate(witnesses))
            stats = []
            witnesses = []
            yield block
    if stats:
        yield np.concatenate(stats), np.concatenate(witnesses)


def _sum_stats_by_key(stats: np.ndarray) -> np.ndarray:
    keys, key_indices = np.unique(stats["key"], return_inverse=True)
    sums = (
        np.bincount(key_indices, stats[name]).clip(max=2**31 - 1)
        for name in SHINGLE_STATS_DTYPE.names[1:]
    )
    return np.rec.fromarrays([keys, *sums], SHINGLE_STATS_DTYPE)


def _partition_by_witness(
    row_stats: np.ndarray, witnesses: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Partition a block's witnesses into one row per shard, with their keys run-length encoded."""
    # Two occurrences prove a shingle is shared. Drop the rest so frequent shingles cannot skew a shard.
    order = np.argsort(witnesses)
    keep_mask = np.ones(len(witnesses), bool)
    keep_mask[order[2:]] = witnesses[order[2:]] != witnesses[order[:-2]]

    packed = np.sort(
        encode_shingles(witnesses[keep_mask], num_shards) >> 32 << 32
        | np.flatnonzero(keep_mask)
    )
    shard_ids = packed >> 32
    witness_indices = packed & 0xFFFFFFFF
    row_indices = np.repeat(
        np.arange(len(row_stats), dtype=np.int32), row_stats["witnesses"]
    )[witness_indices]
    shard_offsets = run_offsets(shard_ids)
    row_offsets = run_offsets(shard_ids << 32 | row_indices)
    stats = np.zeros(len(row_offsets) - 1, SHINGLE_STATS_DTYPE)
    stats["key"], stats["witnesses"] = row_stats["key"][
        row_indices[row_offsets[:-1]]
    ], np.diff(row_offsets)
    return pa.record_batch(
        {
            "shard": shard_ids[shard_offsets[:-1]],
            "tallies": encode_blobs(stats, np.searchsorted(row_offsets, shard_offsets)),
            "codes": encode_blobs(
                witnesses.astype(np.uint32)[witness_indices], shard_offsets
            ),
        }
    )


def _count_singleton_witnesses(shard: pa.Table) -> np.ndarray:
    """Return a shard's statistics, counting only witnesses that occur exactly once in the shard."""
    stats = decode_blobs(shard["tallies"], SHINGLE_STATS_DTYPE)[0].copy()
    packed = decode_blobs(shard["codes"], np.uint32)[0].astype(np.uint64) << 32
    packed |= np.repeat(np.arange(len(stats), dtype=np.uint32), stats["witnesses"])
    packed.sort()
    is_boundary = np.ones(len(packed) + 1, bool)
    is_boundary[1:-1] = packed[1:] ^ packed[:-1] > 0xFFFFFFFF
    row_indices = packed.astype(np.uint32)[is_boundary[:-1] & is_boundary[1:]]
    stats["witnesses"] = np.bincount(row_indices, minlength=len(stats))
    return stats[(stats["witnesses"] > 0) | (stats["rows"] > 0)]


def _partition_by_key(stats: np.ndarray, num_shards: int) -> pa.RecordBatch:
    shard_ids = (mix64(stats["key"].astype(np.uint64)) % np.uint64(num_shards)).view(
        np.int64
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_offsets = run_offsets(shard_ids[order])
    return pa.record_batch(
        {
            "shard": shard_ids[order[shard_offsets[:-1]]],
            "tallies": encode_blobs(stats[order], shard_offsets),
            "codes": pa.repeat(b"", len(shard_offsets) - 1),
        }
    )
