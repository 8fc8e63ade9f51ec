"""Byte-level BPE encoding and decoding, with the same token ids as the tiktoken library.

Each task pre-tokenizes a chunk of texts into pieces and encodes each distinct piece once. Pieces of
similar length are batched into a padded matrix. In every iteration, each row merges its leftmost
lowest-rank pair, the rows are compacted, and only the two pairs adjacent to the merge are looked up
again in a hash table. No shuffle is needed; the vocabulary (a few MB) is serialized with the tasks.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from loanloom.llm.arrays import to_list_array, expand_codes, lengths_to_offsets
from loanloom.llm.texts import EncodedWords, flatten_bytes, apply_text_udf

# Matches contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Used both as matrix padding and as the rank of a pair that cannot be merged.
SENTINEL = np.iinfo(np.int32).max
# Matrix merging is quadratic in the width, so longer pieces use an equivalent heap-based merge.
MATRIX_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)
# Fibonacci hashing: 2**64 divided by the golden ratio spreads keys evenly over the table.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeRankTable:
    """An open-addressing hash table that maps token pairs to merge ranks."""

    def __init__(self, merges: np.ndarray) -> None:
        """Build the table from ``merges``, which has one (left token, right token, rank) row per pair."""
        self.bits = max(4 * len(merges), 2).bit_length()
        self.keys = np.full(2**self.bits, -1, np.int64)
        self.ranks = np.full(2**self.bits, SENTINEL, np.int32)
        keys = merges[:, 0] << 32 | merges[:, 1]
        ranks = merges[:, 2]
        slots = self._home(keys)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % 2**self.bits

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``SENTINEL`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        stored_keys = self.keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % 2**self.bits
            stored_keys = self.keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self.ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        """Return the ranks keyed by ``left << 32 | right``, for single-pair lookups."""
        is_occupied = self.keys >= 0
        return dict(
            zip(self.keys[is_occupied].tolist(), self.ranks[is_occupied].tolist())
        )


def merge_rows(tokens: np.ndarray, rank_table: MergeRankTable) -> np.ndarray:
    """Apply BPE merges to each row of a padded matrix until none remain; the result is also padded."""
    result = np.full_like(tokens, SENTINEL)
    active_rows = np.arange(len(tokens))
    tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=SENTINEL)
    ranks = rank_table.rank(tokens[:, :-1], tokens[:, 1:])
    while len(active_rows):
        merge_pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(active_rows)), merge_pos]
        can_merge = merged_ids != SENTINEL
        result[active_rows[~can_merge], : tokens.shape[1] - 2] = tokens[
            ~can_merge, 1:-1
        ]
        active_rows, tokens, ranks, merge_pos, merged_ids = (
            a[can_merge] for a in (active_rows, tokens, ranks, merge_pos, merged_ids)
        )

        prefix_mask = np.arange(tokens.shape[1] - 1) <= merge_pos[:, None]
        tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_indices = np.arange(len(active_rows))
        tokens[row_indices, merge_pos] = merged_ids
        ranks[row_indices, merge_pos - 1] = rank_table.rank(
            tokens[row_indices, merge_pos - 1], merged_ids
        )
        ranks[row_indices, merge_pos] = rank_table.rank(
            merged_ids, tokens[row_indices, merge_pos + 1]
        )
    return result


def merge_long_row(row: np.ndarray, ranks: Mapping[int, int]) -> list[int]:
    """Apply the same merges as ``merge_rows`` to one row in O(n log n); ``SENTINEL`` fills the gaps."""
    tokens = [SENTINEL, *row.tolist(), SENTINEL]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))

    def get_pair_rank(pos: int) -> int:
        return ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], SENTINEL)

    heap = sorted((get_pair_rank(pos), pos) for pos in range(1, len(row)))
    while heap and heap[0][0] != SENTINEL:
        merged_id, pos = heapq.heappop(heap)
        if get_pair_rank(pos) == merged_id:
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = merged_id, SENTINEL
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            heapq.heappush(heap, (get_pair_rank(pos), pos))
            heapq.heappush(heap, (get_pair_rank(prev_pos[pos]), prev_pos[pos]))
    return tokens[1:-1]


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer that converts text columns to token ids and back.

    Null texts and null lists are treated as empty. Special tokens are encoded as ordinary text. Rows
    are processed independently, so duplicates, empty tables and extra columns need no special handling.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        """``ranks`` must contain all 256 single-byte tokens; a token's rank is also its id."""
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = MergeRankTable(np.array(merges, np.int64).reshape(-1, 3))

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> ByteBpeTokenizer:
        """Load a rank file, which has a base64-encoded token and its rank on each line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode each text as token ids, without truncation."""
        return apply_text_udf(self.encode_texts, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode each list of token ids to bytes; null if it contains a null or unknown id."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode each text in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_lists(ids)], ["ids", "decoded"]
            )

        return apply_text_udf(encode_and_decode, "ids array<int>, decoded binary", text)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode one chunk of non-null texts as token ids."""
        pieces_per_text = [
            self.pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = EncodedWords.from_parts(
            pa.array(pieces_per_text, pa.list_(pa.string()))
        )
        return expand_codes(
            self._encode_pieces(pieces.distinct), pieces.codes, pieces.offsets
        )

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """Decode one batch of token id lists to bytes; see ``decode``."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(to_list_array(self.tokens.take(masked_ids), offsets), b"")

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces starting from one token per byte; merges leave ``SENTINEL`` in freed slots."""
        byte_values, offsets = flatten_bytes(pieces)
        token_ids = self.byte_ids[byte_values]
        lengths = np.diff(offsets)

        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens)
            .fill_null(SENTINEL)
            .to_numpy()
        )
        in_vocab = vocab_ids != SENTINEL
        token_ids[np.repeat(in_vocab, lengths)] = SENTINEL
        token_ids[offsets[:-1][in_vocab]] = vocab_ids[in_vocab]

        buckets = np.where(in_vocab, -1, np.searchsorted(MATRIX_WIDTHS, lengths))
        for bucket, width in enumerate(MATRIX_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)[:, None]
            valid_mask = np.arange(width) < lengths[piece_indices]
            positions = (offsets[piece_indices] + np.arange(width))[valid_mask]
            matrix = np.full(valid_mask.shape, SENTINEL, np.int32)
            matrix[valid_mask] = token_ids[positions]
            token_ids[positions] = merge_rows(matrix, self.pairs)[valid_mask]

        long_piece_indices = np.flatnonzero(buckets == len(MATRIX_WIDTHS))
        ranks = self.pairs.as_dict() if len(long_piece_indices) else {}
        for start, end in zip(
            offsets[long_piece_indices], offsets[long_piece_indices + 1]
        ):
            token_ids[start:end] = merge_long_row(token_ids[start:end], ranks)

        return to_list_array(
            token_ids[token_ids != SENTINEL],
            lengths_to_offsets(token_ids != SENTINEL)[offsets],
        )
