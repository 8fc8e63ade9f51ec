"""Build the token-group matrix: group similar documents and index which groups contain each token."""

from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, xxhash64

from loanloom.grouping import compute_num_partitions
from loanloom.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    run_offsets,
    count_unique,
)
from loanloom.llm.shingles import (
    SimilarityParams,
    compute_shingle_sets,
    encode_shingles,
)
from loanloom.llm.texts import iter_chunks
from loanloom.llm.token_groups import (
    PACKED_GROUP_SCHEMA,
    PROBES_SCHEMA,
    TokenGroup,
    split_into_components,
)
from loanloom.llm.transport import (
    ddl_to_arrow_schema,
    encode_blobs,
    decode_blobs,
    map_rows,
    iter_rows,
)

# A block is flushed once it reaches any of these limits: distinct sets, shingle bytes or documents.
BLOCK_SETS = 256
BLOCK_BYTES = 2**21
BLOCK_ROWS = 2**14
# Groups are shuffled in bundles of about this many bytes.
BUNDLE_BYTES = 2**22
# Minimum and maximum tokens per shard. A task counts one shard at a time.
SHARD_TOKENS = (2**17, 2**20)

MEMBER_TYPE = "struct<doc_id long, text_hash long, n_shingles long, member int>"
GROUP_SCHEMA = f"""group long, bundle long, members array<{MEMBER_TYPE}>, copies array<long>, links array<long>,
    n_tokens long, {PACKED_GROUP_SCHEMA}"""
MATRIX_SCHEMA = (
    f"group long, copies array<long>, {PACKED_GROUP_SCHEMA}, {PROBES_SCHEMA}"
)


def build_groups(
    texts_df: DataFrame, similarity: SimilarityParams, max_sets: int = BLOCK_SETS
) -> DataFrame:
    """Group similar documents from ``build_keyed_texts`` into ``GROUP_SCHEMA`` rows.

    Group and bundle IDs are only stable once the result is materialized.

    Sorting by the smallest shingle hashes co-locates similar sets, and the sort's balanced range
    partitioning spreads very large clusters across tasks. Sets with the same minimum hash are split
    into bounded blocks, and each block into connected components (the groups). Identical sets are
    deduplicated into one ``member`` with a count of ``copies``, and ``links`` counts each member's
    matches within its group.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            shingles = encode_blobs(
                *compute_shingle_sets(batch["text"], similarity.words)
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    def build_partition_groups(rows: Iterator[dict]) -> Iterator[dict]:
        base_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        groups = (
            group
            for block in _iter_blocks(rows, max_sets)
            for group in _split_block(block, similarity)
        )
        for group_id, group in zip(count(base_id), groups):
            yield group | {
                "group": group_id,
                "bundle": base_id + total_bytes // BUNDLE_BYTES,
            }
            total_bytes += len(group["tokens"]) + len(group["bits"])

    docs_df = texts_df.select("doc_id", "text_hash", "text")
    docs_df = docs_df.mapInArrow(
        compute_shingles, "doc_id long, text_hash long, shingles binary"
    )
    sorted_df = docs_df.orderBy(
        substring("shingles", 1, 32), xxhash64("shingles"), "doc_id"
    )
    return map_rows(sorted_df, build_partition_groups, GROUP_SCHEMA)


def _iter_blocks(
    rows: Iterator[dict], max_sets: int
) -> Iterator[dict[bytes, list[dict]]]:
    """Yield blocks of documents keyed by shingle set. A document with no shingles gets its own block."""
    for min_hash, bucket_rows in groupby(rows, lambda row: row["shingles"][:8]):
        block, num_bytes, num_docs = {}, 0, 0
        for row in bucket_rows:
            shingles = row.pop("shingles")
            num_bytes += 0 if shingles in block else len(shingles)
            num_docs += 1
            block.setdefault(shingles, []).append(row)
            if (
                not min_hash
                or len(block) >= max_sets
                or num_bytes >= BLOCK_BYTES
                or num_docs >= BLOCK_ROWS
            ):
                yield block
                block, num_bytes, num_docs = {}, 0, 0
        if block:
            yield block


def _split_block(
    block: dict[bytes, list[dict]], similarity: SimilarityParams
) -> Iterator[dict]:
    token_sets = [np.frombuffer(shingles, np.int64) for shingles in block]
    documents = list(block.values())
    for component, adjacency in split_into_components(token_sets, similarity):
        group = TokenGroup.of([token_sets[set_index] for set_index in component])
        copies = np.array([len(documents[set_index]) for set_index in component])
        members = [
            document
            | {"n_shingles": len(token_sets[set_index]), "member": member_index}
            for member_index, set_index in enumerate(component)
            for document in documents[set_index]
        ]
        counts = {
            "copies": copies,
            "links": adjacency @ copies - 1,
            "n_tokens": len(group.union),
        }
        yield {"members": members, **counts, **group.packed()}


def build_matrix(groups_df: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return groups that could match another group, with their probes, as ``MATRIX_SCHEMA`` rows.

    ``groups_df`` must be materialized. Tokens that occur in only one group are pruned from its union.
    """
    num_tokens = groups_df.agg(F.sum("n_tokens")).first()[0] or 0
    num_shards = compute_num_partitions(
        groups_df.sparkSession, num_tokens, *SHARD_TOKENS
    )
    schema = ddl_to_arrow_schema(MATRIX_SCHEMA)

    def build_matrix_rows(bundle: pa.Table, token_counts: pa.Table) -> pa.Table:
        codes, offsets = decode_blobs(token_counts["codes"], np.uint32)
        codes = (
            np.repeat(token_counts["shard"].to_numpy(), np.diff(offsets)) << 32 | codes
        )
        order = np.argsort(codes)
        codes = codes[order]
        counts = decode_blobs(token_counts["counts"], np.int64)[0][order]
        matrix_rows = []
        for row in iter_rows(bundle.to_batches()):
            group = TokenGroup.unpack(row)
            indices = find_sorted_indices(
                codes, encode_shingles(group.union, num_shards)
            )
            group = group.narrowed(indices >= 0)
            if 100 * len(group.union) >= similarity.percent * group.sizes.min() > 0:
                probes = group.probes(counts[indices[indices >= 0]], similarity)
                matrix_rows.append(row | group.packed() | probes)
        return pa.Table.from_pylist(matrix_rows, schema)

    bundles = groups_df.select(
        "bundle", "group", "copies", "tokens", "bits", "sizes"
    ).groupBy("bundle")
    shared_tokens = _find_shared_tokens(groups_df, num_shards).groupBy("bundle")
    return bundles.cogroup(shared_tokens).applyInArrow(build_matrix_rows, MATRIX_SCHEMA)


def _find_shared_tokens(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the codes and group counts of tokens found in multiple groups, per bundle and shard.

    Counts are pre-aggregated per bundle to limit skew, so no task receives an entry for every group
    that contains a frequent token.
    """

    def partition_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bundle_id, rows in groupby(iter_rows(batches), lambda row: row["bundle"]):
            tokens = np.frombuffer(b"".join(row["tokens"] for row in rows), np.int64)
            codes, counts = count_unique(encode_shingles(tokens, num_shards))
            shard_offsets = run_offsets(codes >> 32)
            yield pa.record_batch(
                {
                    "shard": codes[shard_offsets[:-1]] >> 32,
                    "bundle": np.full(len(shard_offsets) - 1, bundle_id),
                    "codes": encode_blobs(codes.astype(np.uint32), shard_offsets),
                    "counts": encode_blobs(counts, shard_offsets),
                }
            )

    def aggregate_token_counts(shard: pa.Table) -> pa.Table:
        codes, offsets = decode_blobs(shard["codes"], np.uint32)
        _, indices = np.unique(codes, return_inverse=True)
        totals = np.bincount(
            indices, decode_blobs(shard["counts"], np.int64)[0]
        ).astype(np.int64)[indices]
        shared_offsets = lengths_to_offsets(totals > 1)[offsets]
        encoded_columns = [
            encode_blobs(values[totals > 1], shared_offsets)
            for values in (codes, totals)
        ]
        shared_tokens = pa.table(
            [shard["shard"], shard["bundle"], *encoded_columns], shard.column_names
        )
        return shared_tokens.filter(np.diff(shared_offsets) > 0)

    shuffle_schema = "shard long, bundle long, codes binary, counts binary"
    partial_counts_df = groups_df.select("bundle", "tokens").mapInArrow(
        partition_token_counts, shuffle_schema
    )
    return partial_counts_df.groupBy("shard").applyInArrow(
        aggregate_token_counts, shuffle_schema
    )
