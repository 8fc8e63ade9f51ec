"""Exact deduplication of a corpus that grows by immutable snapshots.

Texts are equal if they are identical after ASCII lower-casing; null is treated as empty. A sealed
snapshot stores an exact bucket for each 64-bit digest, and a binary fuse filter per shard of
digests. The digests of a new batch are probed against the filters, and only the positives are joined
to the buckets. Duplicates within the batch are grouped separately. Only texts that either step flags
as candidates are fetched, and a byte comparison confirms the duplicates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from loanloom.llm.arrays import lengths_to_offsets
from loanloom.llm.fuse_filter import FuseFilter
from loanloom.llm.survivors import drop_rejected, filter_by_keys, build_keyed_texts
from loanloom.llm.texts import to_bytes, iter_chunks
from loanloom.operators.joins import salt_column, prefiltered_join
from loanloom.sources.folders import Folder
from loanloom.sources.scratch import stored, materialize_result

# Target number of digests per filter. Each filter is built or probed by a single task.
SHARD_DIGESTS = 2**19
FILTER = "shard long, shards long, seed long, segment_length long, cells binary"
PART = "bytes binary, rows array<struct<doc_id long, text_hash long>>, seen boolean"

VERDICT = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents with its persisted digest buckets and fuse filters."""

    docs: DataFrame
    buckets: DataFrame
    filters: DataFrame

    @classmethod
    def seal(
        cls, docs: DataFrame, folder: Folder, shard_digests=SHARD_DIGESTS
    ) -> Snapshot:
        """Write the index of ``docs`` to ``folder``, which must not already contain a snapshot."""
        build_bucket_table(build_digest_table(docs)).write.parquet(
            (folder / "buckets").path
        )
        filters = build_filters((folder / "buckets").read(), shard_digests)
        filters.write.parquet((folder / "filters").path)
        return cls.open(docs, folder)

    @classmethod
    def open(cls, docs: DataFrame, folder: Folder) -> Snapshot:
        """Load the snapshot of ``docs`` that ``seal`` wrote to ``folder``."""
        return cls(docs, (folder / "buckets").read(), (folder / "filters").read(FILTER))

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct ``digests`` to those in the snapshot, with a false positive rate of 1/256."""

        def probe_shard(incoming: pa.Table, filters: pa.Table) -> pa.Table:
            if not len(filters) or not len(incoming):
                return pa.table({"digest": pa.array([], pa.int64())})
            fuse_filter = FuseFilter(
                **filters.drop_columns(["shard", "shards"]).to_pylist()[0]
            )
            return incoming.select(["digest"]).filter(
                fuse_filter.may_contain(incoming["digest"].to_numpy())
            )

        (num_shards,) = self.filters.select("shards").first() or (1,)
        incoming = digests.select("digest", pmod("digest", num_shards).alias("shard"))
        cogrouped = incoming.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return cogrouped.applyInArrow(probe_shard, "digest long")

    def matching_buckets(self, digests: DataFrame) -> DataFrame:
        """Return the snapshot's buckets for ``digests``, looking up only those that pass ``screen``."""
        return prefiltered_join(
            self.buckets, stored(self.screen(digests), "positives"), "digest", "semi"
        )


def _to_lowercase_bytes(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts).cast(pa.binary())


def checksums(texts: pa.Array) -> list[bytes]:
    """Return the SHA-256 of each text after ASCII lower-casing."""
    return [
        hashlib.sha256(text).digest() for text in to_bytes(_to_lowercase_bytes(texts))
    ]


def build_digest_table(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``sha256`` and ``digest`` (the first 8 bytes of ``sha256``)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            hashes = checksums(batch["text"])
            hash_columns = {
                "digest": np.frombuffer(b"".join(hashes), "<i8")[::4],
                "sha256": hashes,
            }
            yield pa.record_batch(
                {"key": batch["key"], "doc_id": batch["doc_id"], **hash_columns}
            )

    texts = build_keyed_texts(docs).select("key", "doc_id", "text")
    return texts.mapInArrow(
        hash_batches, "key long, doc_id long, digest long, sha256 binary"
    )


def build_bucket_table(digests: DataFrame, batches: int = 1) -> DataFrame:
    """Return the row count (``rows``) and one ``key`` per ``batch``, ``digest`` and ``sha256``.

    Rows are hash-partitioned by key into ``batches`` batches.
    """
    grouped = digests.groupBy(
        pmod(xxhash64("key"), batches).alias("batch"), "digest", "sha256"
    )
    return grouped.agg(count("*").alias("rows"), F.max("key").alias("key"))


def build_filters(buckets: DataFrame, shard_digests: int = SHARD_DIGESTS) -> DataFrame:
    """Build one fuse filter per non-empty shard of digests, as rows with the ``FILTER`` schema."""
    num_shards = max(math.ceil(buckets.count() / shard_digests), 1)

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(shard["digest"].to_numpy())
        shard_metadata = {"shard": shard["shard"][0].as_py(), "shards": num_shards}
        return pa.Table.from_pylist([shard_metadata | asdict(fuse_filter)])

    sharded_digests = buckets.select(
        "digest", pmod("digest", num_shards).alias("shard")
    )
    return sharded_digests.groupBy("shard").applyInArrow(build_shard_filter, FILTER)


def _group_duplicates_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the ``PART`` schema for each distinct text in a chunk."""
    for batch in iter_chunks(batches):
        encoded = pc.dictionary_encode(_to_lowercase_bytes(batch["text"]))
        is_existing = np.asarray(batch["earlier"])
        codes = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        order = np.flatnonzero(~is_existing)[np.argsort(codes[~is_existing])]
        rows = batch.select(["doc_id", "text_hash"]).take(order).to_struct_array()
        groups = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(codes[order], minlength=num_distinct)), rows
        )
        seen = np.bincount(codes[is_existing], minlength=num_distinct) > 0
        yield pa.record_batch(
            {"bytes": encoded.dictionary, "rows": groups, "seen": seen}
        )


def _compare_bytes(texts: DataFrame) -> DataFrame:
    """Group ``build_keyed_texts`` rows by their bytes and return each row's deduplication result.

    Rows flagged ``earlier`` only mark their group as seen before. Equal texts in a chunk are
    pre-aggregated into a partial group that holds their short list of rows. One text per partial
    group is shuffled and aggregated, first by salt and then globally, so no task receives a whole
    group even if all its rows share one ID.
    """
    partial_groups = texts.drop("key").mapInArrow(_group_duplicates_in_chunks, PART)
    part_columns = {
        "rows": sort_array("rows", asc=False),
        "part": monotonically_increasing_id(),
    }
    partial_groups = stored(partial_groups.withColumns(part_columns), "text-parts")
    salted = partial_groups.groupBy("bytes", salt_column(partial_groups, "part")).agg(
        collect_list("part").alias("parts"),
        expr("max(struct(get(rows, 0) AS row, part)) AS last"),
        expr("sum(size(rows)) AS size"),
        F.max("seen").alias("seen"),
    )
    text_window = Window.partitionBy("bytes")
    totals = salted.select(
        "parts",
        F.max("last").over(text_window).alias("keeper"),
        F.sum("size").over(text_window).alias("group_size"),
        F.max("seen").over(text_window).alias("seen_before"),
        sha2("bytes", 256).alias("text_sha256"),
    ).selectExpr("explode(parts) AS part", "* EXCEPT (parts)")
    rows = partial_groups.select("part", "rows").join(totals, "part")
    return rows.selectExpr("*", "posexplode(rows) AS (place, row)").selectExpr(
        *("row.doc_id", "keeper.row.doc_id AS keep_id", "group_size"),
        *(
            "place = 0 AND part = keeper.part AS kept",
            "text_sha256",
            "seen_before",
            "row.text_hash",
        ),
    )


def _resolve_duplicates(
    docs: DataFrame,
    digests: DataFrame,
    buckets: DataFrame,
    matches: Sequence[DataFrame],
    existing_texts: Sequence[DataFrame] = (),
) -> DataFrame:
    """Keep rows in singleton buckets that are absent from ``matches``; compare the rest by bytes."""
    texts = build_keyed_texts(docs)
    singletons = buckets.filter("rows = 1")
    for match in matches:
        singletons = singletons.join(match.select("digest"), "digest", "anti")
    keys = digests.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    screened = keys.join(singletons.select("key", "sha256"), "key", "left")
    screened = stored(
        screened.selectExpr("*", "rows > 1 OR sha256 IS NULL AS suspect"), "screened"
    )

    candidates = filter_by_keys(texts, screened.filter("suspect")).withColumn(
        "earlier", lit(False)
    )
    flagged_existing = (df.withColumn("earlier", lit(True)) for df in existing_texts)
    unique_rows = screened.filter("NOT suspect").selectExpr(
        *("doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept"),
        *("lower(hex(sha256)) AS text_sha256", "false AS seen_before"),
    )
    compared = _compare_bytes(reduce(DataFrame.union, flagged_existing, candidates))
    return compared.unionByName(unique_rows, allowMissingColumns=True)


def find_incremental_duplicates(
    batch: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the ``find_exact_duplicates`` output for a new batch, plus a ``seen_before`` flag.

    The flag is true if any snapshot contains the text. Rows that are kept and were not seen before
    are new to the corpus.
    """

    def find_duplicates() -> DataFrame:
        digests = stored(build_digest_table(batch), "digests")
        incoming = stored(build_bucket_table(digests), "buckets")
        matches = [
            stored(snapshot.matching_buckets(incoming), "matches")
            for snapshot in snapshots
        ]
        existing_texts = [
            filter_by_keys(build_keyed_texts(s.docs), matched)
            for s, matched in zip(snapshots, matches)
        ]
        return _resolve_duplicates(
            batch, digests, incoming, matches, existing_texts
        ).select(*VERDICT, "seen_before")

    return materialize_result(find_duplicates, "exact-copies")


def _find_duplicates_in_batches(
    docs: DataFrame, batches: int = 2, shard_digests=SHARD_DIGESTS
) -> DataFrame:
    digests = stored(build_digest_table(docs), "digests")
    buckets = stored(build_bucket_table(digests, batches), "buckets")
    matches = []
    for batch_id in range(batches - 1):
        current_buckets = buckets.filter(f"batch = {batch_id}")
        later_buckets = buckets.filter(f"batch > {batch_id}")
        snapshot = Snapshot(
            docs,
            current_buckets,
            stored(build_filters(current_buckets, shard_digests), "filters"),
        )
        matches.append(snapshot.matching_buckets(later_buckets))
    return _resolve_duplicates(docs, digests, buckets, matches)


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, shard_digests=SHARD_DIGESTS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The corpus is split into ``batches`` batches, each acting as a snapshot for the later ones; the
    batch count does not affect the result. Each duplicate group keeps exactly one row, the one with
    the largest ``doc_id``. Null IDs sort lowest, repeated rows are all counted, other columns are
    ignored, and empty input gives empty output.
    """
    return materialize_result(
        lambda: _find_duplicates_in_batches(docs, batches, shard_digests).select(
            *VERDICT
        ),
        "exact-copies",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    return drop_rejected(
        docs, lambda: _find_duplicates_in_batches(docs).filter("group_size > 1")
    )
