"""Tests for exact deduplication against an in-memory reference implementation."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanloom.llm import exact_dedup, queries
from loanloom.llm.exact_dedup import (
    Snapshot,
    drop_copies,
    find_exact_duplicates,
    find_incremental_duplicates,
)
from loanloom.llm.fuse_filter import FuseFilter
from tests.llm.corpora import (
    assert_matches_sql,
    make_documents,
    ascii_lower,
    edge_case_rows,
)
from tests.results import sort_rows

ROWS = [
    (n, "Hot text" if n % 3 == 0 else f"Text {n % 250}") for n in range(400)
] + edge_case_rows()


def expected_dedup_results(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        checksum = hashlib.sha256(text.encode()).hexdigest()
        results += (
            (doc_id, ids[0], len(ids), n == 0, checksum) for n, doc_id in enumerate(ids)
        )
    return sort_rows(results)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size + 100_000) * 4096 - 7
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.25 / 256
    assert size < 100_000 or 8 * len(fuse_filter.cells) < 9.6 * size


@pytest.mark.parametrize(("batches", "shard_digests"), [(1, 1000), (3, 20)])
def test_results_are_independent_of_batching_and_sharding(
    spark, batches, shard_digests
):
    actual_df = find_exact_duplicates(
        make_documents(spark, ROWS), batches, shard_digests
    )
    assert sort_rows(actual_df) == expected_dedup_results(ROWS)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    def hash_by_length_parity(texts) -> list[bytes]:
        return [bytes([len(text) % 2]) * 32 for text in texts.to_pylist()]

    monkeypatch.setattr(exact_dedup, "checksums", hash_by_length_parity)
    assert sort_rows(
        find_exact_duplicates(make_documents(spark, ROWS))
    ) == expected_dedup_results(ROWS)


def test_incremental_dedup_matches_batch_against_sealed_snapshots(spark, folder):
    history_df = make_documents(spark, [(n, f"old {n}") for n in range(300)])
    Snapshot.seal(history_df, folder / "june", shard_digests=100)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        Snapshot.seal(history_df, folder / "june")
    snapshot = Snapshot.open(history_df, folder / "june")
    assert snapshot.screen(spark.range(5000).toDF("digest")).count() < 50

    batch_df = make_documents(
        spark, [(7, "old 7"), (500, "OLD 8"), (501, "new"), (502, "New"), (503, "x")]
    )
    actual_df = find_incremental_duplicates(batch_df, [snapshot]).drop("text_sha256")
    assert sort_rows(actual_df) == [
        (7, 7, 1, True, True),
        (500, 500, 1, True, True),
        (501, 502, 2, False, False),
        (502, 502, 2, True, False),
        (503, 503, 1, True, False),
    ]


def test_dedup_keeps_one_complete_row_per_text(spark):
    docs_df = make_documents(spark, ROWS)
    deduped_df = drop_copies(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and set(rows) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        r[0] for r in expected_dedup_results(ROWS) if r[3]
    )
    assert {ascii_lower(row.text) for row in rows} == {
        ascii_lower(text) for _, text in ROWS
    }


@pytest.mark.parametrize("doc_id", [None, 7])
def test_deduplicates_identical_rows_across_arrow_batches(spark, configure, doc_id):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (doc_id, "Hot text") if n % 3 == 0 else (100 + n, f"Text {n}")
        for n in range(900)
    ]
    docs_df = make_documents(spark, rows)
    assert sort_rows(find_exact_duplicates(docs_df)) == expected_dedup_results(rows)
    assert sort_rows(drop_copies(docs_df).select("doc_id", "text")) == sort_rows(
        list(set(rows))
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_dir),
        medium_dir,
        queries.EXACT_COPIES_SQL,
    )
