"""Tests that prefiltered and salted joins return the same rows as regular joins."""

import pytest
from pyspark.sql import functions as F

from loanloom.operators import joins
from tests.results import sort_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a few are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END"
    return spark.range(9000).selectExpr(
        "id", f"{key_expr} AS key", "'mine' AS _sieve_bits"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 12_000, 7).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("words", [2**19, 1], ids=["roomy", "full"])
def test_prefilter_splits_rows_without_false_negatives(rows, table, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    candidates_df, unmatched_df = joins.prefilter_by_keys(rows, table, "key")
    match_count = rows.join(table, "key", "semi").count()
    assert sort_rows(candidates_df.union(unmatched_df)) == sort_rows(rows)
    assert candidates_df.join(table, "key", "semi").count() == match_count
    assert candidates_df.count() == (
        9000 if words == 1 else pytest.approx(match_count, abs=5)
    )


@pytest.fixture
def plain_shuffles(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)


def max_partition_size(df) -> int:
    partition_sizes_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(size for _, size in partition_sizes_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(
    rows, table, plain_shuffles, how
):
    joined_df = joins.salted_join(rows, table, ["key"], "id", how)
    assert sort_rows(joined_df) == sort_rows(rows.join(table, "key", how))
    assert max_partition_size(joined_df) < 1000


def test_group_aggregates_match_window_without_partition_skew(rows, plain_shuffles):
    non_null_df = rows.select("key", "id").dropna()
    totals_df = joins.with_group_aggregates(
        non_null_df, ["key"], "id", F.sum("id").alias("total")
    )
    assert sort_rows(totals_df) == sort_rows(
        non_null_df.selectExpr("*", "sum(id) OVER (PARTITION BY key)")
    )
    assert max_partition_size(totals_df) < 1000
