"""Select or drop duplicate candidates without shuffling the rest of the corpus.

The input must be deterministic: like a stored table, it must return the same rows on every read.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    xxhash64,
)

from loanloom.operators.joins import prefilter_by_keys, prefiltered_join
from loanloom.sources.scratch import materialize_result


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def _row_key(text_hash: Column | str) -> Column:
    return coalesce(col("doc_id").cast("long"), text_hash).alias("key")


def build_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return a join ``key``, ``doc_id``, ``text_hash`` and ``text`` for each row.

    The key is the document ID, or the text hash if the ID is null. The hash also distinguishes
    different texts that share an ID.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs_df.select(
        _row_key(_text_hash()), col("doc_id").cast("long"), _text_hash(), text
    )


def filter_by_keys(texts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join the output of ``build_keyed_texts`` with the materialized ``keys_df`` on ``key``."""
    return prefiltered_join(texts_df, keys_df.select("key"), "key", "semi")


def drop_rejected(
    docs_df: DataFrame, compute_decisions: Callable[[], DataFrame]
) -> DataFrame:
    """Drop the rows that ``compute_decisions`` marks as not ``kept``, preserving all columns.

    Decisions are matched on ``doc_id`` and ``text_hash``. Rows that share both are deduplicated to
    one row if any of them is kept. Rows without a decision are retained. Any scratch data staged
    by ``compute_decisions`` is deleted.
    """
    join_keys = ["key", "text_hash"]

    def find_affected_keys() -> DataFrame:
        grouped = compute_decisions().groupBy(_row_key("text_hash"), "text_hash")
        counts_df = grouped.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        return counts_df.filter("rows > 1 OR NOT kept")

    affected_keys_df = materialize_result(find_affected_keys, "contested")
    keyed_df = docs_df.select(
        _row_key(_text_hash()), _text_hash(), struct("*").alias("row")
    )
    candidates_df, unaffected_df = prefilter_by_keys(keyed_df, affected_keys_df, "key")
    result_df = unaffected_df.unionByName(
        candidates_df.join(affected_keys_df, join_keys, "anti")
    )
    if not (dup_keys_df := affected_keys_df.filter("kept")).isEmpty():
        # Duplicates are dropped map-side, so only one copy per task reaches the shuffle.
        row_num = row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys))
        deduped_df = (
            prefilter_by_keys(keyed_df, dup_keys_df, "key")[0]
            .withColumn("place", row_num)
            .filter("place = 1")
        )
        result_df = result_df.unionByName(
            deduped_df.drop("place").join(dup_keys_df, join_keys, "semi")
        )
    return result_df.select("row.*")
