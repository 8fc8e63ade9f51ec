"""Labelled examples for the classifiers and for threshold calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from loanloom.llm.texts import sanitize_text
from loanloom.sources.scratch import stored

MAX_TRAINING_ROWS = 40_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows of a materialised ``df`` with the lowest hashes of a unique ``key``.

    Rows with very large hashes are filtered first, so tasks do not each emit ``sample_size`` rows.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= fraction * 2.0**63)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    valid_df = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    bounds_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return bounds_df.filter("low = high").selectExpr("doc_id", "int(low) AS label")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, **extra_cols: Column
) -> DataFrame:
    """Sample up to ``max_rows`` examples with ``doc_id``, ``label``, full ``text`` and ``extra_cols``.

    Sampling uses a hash of the id, so it does not depend on partitioning. Examples are deduplicated
    by id and by text, so that a heavily duplicated text cannot bias a model.
    """
    labelled_df = get_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sample_df = sample_by_hash(stored(labelled_df, "labelled-ids"), "doc_id", max_rows)
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    df = docs.select("doc_id", sanitize_text().alias("text"), *aliased_cols).join(
        broadcast(sample_df), "doc_id"
    )
    for dedup_key in (col("doc_id"), xxhash64("text")):
        first_example = F.min(struct("doc_id", "label", "text", *extra_cols))
        df = (
            df.groupBy(dedup_key)
            .agg(first_example.alias("example"))
            .select("example.*")
        )
    return df
