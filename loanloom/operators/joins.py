"""Exact joins optimized for two cases: wide rows with a low match rate, and heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_set,
    explode,
    expr,
    pmod,
    xxhash64,
)

from loanloom.sources.scratch import staged

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**19
BITS_PER_KEY = 3


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(rows: DataFrame, spread_by: Column | str) -> Column:
    """Return a deterministic salt that distributes ``rows`` evenly across shuffle partitions."""
    return pmod(xxhash64(spread_by), get_shuffle_partitions(rows))


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``keys_df`` and non-matches.

    The Bloom filter passes every match plus some false positives, so an exact join must follow.
    Beyond roughly ten million keys it starts to saturate, which affects performance but not
    results. ``keys_df`` must be deterministic, and ``key`` must have the same type on both sides.
    """
    key_hash = f"xxhash64(`{key}`)"
    word_index = expr(f"pmod({key_hash}, {SIEVE_WORDS})")
    bits = (
        f"shiftleft(1L, int(({key_hash} >> {32 + 6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    mask = expr(" | ".join(bits))
    bloom_filter = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
        bit_or(mask).alias("_sieve_bits")
    )
    joined = rows.join(
        broadcast(bloom_filter), word_index == bloom_filter["_sieve_word"], "left"
    )
    might_match = bloom_filter["_sieve_bits"].bitwiseAND(mask).eqNullSafe(mask)
    temp_cols = bloom_filter["_sieve_word"], bloom_filter["_sieve_bits"]
    return joined.filter(might_match).drop(*temp_cols), joined.filter(
        ~might_match
    ).drop(*temp_cols)


def prefiltered_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi join, prefiltering so that most unmatched ``rows`` skip the shuffle."""
    candidates, _ = prefilter_by_keys(rows, lookup_df, key)
    return candidates.join(lookup_df, key, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how="inner",
) -> DataFrame:
    """Run an inner or left join, salting ``rows`` to spread skewed keys across all partitions.

    The salt is derived from ``spread_by``. Each row of ``lookup_df`` is replicated only to the
    salts that occur for its key, so rare keys add no overhead. ``rows`` is read twice and should
    be materialized.
    """
    salted = rows.withColumn("_salt", salt_column(rows, spread_by))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    salted, replicated = (
        df.withColumn("_salt", xxhash64(*keys, "_salt")) for df in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to every row. The grouping keys must not be null.

    A window would move all rows of a key to one partition. Here only partial aggregates are
    merged, and the result is joined back on each of the key's salts. ``rows`` is read twice and
    should be materialized.
    """
    salted = rows.withColumn("_salt", salt_column(rows, spread_by))
    aggregated = salted.groupBy(*keys).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    replicated = aggregated.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A materialized table and whether its measured size is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, purpose: str) -> LookupTable:
        """Materialize ``rows`` and check whether the result is small enough to broadcast."""
        staging_dir = staged(rows, purpose)
        return cls(staging_dir.read(rows.schema), staging_dir.is_small())

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], spread_by: str, how="inner"
    ) -> DataFrame:
        """Join this table to ``rows``: a broadcast join if it is small, otherwise a salted join."""
        if self.is_small:
            return rows.join(broadcast(self.rows), list(keys), how)
        return salted_join(rows, self.rows, keys, spread_by, how)
