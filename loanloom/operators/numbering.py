"""Assign gap-free sequential ids without moving large tables to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loanloom.grouping import aggregate
from loanloom.operators.joins import LookupTable
from loanloom.sources.scratch import staged, stored
from loanloom.sources.splits import is_file_scan, pin_file_splits

# The low bits of Spark's monotonically_increasing_id hold the row offset within a partition.
ROW_OFFSET_BITS = 33


def with_sequential_ids(df: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Add ``id_col`` with consecutive ids starting at ``after + 1``, without shuffling the rows.

    One narrow scan counts the rows in each file split. A row's id is based on the row count of all
    preceding splits plus its position in its own, which is stable across task retries. Input that
    is not a direct file scan is materialized first, since row positions could change between reads.
    """
    pin_file_splits(df.sparkSession)
    df = df if is_file_scan(df) else stored(df, "unnumbered")
    row_position = f"monotonically_increasing_id() % {2**ROW_OFFSET_BITS} + 1"
    indexed = df.selectExpr(
        "*", "spark_partition_id() AS _split", f"{row_position} AS _place"
    )
    # The offsets table has only one row per input partition.
    split_sizes = aggregate(indexed, ["_split"], "count(*) AS size").coalesce(1)
    offsets = split_sizes.selectExpr(
        "_split", "sum(size) OVER (ORDER BY _split) - size AS _offset"
    )
    return indexed.join(broadcast(offsets), "_split", "left").selectExpr(
        "* EXCEPT (_split, _place, _offset)", f"{after} + _offset + _place AS {id_col}"
    )


def assign_surrogate_keys(
    members: LookupTable, key_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Prepend ``key_col`` to distinct ``members``, numbered by ``order_by`` from ``after + 1``.

    A small table is numbered in a single partition. A large one is written to sorted files, and a
    row's key is based on the row count of all preceding files plus its position in its own.
    """
    sort_key = ", ".join(order_by)
    if members.is_small:
        key_expr = f"{after}L + row_number() OVER (ORDER BY {sort_key})"
        return members.rows.coalesce(1).selectExpr(f"{key_expr} AS {key_col}", "*")

    indexed = stored(members.rows.orderBy(*order_by), "sorted-members").selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index + 1 AS _place"
    )
    file_stats = aggregate(
        indexed, ["_file"], "count(*) AS size", f"min(struct({sort_key})) AS head"
    )
    offsets = file_stats.selectExpr(
        "_file", "sum(size) OVER (ORDER BY head) - size AS _offset"
    )
    offset_lookup = staged(offsets, "offsets").read_for_join(offsets.schema)
    return indexed.join(offset_lookup, "_file").selectExpr(
        f"{after} + _offset + _place AS {key_col}", *members.rows.columns
    )
