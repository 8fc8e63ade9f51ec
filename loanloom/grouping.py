"""Aggregation helpers shared by the other operators.

All of them use partial aggregation before the shuffle, so a skewed key that holds a third of the
rows costs no more than any other.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with SQL expression strings, in the style of ``selectExpr``."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def _select_row_per_key(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[str],
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    row_expr = f"{agg_function}(struct({value_columns}), struct({', '.join(order_by)})) AS picked"
    return aggregate(df, keys, row_expr, *extra_aggs).selectExpr(
        "* EXCEPT (picked)", "picked.*"
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return the last row per key according to ``order_by``, plus any ``extra_aggs`` aggregates."""
    return _select_row_per_key("max_by", df, keys, order_by, extra_aggs)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return _select_row_per_key("min_by", df, keys, order_by, ())


def compute_num_partitions(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Compute a partition count for cases where Spark cannot choose one adaptively.

    Each partition gets at most ``max_size`` of ``total_size``. All cores are used if that leaves
    at least ``min_size`` per partition.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(1, min(num_cores, total_size // min_size), ceil(total_size / max_size))
