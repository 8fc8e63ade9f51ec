"""Helpers for deterministic file splits, so repeated scans partition rows identically."""

from pyspark.sql import DataFrame, SparkSession

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def pin_file_splits(spark: SparkSession) -> None:
    """Keep the session's file splits stable when executors are added or removed."""
    if spark.conf.get(MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` scans files with only deterministic filters, projections and unions."""

    def is_scan_only(node) -> bool:
        if node.nodeName() not in ("Project", "Filter", "SubqueryAlias", "Union"):
            return node.nodeName() == "LogicalRelation"
        children = node.children()
        return all(is_scan_only(children.apply(i)) for i in range(children.size()))

    plan = df._jdf.queryExecution().analyzed()
    return plan.deterministic() and is_scan_only(plan) and bool(df.inputFiles())
