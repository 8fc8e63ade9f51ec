"""Recommended SparkSession configuration. Results do not depend on these settings."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Let AQE split skewed join partitions when a lookup table is too large to broadcast.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let each task keep one writer open per issue year to avoid sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Rendering wide query plans in full after every stage costs more than running small stages.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site adds several JVM calls to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder configured with ``SPARK_CONF``. The caller sets the master and resources."""
    return SparkSession.builder.appName("loanloom").config(map=SPARK_CONF)
