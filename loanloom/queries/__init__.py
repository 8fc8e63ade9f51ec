"""Predefined queries, each taking a SparkSession and the directory containing the input tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``; call the jobs in
``loanloom.plans`` and ``loanloom.streaming`` to choose the output location. Queries expressible in
plain SQL have an equivalent DuckDB statement, and the tests compare the two results.
"""
