"""Row-level functions that take and return Spark SQL expression strings.

The strings work unchanged in ``selectExpr``, ``spark.sql``, streaming queries and saved model
pipelines; wrap one in ``pyspark.sql.functions.expr`` to get a ``Column``. Everything here compiles
to built-in expressions. Malformed input and division by zero return null regardless of ANSI mode.
"""
