"""Spark SQL expression builders.

Each function takes expressions as SQL strings, usually column names, and returns a SQL string
for ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. This sends a whole expression to
the JVM in one call, whereas the ``Column`` API needs a dozen calls per operator. Invalid input
evaluates to null instead of raising an error, regardless of ANSI mode.
"""
