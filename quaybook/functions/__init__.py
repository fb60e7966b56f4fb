"""Spark SQL expression builders.

Each function takes SQL expression strings (including plain column names) and returns a SQL string, so calls can
be nested and passed to ``selectExpr``, ``where`` and ``pyspark.sql.functions.expr``. An entire rule is then sent to
the JVM in a single Py4J call, whereas building it from ``Column`` objects would take hundreds.
"""
