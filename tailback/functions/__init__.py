"""Spark SQL expression builders.

Each takes and returns SQL strings, so they can be composed and passed to ``selectExpr``, ``where``, ``F.expr`` or
``spark.sql``. A full expression then needs one JVM call instead of one per operator.
"""
