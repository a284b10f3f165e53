"""Scalar and aggregate SQL expression builders.

Every function takes Spark SQL expression strings and returns one. The results are composable, work
in ``selectExpr``, ``F.expr`` and ``spark.sql``, and run inside whole-stage code generation.
None of them depends on the session time zone or raises on bad data.
"""
