"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the exports described in ``sources.exports``. Queries that write tables use a
new folder under ``spark.checkpoint.dir``; to keep those tables, call the underlying job with your
own output folder. ``sql/`` contains DuckDB implementations of many of the queries, and the tests
compare the results of the two.
"""

# The last year fully covered by the exports. Cutoffs and backtests are defined relative to it.
LAST_YEAR = 2025
