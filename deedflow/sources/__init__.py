"""Readers for exports, raw files and stored pages.

Python runs on executors only to decode bytes into cells. Naming, type inference, trimming and table
selection use Spark expressions, aggregations and joins.
"""
