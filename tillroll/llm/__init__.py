"""Operators for preparing text corpora: search, filtering, deduplication, mixing, tokens.

Each module holds one operator with its general interface and a ``run_<name>(spark, folder)``
job that applies it to a whole table of ``<folder>/<table>.parquet``.
"""
