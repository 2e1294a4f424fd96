"""Operators that turn a raw text corpus into training data.

Each module holds one operator on a DataFrame and the query that applies it
to a table of ``<data_dir>/<table>.parquet``.  Texts are always read whole.
"""
