"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames, and a ``run_*(spark, root)``
job that applies it to a whole table stored under ``root``.
"""
