"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface over DataFrames, and a
``..._query(spark, root)`` function that applies it to the landed tables.
"""
