"""Operators that turn a document collection into language-model training data.

Each module holds one operator with a general interface (DataFrames in,
DataFrame out) and, at its end, a query that applies it to a folder of tables.
"""
