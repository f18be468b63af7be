"""Operators that prepare text, vectors and URLs as training data for language models.

Each module holds one operator that takes and returns DataFrames. ``jobs`` applies them with
production parameters to the tables of a folder. Nothing else in the library imports this package.
"""
