"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame with
its own parameters, and one named query that applies it to a stored table.
Nothing else in the library imports this package.
"""
