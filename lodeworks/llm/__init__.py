"""Operators that prepare a text corpus for training a language model.

Operators take and return DataFrames; ``queries`` applies each to a directory of tables. Nothing else in the library
depends on this package.
"""
