"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, with
parameters for the columns it reads.  Nothing outside this package imports it.
"""
