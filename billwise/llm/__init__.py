"""Operators that prepare text corpora and vectors for training language models.

Every operator takes a DataFrame and returns one.  Unless its docstring says otherwise, only the id
and text columns are read, a null text counts as empty, and extra input columns are ignored, so
their names cannot clash with the result's.
"""
