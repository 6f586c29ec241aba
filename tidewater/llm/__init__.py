"""Operators that prepare text corpora for training language models.

Every operator is a plain function over DataFrames.  It reads an id and a text
column, ignores all others, and takes their names as arguments.
"""
