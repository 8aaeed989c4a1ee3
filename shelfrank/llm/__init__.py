"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface and, at its end, the
query that applies it to a whole table of a data folder.
"""
