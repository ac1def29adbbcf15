"""Corpus preparation for language-model training data.

Each module holds one operator over plain DataFrames and, at its end, the
query that applies it to the tables of one folder.  A document table has
``doc_id`` and ``text``; other columns are carried along or ignored.
"""
