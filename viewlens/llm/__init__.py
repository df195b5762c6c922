"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on plain DataFrames; ``queries`` applies them to the
tables of a folder. ``documents`` tables have the columns ``doc_id`` and ``text``;
other columns are never read by name.
"""
