"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of ``(doc_id, text, ...)`` and
the job that applies it to a folder of tables.
"""
