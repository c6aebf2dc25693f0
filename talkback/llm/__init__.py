"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (doc_id, text, ...)
and the job of (spark, folder) that applies it to a whole table.  Nothing
else in the library depends on this package.
"""
