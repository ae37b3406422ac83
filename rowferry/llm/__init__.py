"""Operators that prepare a text corpus for language model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators that add columns
overwrite existing columns of the same name and ignore all others. Nothing else in the library
imports this package.
"""
