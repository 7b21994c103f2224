"""Operators that turn a raw text corpus into training data for language models. See README.md in this folder.

Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""
