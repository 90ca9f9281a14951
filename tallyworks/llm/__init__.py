"""Corpus preprocessing for language model training: filtering, deduplication, scoring, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this package.
"""
