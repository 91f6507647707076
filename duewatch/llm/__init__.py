"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. ``jobs``
runs each of them on a data directory. Nothing else in the library depends on this subpackage.
"""
