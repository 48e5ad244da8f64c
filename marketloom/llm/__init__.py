"""Preparing text corpora for language-model training: filtering, deduplicating, scoring and packing.

Nothing else in the library imports this package. ``queries`` applies each operator to the corpus tables.
"""
