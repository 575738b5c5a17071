"""Corpus preparation for LLM training: filtering, deduplication, tokenization and search.

Nothing else in the library imports this package. See ``README.md`` in this folder for an overview.
"""
