"""Prepare text corpora for training language models: filter, deduplicate, tokenize, shard and pack.

Operators take DataFrames with ``doc_id`` and ``text`` columns; ``queries`` applies each to a stored dataset.
"""
