"""Preparing text for language-model training: filtering, deduplication, redaction, tokenising and sharding.

Each module holds one operator with its own interface; ``queries`` applies
them to the landed ``documents`` table.  Nothing outside this package imports it.
"""
