"""Preparation of language-model training data: deduplication, search, filters and encoding."""
