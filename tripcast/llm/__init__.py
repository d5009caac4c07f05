"""Operators for preparing language-model training data: search, filters, deduplication, packing."""
