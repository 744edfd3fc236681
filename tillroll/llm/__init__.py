"""Operators that prepare language-model training data: search, filters, scoring, deduplication, tokens."""
