"""Operators for preparing language-model training data: cleaning, deduplication,
tokenising, formatting and sharding of text corpora."""
