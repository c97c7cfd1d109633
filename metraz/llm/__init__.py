"""Corpus preparation for language-model training: cleaning, deduplication, tokens and packing."""
