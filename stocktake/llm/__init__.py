"""Preparing text corpora for language models: cleaning, deduplication, scoring, mixing, tokens."""
