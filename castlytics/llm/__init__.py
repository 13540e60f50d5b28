"""Preparing text for language-model training: scoring, filtering, deduplication and packing."""
