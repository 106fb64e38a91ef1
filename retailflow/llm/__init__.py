"""Operators that prepare text corpora for model training: filtering, deduplication, formatting and packing."""
