"""Corpus deduplication: exact duplicates, near duplicates and repeated substrings."""
