"""Shared utilities for the corpus operators: Arrow UDF helpers, ragged arrays and ID ranges."""
