"""Tokenization, token counting and training sequence packing."""
