"""Structured Streaming jobs that incrementally update the lender's tables as data arrives."""
