"""Ingestion and auditing of small CSV files with per-file headers, and feed delay profiling."""
