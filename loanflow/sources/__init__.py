"""Data sources and sinks: files, topics and mutable tables."""
