"""Web archives with random access to individual records."""
