"""Classifiers for filtering training documents."""
