"""Spark jobs for a lender's loan applications, application messages and campaign calls."""

__version__ = "0.1.0"
