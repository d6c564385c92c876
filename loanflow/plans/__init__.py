"""Lending jobs and reports, grouped by business domain.

Each domain's modules transform DataFrames or write them to given paths. Its ``queries`` module
exposes them as functions of ``(spark, data_dir)`` that run against a data directory.
"""
