"""Registry of the named jobs and reports that run against a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "loanflow.plans.applications",
    "loanflow.plans.deliveries",
    "loanflow.plans.messages",
    "loanflow.plans.calls",
    "loanflow.plans.customers",
    "loanflow.plans.models",
    "loanflow.streaming",
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"{package}.queries") for package in _QUERY_PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
