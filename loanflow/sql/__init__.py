"""DuckDB reference queries that the tests use to verify the results of the Spark jobs.

Each lives in the ``sql`` directory next to its Spark query and reads the input tables by name.
They favour obvious correctness over performance. ``{{name}}`` includes the shared ``name.sql``
from this package.
"""

import re
from collections.abc import Callable
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_for(query: Callable) -> str | None:
    """Return a query function's expanded reference SQL, or None if it has no SQL equivalent."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return _expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def _expand_includes(statement: str) -> str:
    def load_include(match: re.Match) -> str:
        return "\n" + _expand_includes(
            (resources.files(__name__) / f"{match[1]}.sql").read_text("utf-8")
        )

    return _INCLUDE.sub(load_include, statement)
