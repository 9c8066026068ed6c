"""Reference SQL for the named queries, in DuckDB's dialect. Tests compare each query against its SQL.

Each statement is in the ``sql`` folder of its query's package and can include another with ``{{package/name}}``.
Statements refer to the tables in a data folder by file name.
"""

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_sql(name: str) -> str:
    """Load the statement ``package/name`` and recursively expand its includes."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql(match[1]),
        _get_sql_file(name).read_text(encoding="utf-8"),
    )


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    name = f"{query.__module__.split('.')[-2]}/{query.__name__}"
    return load_sql(name) if _get_sql_file(name).is_file() else None


def _get_sql_file(name: str) -> Traversable:
    package, statement = name.split("/")
    return resources.files(f"lateline.{package}") / "sql" / f"{statement}.sql"
