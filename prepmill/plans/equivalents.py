"""Reference SQL for validating query results against another engine.

If a query can be expressed in SQL, a file named after it is stored next to the query's module. The SQL uses the DuckDB
dialect and reads each table from a view of the same name.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text() if path.exists() else None
