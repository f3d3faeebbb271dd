"""Reference SQL that defines the expected result of each query.

Each package stores these files in its `sql` directory, named after the query. They are written for DuckDB,
work at the record level and are not optimized for scale. The tests compare the Spark results against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if its result has no exact SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
