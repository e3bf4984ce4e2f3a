"""Loads the reference DuckDB SQL that defines a query's expected result.

The statements favour clarity over speed. Tests run them on small tables and compare the results
with those of the distributed jobs.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def read_query_sql(query: Callable) -> str | None:
    """Read ``sql/<query name>.sql`` next to the query's module, or return None if it is missing."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
