"""Loader for the reference DuckDB `.sql` files that define each query's expected result.

The files are written for clarity, not speed, and the tests compare query results against them.
Within a file, `{{name}}` expands to the statement in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Return a query's fully expanded SQL, which reads from views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plain_sql(match[1])})", template
    )
