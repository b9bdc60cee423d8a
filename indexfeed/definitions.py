"""Reference SQL definitions of the queries, stored in ``.sql`` files next to their implementations.

They are written for DuckDB and favour simplicity over scalability. Tests compare the Spark jobs' output
against them. A file can include another as a subquery with a ``{name}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def get_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement over the dataset tables."""
    return read_definition(_find_sql_files()[name])


def read_definition(path: Path) -> str:
    """Read a SQL file and recursively expand its includes as subqueries."""
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{get_sql_definition(match[1])})", sql
    )
