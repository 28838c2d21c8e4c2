"""Reference SQL for the Spark queries, in the DuckDB dialect.

Each package keeps ``sql/<function name>.sql`` next to its code. The statements favour readability
over performance, and the tests compare every Spark query with its reference SQL. A statement may
select from another by name; shared statements are in ``plans/sql``.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL; estimates and models do not."""
    return query.__name__ in _SQL_FILES


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the named statement and its transitive dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for relation in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        if relation in _SQL_FILES:
            statements |= _resolve_dependencies(relation)
    return statements | {name: sql}


def build_sql(query: Callable) -> str:
    """Build a self-contained SQL equivalent of ``query``, with its dependencies as CTEs."""
    *dependencies, (_, statement) = _resolve_dependencies(query.__name__).items()
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
