"""SQL definitions of the job results, in the DuckDB dialect.

Each definition is stored next to its job as `<name>.sql`. A `-- uses: a, b` line declares its
dependencies: other definitions that it references as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def resolve_sql_steps(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    steps = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            steps |= resolve_sql_steps(dependency)
    return steps | {name: sql}


def build_sql_query(name: str) -> str:
    """Build a single query that reads only the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{sql})" for step, sql in resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
