"""Reference SQL definitions, in DuckDB's dialect, that the jobs are tested against.

Each definition lives in the `sql` folder next to its job and reads the input tables by name. A
`-- uses: a, b` line includes other definitions as CTEs with those names. The jobs never run this SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(dependency_sql, dependencies)
                dependencies[name] = dependency_sql


def has_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Estimates, ratings and models do not."""
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for `name`, with its transitive dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
