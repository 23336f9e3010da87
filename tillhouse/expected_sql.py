"""Reference DuckDB SQL that defines each query's expected result independently of the Spark code.

Each query has a SQL file of the same name in the ``sql`` directory next to its code. A first line of
``-- uses: a, b`` includes other statements, or fragments from ``sql/shared``, as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_QUERY_FILES = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}
_SQL_FILES = _QUERY_FILES | {
    path.stem: path for path in _PACKAGE_DIR.glob("*/sql/shared/*.sql")
}


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    for dependency in uses_match[1].split(", ") if uses_match else []:
        _resolve_dependencies(dependency, resolved)
    resolved.setdefault(name, sql)
    return resolved


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query. Input tables are referenced by name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def build_all_statements() -> dict[str, str]:
    """Build the statement for every query that has a SQL file, keyed by query name."""
    return {name: build_statement(name) for name in _QUERY_FILES}
