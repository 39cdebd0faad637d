"""Reference implementations of each job as one plain DuckDB query over the source tables.

The statements are in the ``sql`` directory next to their jobs. They use ordinary windows and joins
and aren't optimized for scale, so they serve as a readable specification and an independent check.
A statement declares its dependencies in a ``-- uses: a, b`` line.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PREFIX = "-- uses:"


def _collect_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    if name not in statements:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    _collect_dependencies(dependency.strip(), statements)
        statements[name] = sql
    return statements


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the named query, including all its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
