"""Reference SQL definitions of the queries, for validating the Spark jobs against another engine.

Each package keeps them in its ``sql`` directory, in DuckDB's dialect. A file with a
``-- uses: a, b`` header can select from the definitions ``a`` and ``b``, which are included as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the raw tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    """Check whether the named result has a SQL definition. Estimates, ML models and declared rules have none."""
    return name in _texts()


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the definition's name and its transitive dependencies in topological order."""
    headers = [
        line.removeprefix(_USES_PREFIX)
        for line in _texts()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    deps = [part.strip() for header in headers for part in header.split(",")]
    return list(
        dict.fromkeys(
            [
                *(cte_name for dep in deps for cte_name in _resolve_dependencies(dep)),
                name,
            ]
        )
    )
