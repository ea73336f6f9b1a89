"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each job that can be expressed in SQL has a `NAME.sql` file next to its code. The queries
deliberately favour simplicity over scalability: tests use them to compute expected results.
A query can select from another by using its name as a table.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    statements = _load_statements()
    direct_deps = [
        table for table in _RELATION.findall(statements[name]) if table in statements
    ]
    return list(
        dict.fromkeys(
            table for dep in direct_deps for table in (*_resolve_dependencies(dep), dep)
        )
    )


def load_sql(name: str) -> str:
    """Return the query in `NAME.sql` with dependencies as CTEs, so it reads only stored tables."""
    ctes = [
        f"{cte} AS (\n{_load_statements()[cte]}\n)"
        for cte in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _load_statements()
