"""Independent reference queries for each plan, written in DuckDB SQL over the stored tables.

The queries favour readability over scalability: they join and sort entire tables freely. A
``$name`` placeholder expands to the subquery in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_SHARED = re.compile(r"\$([a-z_]+)")


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for the named plan, with shared subqueries expanded."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return _SHARED.sub(lambda match: f"(\n{statement(f'shared/{match[1]}')})", template)
