"""Load the queries' reference SQL definitions, which run in DuckDB against the source tables."""

from __future__ import annotations

import re
from pathlib import Path

_PLANS = Path(__file__).parent


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions: queries and their shared intermediate results."""
    return sorted(path.stem for path in _PLANS.glob("*/sql/*.sql"))


def resolve_definition(name: str) -> str:
    """Return the SQL for ``name``, recursively inlining each ``${other}`` as a subquery."""
    for path in _PLANS.glob(f"*/sql/{name}.sql"):
        sql = path.read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{resolve_definition(match[1])})", sql
        )
    raise KeyError(name)
