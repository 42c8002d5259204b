"""Reference SQL queries that document jobs and are used to validate their results against DuckDB."""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def statement(name: str) -> str:
    """Load ``<name>.sql`` with its includes expanded. The query references input tables by name."""
    return expand_includes(statement_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{statement(match[1])})", sql)
