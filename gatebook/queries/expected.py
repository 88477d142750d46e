"""What the queries should return, stated independently as DuckDB SQL.

Each file in ``sql/`` is named for the result it computes. It selects from the raw feeds, which
must exist as views, and from the results of other files. The tests compare both sides.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_statements() -> dict[str, str]:
    files = (resources.files(__package__) / "sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def names() -> list[str]:
    """The results that are stated in SQL."""
    return sorted(_load_statements())


def _resolve_dependencies(statement: str) -> list[str]:
    """The stated results that a statement builds on, each after those it builds on itself."""
    ordered = []
    for name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)):
        if name in _load_statements():
            ordered += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(ordered))


def inline_dependencies(statement: str) -> str:
    """Make a statement self-contained by putting the results it builds on in front of it."""
    parts = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    return (
        f"WITH {', '.join(parts)}\nSELECT * FROM (\n{statement})"
        if parts
        else statement
    )


def sql(name: str) -> str:
    """One self-contained statement for a result."""
    return inline_dependencies(_load_statements()[name])
