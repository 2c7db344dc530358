"""DuckDB SQL reference implementations of the jobs with their default settings.

The queries are written for clarity, not scale; the tests compare job output against them. Each file
contains one query over the input tables and the named queries defined in other files.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_queries() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def names() -> set[str]:
    return set(_load_queries())


def statement(name: str, **overrides: str) -> str:
    """Return the named query as a self-contained statement. `overrides` replace the queries it depends on."""
    return with_dependencies(_load_queries()[name], **overrides)


def with_dependencies(query: str, **overrides: str) -> str:
    """Prefix a query with a CTE for each of its direct and transitive dependencies.

    A comment line `-- with a = b` in the query substitutes query `b` for `a` throughout.
    """
    aliases = {
        name: _load_queries()[target]
        for name, target in re.findall(r"^-- with (\w+) = (\w+)$", query, re.MULTILINE)
    }
    queries = {**_load_queries(), **aliases, **overrides}
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in queries and name not in ctes:
                collect_ctes(queries[name])
                ctes[name] = f"{name} AS (\n{queries[name]})"

    collect_ctes(query)
    cte_definitions = ",\n".join(ctes.values())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})" if ctes else query
