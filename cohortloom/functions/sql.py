"""Helpers for building expressions as SQL strings.

A SQL string reaches the JVM in one call, whereas every `Column` operator needs its own round trip.
This saves seconds when building the query plans for a whole study.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from `name="expression"` pairs, for use in `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quote(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in(column: str, values: Iterable[str]) -> str:
    """Return a predicate that is true if the column equals one of `values`."""
    literals = ", ".join(map(quote, values))
    return f"({column} IN ({literals}))" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an `inline` generator expression that emits one row per mapping of column names to expressions.

    Use it to unpivot a single row of aggregates into a report that keeps rows with zero counts.
    """
    structs = (
        ", ".join(f"{expression} AS {name}" for name, expression in row.items())
        for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def sum_where(expression: str, condition: str = "true") -> str:
    """Sum `expression` over the rows that match `condition`; 0 if there are none."""
    return f"coalesce(sum(if({condition}, {expression}, 0)), 0)"


def seeded_hash(seed: int, column: str) -> str:
    """Return the hex MD5 of `<seed>:<column>`, a pseudorandom sort key independent of partitioning and engine."""
    return f"md5(concat('{seed:d}:', cast({column} AS string)))"


def is_held_out(seed: int, column: str) -> str:
    """Return a predicate that deterministically selects about 3/16 of the values to hold out from training."""
    return f"({seeded_hash(seed, column)} < '3')"
