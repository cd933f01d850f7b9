"""Helpers for SQL literals, predicates and aliased column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add the named columns, replacing any that exist."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def prevent_inlining(**expressions: str) -> str:
    """Wrap expensive, reused expressions for ``selectExpr`` so that Spark does not inline them.

    Spark inlines a column's expression into every predicate that references it, which can push the
    generated code past the JVM's compilation limit. The output of a generator, here a single-row
    one, is not inlined.
    """
    return f"inline(array({named_struct(**expressions)}))"


def named_struct(**fields: str) -> str:
    """Build a struct expression from the named fields."""
    pairs = ", ".join(f"{quoted(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def quoted(text: str | None) -> str:
    """Return the text as an escaped SQL string literal, or a typed NULL for ``None``."""
    if text is None:
        return "CAST(NULL AS string)"
    # Spark substitutes ${name} variables even inside literals, so escape "${" too.
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def is_in(value: str, candidates: Sequence[str]) -> str:
    """Build an IN predicate over string literals. Evaluates to false if there are none."""
    return (
        f"{value} IN ({', '.join(map(quoted, candidates))})" if candidates else "false"
    )


def like_any(value: str, patterns: Sequence[str]) -> str:
    """Build a predicate matching any of the LIKE patterns, where ``_`` and ``%`` are wildcards."""
    if isinstance(patterns, str):
        raise TypeError("patterns must be a list of patterns, not one string")
    return any_of(f"{value} LIKE {quoted(pattern)}" for pattern in patterns)


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def custom_sort_key(value: str, ordered_values: Sequence[str]) -> str:
    """Build a sort key that follows ``ordered_values`` and puts any other value last."""
    branches = (
        (f"{value} = {quoted(item)}", str(rank))
        for rank, item in enumerate(ordered_values)
    )
    return case_when(branches, otherwise=str(len(ordered_values)))
