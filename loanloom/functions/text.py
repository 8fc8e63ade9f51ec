"""Helpers for building SQL expression strings."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote ``text`` as a SQL literal, escaping backslashes, quotes and ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def array_literal(values: Iterable[str]) -> str:
    """Build a SQL array of string literals from ``values``."""
    return f"array({', '.join(map(literal, values))})"


def case_when(
    branches: Iterable[tuple[str, object]], otherwise: object = "NULL"
) -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return (
        f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else str(otherwise)
    )


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches all of ``text``, including any trailing line break."""
    anchored_pattern = literal(rf"^(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"
