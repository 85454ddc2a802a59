"""Helpers for building SQL expression strings.

Measures and wide projections are written as SQL expressions because a table has up to 1,400 of
them, and one ``selectExpr`` call is far cheaper than building each with chained ``Column`` calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

Scalar = str | int | float | date


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format ``value`` as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(int(value))


def literal_array(values: Iterable[Scalar]) -> str:
    """Format ``values`` as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def contains_in_order(text_expr: str, words: Sequence[str]) -> str:
    """Build a SQL predicate matching text that contains all ``words`` in order, without overlap.

    Matches left to right, avoiding the backtracking of a wildcard pattern on long strings.
    """
    conditions, start = [], "1"
    for word in words:
        position = f"locate({literal(word)}, {text_expr}, {start})"
        conditions.append(f"{position} > 0")
        start = f"{position} + {len(word)}"
    return " AND ".join(conditions)
