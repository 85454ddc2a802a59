"""Helpers for date parameters. The library never derives a job's dates from the system clock."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from habitmill.functions.expressions import literal, quoted

DateLike = date | str
Dates = DateLike | Iterable[DateLike]

DAYS_PER_WEEK = 7


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ISO string to a date."""
    if isinstance(value, datetime):
        return value.date()
    return value if isinstance(value, date) else date.fromisoformat(value)


def as_dates(values: Dates) -> list[date]:
    """Convert one or more dates to a sorted, deduplicated list."""
    if isinstance(values, (date, str)):
        return [as_date(values)]
    return sorted({as_date(value) for value in values})


def add_days(start_date: DateLike, days: int) -> date:
    """Return ``start_date`` offset by ``days``, which may be negative."""
    return as_date(start_date) + timedelta(days=days)


def require_at_least(minimum: int, **parameters: int) -> None:
    """Raise ``ValueError`` if any parameter is below ``minimum``."""
    for name, value in parameters.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def between(cls, first: DateLike, last: DateLike) -> DateRange:
        return cls(as_date(first), as_date(last))

    @classmethod
    def before(cls, anchor_dates: Dates, days: int) -> DateRange:
        """Build the range from ``days`` before the earliest anchor to the day before the latest."""
        require_at_least(1, days=days)
        dates = as_dates(anchor_dates)
        if not dates:
            raise ValueError("at least one date is needed")
        return cls(add_days(dates[0], -days), add_days(dates[-1], -1))

    def padded(self, before: int = 0, after: int = 0) -> DateRange:
        return DateRange(add_days(self.first, -before), add_days(self.last, after))

    def covers(self, column: str) -> Column:
        """Build a range filter with literal bounds for partition pruning and predicate pushdown."""
        return expr(
            f"{quoted(column)} BETWEEN {literal(self.first)} AND {literal(self.last)}"
        )

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (add_days(self.first, offset) for offset in range(len(self)))
