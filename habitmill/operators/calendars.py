"""Per-user activity calendars: strings of '0' and '1', one character per day, oldest first.

Each calendar is built from a bitmap of a few integers per user, so streak and recency features
need one small shuffle and no sort, regardless of how many rows a user has.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    expr,
    instr,
    length,
    lit,
    regexp_extract_all,
    replace,
    reverse,
)

from habitmill.functions.dates import DateRange
from habitmill.functions.expressions import literal
from habitmill.functions.vocabulary import USER

CALENDAR = "calendar"

_DAYS_PER_WORD = 63


def bitmap_word_exprs(date_col: str, date_range: DateRange) -> dict[str, str]:
    """Map the name of each bitmap word covering ``date_range`` to SQL that sets a row's bit."""
    offset = f"datediff({date_col}, {literal(date_range.first)})"
    bit = f"shiftleft(1L, {_DAYS_PER_WORD - 1} - {offset} % {_DAYS_PER_WORD})"
    return {
        f"day_word{index}": f"if({offset} BETWEEN {start} AND {start + _DAYS_PER_WORD - 1}, {bit}, 0L)"
        for index, start in enumerate(range(0, len(date_range), _DAYS_PER_WORD))
    }


def calendar_from_bitmap(words: Iterable[str], date_range: DateRange) -> Column:
    """Build the calendar string from the OR-aggregated words of ``bitmap_word_exprs``."""
    digits = ", ".join(f"lpad(bin({word}), {_DAYS_PER_WORD}, '0')" for word in words)
    return expr(f"left(concat({digits}), {len(date_range)}) AS {CALENDAR}")


def build_activity_calendars(
    df: DataFrame, date_col: str, date_range: DateRange
) -> DataFrame:
    """Return ``user_id`` and ``calendar`` for every user with a row in ``date_range``."""
    words = (
        f"bit_or({bit})" for bit in bitmap_word_exprs(date_col, date_range).values()
    )
    return (
        df.filter(date_range.covers(date_col))
        .groupBy(USER)
        .agg(calendar_from_bitmap(words, date_range))
    )


def slice_calendar(date_range: DateRange, start_date_sql: str, num_days: int) -> Column:
    """Slice ``num_days`` from a calendar covering ``date_range``, starting at ``start_date_sql``.

    The start date must be within ``date_range``. A user without a calendar gets an empty slice,
    which has no active days.
    """
    start = f"datediff({start_date_sql}, {literal(date_range.first)}) + 1"
    return expr(f"substring(coalesce({CALENDAR}, ''), {start}, {num_days})")


def is_active(calendar: Column) -> Column:
    """Return whether the calendar has at least one active day."""
    return calendar.contains("1")


def count_active_days(calendar: Column) -> Column:
    """Return the number of active days."""
    return length(replace(calendar, lit("0")))


def longest_active_streak(calendar: Column) -> Column:
    """Return the length of the longest streak of consecutive active days."""
    streaks = regexp_extract_all(calendar, lit("1+"), 0)
    return coalesce(length(array_max(streaks)), lit(0))


def days_since_active(calendar: Column) -> Column:
    """Return the days since the last activity, counting the final day as 1; 0 if never active."""
    return instr(reverse(calendar), "1")
