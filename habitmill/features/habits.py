"""Streak and recency features. A play day is any day with at least one playback row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullifzero

from habitmill.functions.columns import has_user, total_minutes
from habitmill.functions.dates import (
    DAYS_PER_WEEK,
    DateRange,
    Dates,
    as_dates,
    require_at_least,
)
from habitmill.functions.vocabulary import MEMBER_PREFIX, SNAPSHOT, USER
from habitmill.operators import calendars
from habitmill.operators.intervals import FIRST_DAY, LAST_DAY, merge_spans, with_span

RECENCY = "days_since_last_playback"


def streak_column_name(horizon_weeks: int) -> str:
    return f"longest_streak_last{horizon_weeks}weeks"


def habit_lookback_days(horizon_weeks: int) -> int:
    """Return the streak and recency lookback in days, adding one so 52 weeks cover 365 days."""
    require_at_least(1, horizon_weeks=horizon_weeks)
    return DAYS_PER_WEEK * horizon_weeks + 1


def habit_columns(date_range: DateRange, horizon_weeks: int) -> dict[str, Column]:
    """Build the streak and recency columns as of ``snapshot_date``.

    Expects an activity calendar covering ``date_range``. Both columns are null for inactive users.
    """
    lookback_days = habit_lookback_days(horizon_weeks)
    activity = calendars.slice_calendar(
        date_range, f"{SNAPSHOT} - {lookback_days}", lookback_days
    )
    return {
        streak_column_name(horizon_weeks): nullifzero(
            calendars.longest_active_streak(activity).cast("bigint")
        ),
        RECENCY: nullifzero(calendars.days_since_active(activity)),
    }


def play_habits(
    playback: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Compute the longest streak and days since last playback per user and snapshot date.

    The lookback window is ``horizon_weeks`` weeks plus one day, so 52 weeks cover a full year.
    Streaks are truncated at the window boundaries. Users with no playback in it are omitted.
    """
    dates = as_dates(snapshot_dates)
    date_range = DateRange.before(dates, habit_lookback_days(horizon_weeks))
    return (
        calendars.build_activity_calendars(
            playback.filter(has_user(id_prefix)), "dt", date_range
        )
        .withColumn(SNAPSHOT, explode(lit(dates)))
        .withColumns(habit_columns(date_range, horizon_weeks))
        .dropna(subset=RECENCY)
        .drop(calendars.CALENDAR)
    )


def longest_streak(
    playback: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Return each user's longest streak of consecutive play days. See ``play_habits``."""
    return play_habits(playback, snapshot_dates, horizon_weeks, id_prefix).drop(RECENCY)


def days_since_last_playback(
    playback: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Return the number of days since each user's last playback. See ``play_habits``."""
    habits_df = play_habits(playback, snapshot_dates, horizon_weeks, id_prefix)
    return habits_df.drop(streak_column_name(horizon_weeks))


def streak_history(playback: DataFrame) -> DataFrame:
    """Return all playback streaks, numbered per user, with the gap since the previous streak."""
    daily_df = (
        playback.filter(has_user() & col("dt").isNotNull())
        .groupBy(USER, "dt")
        .agg(F.sum("playback_ms").alias("playback_ms"))
    )
    streaks_df = merge_spans(
        with_span(daily_df, col("dt"), col("dt")),
        [total_minutes().alias("playback_minutes")],
    )
    return streaks_df.selectExpr(
        USER,
        "number AS streak_number",
        f"{FIRST_DAY} AS start_date",
        f"{LAST_DAY} AS end_date",
        f"datediff({LAST_DAY}, {FIRST_DAY}) + 1 AS streak_days",
        "gap_days",
        "playback_minutes",
    )
