"""Member features over cumulative windows of whole weeks before a snapshot date.

Window ``last_<w>w`` covers rows dated 1 to 7w days before the snapshot date. Windows longer than
the horizon are omitted, and a user has a row only for windows in which they have log rows. Feature
functions accept one or more dates; multiple dates share a single pass over the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, datediff, expr, lit, when

from habitmill.features.habits import habit_columns, habit_lookback_days
from habitmill.functions import measures as M
from habitmill.functions.columns import has_user
from habitmill.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    DateRange,
    Dates,
    as_date,
    as_dates,
)
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import MEMBER_PREFIX, SNAPSHOT, SNAPSHOT_WEEKS, USER
from habitmill.operators import calendars, totals
from habitmill.operators.reshape import pivot_wide
from habitmill.operators.trailing import HORIZON, summarise_trailing

WINDOW = "weeks_before_snapshot"
KEYS = (USER, SNAPSHOT)

ENGAGEMENT_MEASURES = M.without(M.engagement_measures("daily"), M.OVERALL_CONSUMED.name)

# Snapshots take their email counts from the message log instead.
EVENT_MEASURES = M.without(M.event_measures(), "email_opens", "email_clicks")

MESSAGE_MEASURES = M.message_measures()


def window_label(weeks_expr: str) -> Column:
    """Build the ``last_<w>w`` label from a SQL expression for the window length in weeks."""
    return expr(f"concat('last_', {weeks_expr}, 'w') AS {WINDOW}")


def week_number(snapshot_date: DateLike, date_col: str) -> Column:
    """Return the week index: 1 for days 1 to 7 before the snapshot, 2 for days 8 to 14, etc."""
    age_days = datediff(lit(as_date(snapshot_date)), date_col)
    return ceil(age_days / DAYS_PER_WEEK).cast("int")


def window_days(
    horizon_weeks: int, windows: Sequence[int] = SNAPSHOT_WEEKS
) -> list[int]:
    """Return the lengths in days of the ``windows`` within the horizon, in ascending order."""
    return [
        DAYS_PER_WEEK * weeks
        for weeks in sorted(set(windows))
        if weeks <= horizon_weeks
    ]


def label_windows(long_df: DataFrame, measures: Measures) -> DataFrame:
    """Select the long-format snapshot columns, replacing ``horizon_days`` with a window label."""
    return long_df.select(
        *KEYS, window_label(f"{HORIZON} div {DAYS_PER_WEEK}"), *M.names(measures)
    )


def snapshot_features(
    df: DataFrame,
    date_col: str,
    measures: Measures,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> DataFrame:
    """Compute ``measures`` over a log per user, snapshot date and ``weeks_before_snapshot``."""
    horizons = window_days(horizon_weeks, windows)
    members_df = df.filter(has_user(id_prefix) if horizons else lit(False))
    long_df = summarise_trailing(
        members_df, date_col, snapshot_dates, horizons or [1], measures
    )
    return label_windows(long_df, measures)


def snapshot_engagement(
    playback: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> DataFrame:
    """Compute playback engagement per member. ``distinct_daily_*`` cover the whole window."""
    return snapshot_features(
        playback,
        "dt",
        ENGAGEMENT_MEASURES,
        snapshot_dates,
        horizon_weeks,
        id_prefix,
        windows,
    )


def snapshot_events(
    app_events: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> DataFrame:
    """Compute app event features per member and window, using the client-side date."""
    return snapshot_features(
        app_events,
        "client_dt",
        EVENT_MEASURES,
        snapshot_dates,
        horizon_weeks,
        id_prefix,
        windows,
    )


def snapshot_messages(
    message_events: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> DataFrame:
    """Count email and push notification events per member and window."""
    return snapshot_features(
        message_events,
        "dt",
        MESSAGE_MEASURES,
        snapshot_dates,
        horizon_weeks,
        id_prefix,
        windows,
    )


def snapshot_distinct_engagement(
    playback: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Compute 52-week playback distinct counts per member. Empty if the horizon is shorter."""
    measures = M.distinct_count_measures("weekly")
    return snapshot_features(
        playback,
        "dt",
        measures,
        snapshot_dates,
        horizon_weeks,
        id_prefix,
        SNAPSHOT_WEEKS[-1:],
    )


def snapshot_distinct_events(
    app_events: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Count distinct screens and tabs per member over 52 weeks. Empty if the horizon is shorter."""
    measures = M.screen_measures()
    windows = SNAPSHOT_WEEKS[-1:]
    return snapshot_features(
        app_events,
        "client_dt",
        measures,
        snapshot_dates,
        horizon_weeks,
        id_prefix,
        windows,
    )


def pivot_windows(
    long_df: DataFrame, horizon_weeks: int, windows: Sequence[int] = SNAPSHOT_WEEKS
) -> DataFrame:
    """Pivot long-format snapshot rows to ``last_<w>w_<measure>``, with nulls for empty windows."""
    measure_names = [name for name in long_df.columns if name not in (*KEYS, WINDOW)]
    return pivot_wide(
        long_df, KEYS, WINDOW, _window_layout(measure_names, horizon_weeks, windows)
    )


def _window_layout(
    measure_names: list[str], horizon_weeks: int, windows: Sequence[int]
) -> dict:
    horizons = window_days(horizon_weeks, windows)
    if not horizons:
        raise ValueError(f"no window fits into a horizon of {horizon_weeks} weeks")
    return {f"last_{days // DAYS_PER_WEEK}w": measure_names for days in horizons}


def snapshot_engagement_table(
    playback: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
    habit_weeks: int = 52,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
    lazy: bool = True,
) -> DataFrame:
    """Build one wide row per member and date with playback per window, longest streak and recency.

    Streak and recency look back ``habit_weeks``, regardless of ``horizon_weeks``. Their lookback
    is treated as an extra window, whose play days are aggregated alongside the sums.

    Args:
        lazy: Passed to ``summarise_trailing``. Jobs that write the table immediately disable it.
    """
    layout = _window_layout(M.names(ENGAGEMENT_MEASURES), horizon_weeks, windows)
    dates = as_dates(snapshot_dates)
    habit_days = habit_lookback_days(habit_weeks)
    span = DateRange.before(dates, habit_days)
    bitmap = calendars.bitmap_word_exprs("dt", span)
    habit_cols = habit_columns(span, habit_weeks)
    members_df = playback.filter(has_user(id_prefix))
    horizons = [*window_days(horizon_weeks, windows), habit_days]
    is_habit = col(HORIZON) == habit_days
    label = when(is_habit, "habits").otherwise(
        window_label(f"{HORIZON} div {DAYS_PER_WEEK}")
    )
    long_df = (
        summarise_trailing(
            members_df, "dt", dates, horizons, ENGAGEMENT_MEASURES, bitmap, lazy
        )
        .withColumns(
            {
                WINDOW: label,
                calendars.CALENDAR: calendars.calendar_from_bitmap(bitmap, span),
            }
        )
        .withColumns(
            {name: when(is_habit, value) for name, value in habit_cols.items()}
        )
    )
    # Counts are null only for empty windows. Check the longest window, as it contains the others.
    return (
        pivot_wide(long_df, KEYS, WINDOW, layout | {"habits": list(habit_cols)})
        .withColumnsRenamed({f"habits_{name}": name for name in habit_cols})
        .dropna(subset=f"{list(layout)[-1]}_{M.CONTENT_STARTS.name}")
    )


def snapshot_events_table(
    app_events: DataFrame,
    message_events: DataFrame,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> DataFrame:
    """Build one wide row of event and message features per date and member with app events."""
    events = snapshot_events(
        app_events, snapshot_dates, horizon_weeks, id_prefix, windows
    )
    messages = snapshot_messages(
        message_events, snapshot_dates, horizon_weeks, id_prefix, windows
    )
    return pivot_windows(events, horizon_weeks, windows).join(
        pivot_windows(messages, horizon_weeks, windows), list(KEYS), "left"
    )


def weekly_buckets(
    playback: DataFrame,
    snapshot_date: DateLike,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Aggregate each member's playback into a non-cumulative weekly time series.

    ``week_number`` 1 is the latest week. ``new_titles`` counts the titles whose first play by the
    member within the horizon falls in that week.
    """
    scan_range = DateRange.before(snapshot_date, DAYS_PER_WEEK * horizon_weeks)
    plays = playback.filter(has_user(id_prefix) & scan_range.covers("dt"))
    measures = [*M.distinct_count_measures("weekly"), M.PLAY_DAYS, M.PLAYBACK_MINUTES]
    keys = [USER, "week_number"]
    projected_df = totals.project_contributions(
        plays.withColumn("week_number", week_number(snapshot_date, "dt")),
        keys,
        measures,
    )
    weekly_df = totals.finalise_measures(
        totals.aggregate_single_pass(projected_df, keys, measures), keys, measures
    )
    new_title_counts = (
        plays.filter(col("content_id").isNotNull())
        .groupBy(USER, "content_id")
        .agg(F.min("dt").alias("dt"))
        .groupBy(USER, week_number(snapshot_date, "dt").alias("week_number"))
        .count()
    )
    return weekly_df.join(new_title_counts, keys, "left").select(
        USER,
        lit(as_date(snapshot_date)).alias(SNAPSHOT),
        "week_number",
        *M.names(measures),
        coalesce("count", lit(0)).alias("new_titles"),
    )
