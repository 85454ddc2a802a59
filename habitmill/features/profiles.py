"""Compact per-user features for scoring and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, last_day, lit, when

from habitmill.features import signals as S
from habitmill.features.habits import RECENCY
from habitmill.features.subscriptions import access_states
from habitmill.functions import measures as M
from habitmill.functions.columns import has_user
from habitmill.functions.dates import DAYS_PER_WEEK, DateLike, DateRange, as_date
from habitmill.functions.vocabulary import SNAPSHOT, USER
from habitmill.operators.totals import summarise
from habitmill.sources.logs import Logs

PROFILE_SIGNALS = (
    S.PLAY_DAYS,
    S.PLAYBACK_MINUTES,
    S.app_event("app_starts"),
    S.message_signal("emails_opened"),
    S.message_signal("pushnotifications_opened"),
)

WEEKLY_MEASURES = (M.CONTENT_STARTS, M.TITLES, M.PLAYBACK_MINUTES)


def user_profile(
    logs: Logs, snapshot_date: DateLike, horizon_days: int = 28
) -> DataFrame:
    """Build one row per active user with activity totals, recency and access state.

    A user is active if they appear in any activity log 1 to ``horizon_days`` days before the
    snapshot date.
    """
    snapshot_lit = lit(as_date(snapshot_date))
    activity_signals = [S.APP_EVENTS, S.Signal("messages", "message_events")]
    daily_df = S.aggregate_daily_signals(
        logs,
        [*PROFILE_SIGNALS, *activity_signals],
        DateRange.before(snapshot_date, horizon_days),
    )
    last_play_date = F.max(when(col(S.PLAY_DAYS.name) > 0, col(S.DAY)))
    activity_df = daily_df.groupBy(USER).agg(
        snapshot_lit.alias(SNAPSHOT),
        *(expr(signal.total()).alias(signal.name) for signal in PROFILE_SIGNALS),
        datediff(snapshot_lit, last_play_date).alias(RECENCY),
    )
    access_states_df = access_states(logs.subscriptions, snapshot_date)
    return activity_df.join(access_states_df, USER, "left").fillna(
        "none", ["access_state"]
    )


def weekly_features(playback: DataFrame, snapshot_date: DateLike) -> DataFrame:
    """Aggregate starts, titles and minutes for users who played in the week before the snapshot."""
    week_df = playback.filter(
        has_user() & DateRange.before(snapshot_date, DAYS_PER_WEEK).covers("dt")
    )
    return summarise(week_df, [USER], WEEKLY_MEASURES).select(
        USER, lit(as_date(snapshot_date)).alias(SNAPSHOT), *M.names(WEEKLY_MEASURES)
    )


def monthly_features(logs: Logs) -> DataFrame:
    """Aggregate play days and minutes per user and month.

    The snapshot date is the first day of the next month, when the totals become available.
    """
    available_date = date_add(last_day(S.DAY), 1).alias(SNAPSHOT)
    return (
        S.aggregate_daily_signals(logs, [S.PLAYBACK_MS])
        .groupBy(USER, available_date)
        .agg(*S.play_totals())
    )
