"""Model features computed relative to each row's anchor date, retaining inactive users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_sub

from habitmill.features import signals as S
from habitmill.features.subscriptions import paid_ends, signups
from habitmill.functions.dates import DAYS_PER_WEEK, DateRange
from habitmill.functions.vocabulary import PAID_END, SIGNUP, SNAPSHOT, USER
from habitmill.sources.logs import Logs

POINT_IN_TIME_SIGNALS = (
    S.PLAY_DAYS,
    S.PLAYBACK_MINUTES,
    S.app_event("app_starts"),
    S.message_signal("emails_opened"),
)


def build_lookback_windows(weeks: Sequence[int]) -> S.Windows:
    """Build cumulative ``last_<w>w_`` windows that end the day before the anchor date."""
    return {
        f"last_{num_weeks}w_": (-DAYS_PER_WEEK * num_weeks, -1) for num_weeks in weeks
    }


def point_in_time_features(
    logs: Logs,
    lead_days: int = 14,
    weeks: Sequence[int] = (1, 4, 8),
    signals: Sequence[S.Signal] = POINT_IN_TIME_SIGNALS,
) -> DataFrame:
    """Compute features as of ``lead_days`` before each paid period ends, leaving time to act."""
    anchors = paid_ends(logs.subscriptions).select(
        USER, PAID_END, date_sub(PAID_END, lead_days).alias(SNAPSHOT)
    )
    daily_signals = S.aggregate_daily_signals(logs, signals)
    return S.add_anchored_totals(
        anchors, SNAPSHOT, daily_signals, signals, build_lookback_windows(weeks)
    )


def dense_sequences(logs: Logs, horizon_days: int = 28) -> DataFrame:
    """Build playback and app start arrays for days 0 to H after each signup, for sequence models.

    The arrays are dense: days without activity or without access are zero-filled.
    """
    signals = (S.PLAYBACK_MS, S.app_event("app_starts"))
    anchors = signups(logs.subscriptions)
    joined = S.join_days_around_anchor(
        anchors, SIGNUP, S.aggregate_daily_signals(logs, signals), 0, horizon_days
    )
    series = (
        S.daily_series(signal, horizon_days, f"{S.DAY} <= access_end").alias(
            f"daily_{signal.name}"
        )
        for signal in signals
    )
    return joined.groupBy(*anchors.columns).agg(*series)


def early_playback(
    logs: Logs, horizon_days: int = 7, signup_dates: DateRange | None = None
) -> DataFrame:
    """Sum play days and minutes over days 0 to H per signup with plays, regardless of access."""
    anchors = signups(logs.subscriptions).select(USER, SIGNUP)
    scan_range = None
    if signup_dates is not None:
        anchors = anchors.filter(signup_dates.covers(SIGNUP))
        scan_range = signup_dates.padded(after=horizon_days)
    daily_signals = S.aggregate_daily_signals(logs, [S.PLAYBACK_MS], scan_range)
    joined = S.join_days_around_anchor(
        anchors, SIGNUP, daily_signals, 0, horizon_days, "inner"
    )
    return joined.groupBy(USER, SIGNUP).agg(*S.play_totals())
