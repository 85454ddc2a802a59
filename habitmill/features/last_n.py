"""Standard features for the last N days of a paid subscription. See ``cohorts`` for the rules.

``end_dates`` accepts one or more paid end dates, or None to include all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from habitmill.features.cohorts import Cohort, events, messages, plays
from habitmill.functions.dates import Dates


def daily_engagement(
    playback: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    end_dates: Dates | None = None,
) -> DataFrame:
    """Aggregate playback measures by ``days_until_cancel``."""
    return Cohort.last_n(subscriptions, horizon_days, end_dates).daily(plays(playback))


def weekly_engagement(
    playback: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    end_dates: Dates | None = None,
) -> DataFrame:
    """Compute playback distinct counts by ``weeks_until_cancel``."""
    return Cohort.last_n(subscriptions, horizon_days, end_dates).weekly(plays(playback))


def daily_events(
    app_events: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    end_dates: Dates | None = None,
) -> DataFrame:
    """Aggregate app event measures by ``days_until_cancel``."""
    return Cohort.last_n(subscriptions, horizon_days, end_dates).daily(
        events(app_events)
    )


def weekly_events(
    app_events: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    end_dates: Dates | None = None,
) -> DataFrame:
    """Count distinct screens and tabs viewed by ``weeks_until_cancel``."""
    return Cohort.last_n(subscriptions, horizon_days, end_dates).weekly(
        events(app_events)
    )


def weekly_messages(
    message_events: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    end_dates: Dates | None = None,
) -> DataFrame:
    """Count email and push notification events by ``weeks_until_cancel``."""
    return Cohort.last_n(subscriptions, horizon_days, end_dates).weekly(
        messages(message_events)
    )


def engagement_table(
    playback: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    end_dates: Dates | None = None,
    observed_periods: bool = False,
) -> DataFrame:
    """Pivot daily and weekly playback features to one row per user and paid end date."""
    cohort = Cohort.last_n(subscriptions, horizon_days, end_dates)
    return cohort.table(plays(playback), observed_periods)


def events_table(
    app_events: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    end_dates: Dates | None = None,
    observed_periods: bool = False,
) -> DataFrame:
    """Pivot daily and weekly app event features to one row per user and paid end date."""
    cohort = Cohort.last_n(subscriptions, horizon_days, end_dates)
    return cohort.table(events(app_events), observed_periods)
