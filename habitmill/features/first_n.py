"""Standard features for the first N days after signup. See ``cohorts`` for the aggregation rules.

``signup_dates`` accepts a single date, multiple dates, or None for all cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from habitmill.features.cohorts import Cohort, events, plays
from habitmill.functions.dates import Dates


def daily_engagement(
    playback: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    signup_dates: Dates | None = None,
) -> DataFrame:
    """Compute playback measures per ``days_from_signup``."""
    return Cohort.first_n(subscriptions, horizon_days, signup_dates).daily(
        plays(playback)
    )


def weekly_engagement(
    playback: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    signup_dates: Dates | None = None,
) -> DataFrame:
    """Compute distinct-count playback measures per ``weeks_from_signup``."""
    return Cohort.first_n(subscriptions, horizon_days, signup_dates).weekly(
        plays(playback)
    )


def daily_events(
    app_events: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    signup_dates: Dates | None = None,
    by_arrival: bool = True,
) -> DataFrame:
    """Compute app event measures per ``days_from_signup``."""
    cohort = Cohort.first_n(subscriptions, horizon_days, signup_dates)
    return cohort.daily(events(app_events, by_arrival))


def weekly_events(
    app_events: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    signup_dates: Dates | None = None,
    by_arrival: bool = True,
) -> DataFrame:
    """Count screens and tabs viewed per ``weeks_from_signup``."""
    cohort = Cohort.first_n(subscriptions, horizon_days, signup_dates)
    return cohort.weekly(events(app_events, by_arrival))


def engagement_table(
    playback: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    signup_dates: Dates | None = None,
    observed_periods: bool = False,
) -> DataFrame:
    """Return daily and weekly playback measures in one wide row per user and signup date."""
    cohort = Cohort.first_n(subscriptions, horizon_days, signup_dates)
    return cohort.table(plays(playback), observed_periods)


def events_table(
    app_events: DataFrame,
    subscriptions: DataFrame,
    horizon_days: int,
    signup_dates: Dates | None = None,
    observed_periods: bool = False,
    by_arrival: bool = True,
) -> DataFrame:
    """Return daily and weekly app event measures in one wide row per user and signup date."""
    cohort = Cohort.first_n(subscriptions, horizon_days, signup_dates)
    return cohort.table(events(app_events, by_arrival), observed_periods)
