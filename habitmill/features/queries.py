"""Preconfigured feature queries that read from a folder of logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitmill.features import (
    anchored,
    favourites,
    first_n,
    habits,
    last_n,
    lifecycle,
    linking,
    profiles,
    rolling,
    sessions,
    sketches,
    snapshot,
    subscriptions,
)
from habitmill.presets import RUN_DATE
from habitmill.sinks.tables import Store
from habitmill.sources.logs import Logs


def rolling_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each user's playback over the last seven days."""
    return rolling.rolling_engagement(
        Logs.from_folder(spark, folder).playback, RUN_DATE, 7
    )


def rolling_events(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each user's app events over the last 28 days."""
    return rolling.rolling_events(
        Logs.from_folder(spark, folder).app_events, RUN_DATE, 28
    )


def multi_horizon_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare playback over 7, 28 and 56 days to detect declining usage."""
    return rolling.multi_horizon_trend(
        Logs.from_folder(spark, folder).playback, RUN_DATE
    )


def rolling_feature_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling seven-day playback features for every user and date."""
    return rolling.rolling_history(Logs.from_folder(spark, folder).playback, 7)


def rolling_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one scoring row per user from the last 28 days of all logs."""
    return profiles.user_profile(Logs.from_folder(spark, folder), RUN_DATE, 28)


def rolling_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number and size of each user's listening sessions in the last 28 days."""
    return sessions.session_features(
        Logs.from_folder(spark, folder).playback, RUN_DATE, 28
    )


def most_recent_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's most recently played content type in the last 28 days."""
    playback = Logs.from_folder(spark, folder).playback
    return favourites.most_recent_value(playback, "content_type", RUN_DATE, 28)


def most_played_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top content type by playback time in the last 28 days."""
    playback = Logs.from_folder(spark, folder).playback
    return favourites.most_played_value(playback, "content_type", RUN_DATE, 28)


def most_frequent_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's most frequently played content type in the last 28 days."""
    playback = Logs.from_folder(spark, folder).playback
    return favourites.most_frequent_value(playback, "content_type", RUN_DATE, 28)


def favourite_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's favourite content type, title, playlist and device over 52 weeks."""
    return favourites.favourites(
        Logs.from_folder(spark, folder).playback, RUN_DATE, 364
    )


def snapshot_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate playback per member and cumulative window."""
    return snapshot.snapshot_engagement(
        Logs.from_folder(spark, folder).playback, RUN_DATE
    )


def snapshot_distinct_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute playback distinct counts per member over 52 weeks."""
    return snapshot.snapshot_distinct_engagement(
        Logs.from_folder(spark, folder).playback, RUN_DATE
    )


def snapshot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate app events per member and cumulative window."""
    return snapshot.snapshot_events(
        Logs.from_folder(spark, folder).app_events, RUN_DATE
    )


def snapshot_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct screens and tabs viewed per member over 52 weeks."""
    return snapshot.snapshot_distinct_events(
        Logs.from_folder(spark, folder).app_events, RUN_DATE
    )


def snapshot_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Count email and push notification events per member and cumulative window."""
    return snapshot.snapshot_messages(
        Logs.from_folder(spark, folder).message_events, RUN_DATE
    )


def snapshot_weekly_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each member's playback into 52 non-overlapping weekly buckets."""
    return snapshot.weekly_buckets(Logs.from_folder(spark, folder).playback, RUN_DATE)


def longest_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's longest streak of play days in the past year."""
    return habits.longest_streak(Logs.from_folder(spark, folder).playback, RUN_DATE)


def days_since_last_playback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days since each member's last playback within the past year."""
    return habits.days_since_last_playback(
        Logs.from_folder(spark, folder).playback, RUN_DATE
    )


def streak_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all streaks of consecutive play days for every user."""
    return habits.streak_history(Logs.from_folder(spark, folder).playback)


def first_n_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily playback for days 0 to 28 after each signup."""
    logs = Logs.from_folder(spark, folder)
    return first_n.daily_engagement(logs.playback, logs.subscriptions, 28)


def first_n_weekly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly playback distinct counts for the four weeks after each signup."""
    logs = Logs.from_folder(spark, folder)
    return first_n.weekly_engagement(logs.playback, logs.subscriptions, 27)


def first_n_daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate app events by ingestion date, up to day 28 after each signup."""
    logs = Logs.from_folder(spark, folder)
    return first_n.daily_events(logs.app_events, logs.subscriptions, 28)


def first_n_weekly_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct screens and tabs by ingestion week for the four weeks after each signup."""
    logs = Logs.from_folder(spark, folder)
    return first_n.weekly_events(logs.app_events, logs.subscriptions, 27)


def last_n_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily playback for days 0 to 56 before each paid end date."""
    logs = Logs.from_folder(spark, folder)
    return last_n.daily_engagement(logs.playback, logs.subscriptions, 56)


def last_n_weekly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly playback distinct counts for the eight weeks up to each paid end date."""
    logs = Logs.from_folder(spark, folder)
    return last_n.weekly_engagement(logs.playback, logs.subscriptions, 55)


def last_n_daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily app events for days 0 to 56 before each paid end date."""
    logs = Logs.from_folder(spark, folder)
    return last_n.daily_events(logs.app_events, logs.subscriptions, 56)


def last_n_weekly_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly distinct screens and tabs for the eight weeks up to each paid end date."""
    logs = Logs.from_folder(spark, folder)
    return last_n.weekly_events(logs.app_events, logs.subscriptions, 55)


def last_n_weekly_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly email and push events for the eight weeks up to each paid end date."""
    logs = Logs.from_folder(spark, folder)
    return last_n.weekly_messages(logs.message_events, logs.subscriptions, 55)


def dense_first_n_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build zero-filled daily sequences for the first 29 days of each signup."""
    return anchored.dense_sequences(Logs.from_folder(spark, folder), 28)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features as of 14 days before each paid end date."""
    return anchored.point_in_time_features(Logs.from_folder(spark, folder), 14)


def first_vs_last_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the first and last four weeks of each paid subscription."""
    return lifecycle.first_vs_last_weeks(Logs.from_folder(spark, folder), 28)


def subscription_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's continuous periods of subscription access."""
    return subscriptions.subscription_spells(
        Logs.from_folder(spark, folder).subscriptions
    )


def linked_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Group user IDs that share devices and aggregate their last 28 days of playback."""
    return linking.linked_account_features(
        Logs.from_folder(spark, folder).playback, RUN_DATE, 28
    )


def approx_snapshot_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Store weekly sketches, then estimate members' distinct counts per window from them."""
    table = Store.scratch(spark).table("weekly_sketches")
    table.append(
        sketches.weekly_sketches(Logs.from_folder(spark, folder).playback, RUN_DATE)
    )
    return sketches.estimate_snapshot_distincts(table.read(), RUN_DATE)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches, then estimate 7-day and 28-day active users per content type."""
    table = Store.scratch(spark).table("daily_user_sketches")
    table.append(sketches.daily_user_sketches(Logs.from_folder(spark, folder).playback))
    return sketches.estimate_active_users(table.read())


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of member usage per window."""
    return sketches.feature_quantiles(
        Logs.from_folder(spark, folder).playback, RUN_DATE
    )
