"""Preconfigured report queries over a folder of logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitmill.functions.dates import DateRange
from habitmill.presets import LOGGED_DAYS, RUN_DATE
from habitmill.reports import audience, messaging, projection, retention
from habitmill.sources.logs import Logs

# Start dates of trials that have ended and are fully covered by the logs.
FINISHED_TRIALS = DateRange.between(LOGGED_DAYS.first, "2024-02-29")


def daily_subscriber_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscribers, paying users and active subscribers for each logged day."""
    logs = Logs.from_folder(spark, folder)
    return audience.daily_subscriber_activity(
        logs.playback, logs.subscriptions, LOGGED_DAYS
    )


def active_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and 28-day active users for each date."""
    return audience.active_user_counts(Logs.from_folder(spark, folder).playback)


def activity_state_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the number of existing users in each activity state over the next 26 weeks."""
    return projection.activity_state_projection(
        Logs.from_folder(spark, folder).playback, RUN_DATE
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for each monthly cohort over its first year."""
    return retention.cohort_retention(Logs.from_folder(spark, folder), LOGGED_DAYS)


def cancel_countdown_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily playback over the last 56 paid days, split by renewal status."""
    return retention.cancel_countdown_curve(
        Logs.from_folder(spark, folder), LOGGED_DAYS
    )


def trial_conversion_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trial conversion rates by signup month and first-week play days."""
    return retention.trial_conversion_by_activity(
        Logs.from_folder(spark, folder), FINISHED_TRIALS
    )


def paid_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute subscription survival curves, split by playback in the first paid week."""
    return retention.paid_survival_curve(Logs.from_folder(spark, folder), LOGGED_DAYS)


def message_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly open and play rates per channel for active and dormant users."""
    return messaging.message_response(Logs.from_folder(spark, folder))
