"""Predefined queries that run the data quality checks on a folder of logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitmill.features import snapshot
from habitmill.functions.dates import DAYS_PER_WEEK, DateRange, add_days
from habitmill.presets import RUN_DATE
from habitmill.quality import (
    correlations,
    distributions,
    screening,
    sources,
    subscriptions,
)
from habitmill.sources.logs import Logs


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each log that violate each rule."""
    return sources.source_quality_report(Logs.from_folder(spark, folder))


def subscription_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report anchor dates with multiple subscription rows and the resulting overcount of plays."""
    return subscriptions.subscription_conflicts(Logs.from_folder(spark, folder))


def event_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise app event arrival delays by event date."""
    return sources.event_lateness(Logs.from_folder(spark, folder).app_events)


def arrival_day_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Count events attributed to another day or dropped, for each of the first 28 days."""
    return subscriptions.arrival_day_shift(Logs.from_folder(spark, folder), 28)


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members included in and missing from the snapshot tables."""
    return sources.snapshot_coverage(Logs.from_folder(spark, folder), RUN_DATE)


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every feature column of the wide engagement snapshot."""
    df = snapshot.snapshot_engagement_table(
        Logs.from_folder(spark, folder).playback, RUN_DATE
    )
    return distributions.feature_summary(df, snapshot.KEYS)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 28-day usage drift in each of the last 13 weeks against the week preceding them."""
    *dates, baseline = (
        add_days(RUN_DATE, -DAYS_PER_WEEK * weeks_ago) for weeks_ago in range(14)
    )
    return distributions.feature_drift(
        Logs.from_folder(spark, folder).playback, baseline, dates
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the snapshot features to identify redundant ones."""
    logs = Logs.from_folder(spark, folder)
    keys = list(snapshot.KEYS)
    engagement = snapshot.snapshot_engagement_table(logs.playback, RUN_DATE)
    events = snapshot.snapshot_events_table(
        logs.app_events, logs.message_events, RUN_DATE
    )
    return correlations.feature_correlations(
        engagement.join(events, keys, "full"), keys
    )


def renewal_feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well each last-56-day feature alone separates renewals from lapses in 2023."""
    end_dates = DateRange.between("2023-01-01", "2023-12-31")
    return screening.screen_renewal_features(
        Logs.from_folder(spark, folder), end_dates, 56
    )
