"""Sessionization of playback events and per-user features for session count and length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, lit, when

from habitmill.functions.columns import has_user, total_minutes
from habitmill.functions.dates import DateLike, DateRange, as_date, require_at_least
from habitmill.functions.vocabulary import SNAPSHOT, USER

_MICROS_PER_MINUTE = 60_000_000


def _to_wall_clock_micros(timestamp_col: str) -> Column:
    """Return microseconds since 0001-01-01, using wall-clock fields to avoid time zone effects."""
    days = f"bigint(datediff(date({timestamp_col}), DATE '0001-01-01'))"
    minutes = f"({days} * 24 + hour({timestamp_col})) * 60 + minute({timestamp_col})"
    micros = f"bigint(extract(SECOND FROM {timestamp_col}) * 1000000)"
    return expr(f"({minutes}) * {_MICROS_PER_MINUTE} + {micros}")


def listening_sessions(playback: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Return one row per user and ``session``, with its ``plays`` and ``playback_minutes``.

    A play begins a new session if it starts more than ``pause_minutes`` after the user's previous
    play started. Plays with a null start time are dropped. A session gap cannot occur within a time
    bucket of that length, so plays are pre-aggregated into buckets and only the buckets are sorted.
    """
    require_at_least(1, pause_minutes=pause_minutes)
    gap_micros = pause_minutes * _MICROS_PER_MINUTE
    time_buckets = (
        playback.filter(has_user() & col("content_start_time").isNotNull())
        .withColumn("start", _to_wall_clock_micros("content_start_time"))
        .groupBy(USER, expr(f"start div {gap_micros} AS slot"))
        .agg(
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            count("*").alias("plays"),
            F.sum("playback_ms").alias("playback_ms"),
        )
    )
    user_window = Window.partitionBy(USER).orderBy("slot")
    is_same_session = (
        col("first_start") - lag("last_start").over(user_window) <= gap_micros
    )
    return (
        time_buckets.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(user_window))
        .groupBy(USER, "session")
        .agg(F.sum("plays").alias("plays"), total_minutes().alias("playback_minutes"))
    )


def session_features(
    playback: DataFrame,
    snapshot_date: DateLike,
    horizon_days: int = 28,
    pause_minutes: int = 30,
) -> DataFrame:
    """Compute per-user session counts and sizes over the ``horizon_days`` before the snapshot."""
    recent_plays = playback.filter(
        DateRange.before(snapshot_date, horizon_days).covers("dt")
    )
    return (
        listening_sessions(recent_plays, pause_minutes)
        .groupBy(USER)
        .agg(
            lit(as_date(snapshot_date)).alias(SNAPSHOT),
            count("*").alias("sessions"),
            avg("plays").alias("plays_per_session"),
            avg("playback_minutes").alias("minutes_per_session"),
            F.max("playback_minutes").alias("longest_session_minutes"),
        )
    )
