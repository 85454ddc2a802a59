"""Column expressions and predicates shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, upper, when

from habitmill.functions.vocabulary import (
    LONG_PLAY_MS,
    MS_PER_MINUTE,
    PAID_END,
    TRIAL_END,
    USER,
)


def has_user(id_prefix: str | None = None) -> Column:
    """Check that the user ID is non-null and starts with ``id_prefix``, if given, ignoring case."""
    has_id = col(USER).isNotNull()
    return has_id & upper(USER).startswith(id_prefix.upper()) if id_prefix else has_id


def is_long_play() -> Column:
    """Check whether playback exceeds ``LONG_PLAY_MS``, to exclude accidental plays."""
    return col("playback_ms") > LONG_PLAY_MS


def access_end() -> Column:
    """Return the last day of access: the paid end date, falling back to the trial end date."""
    return coalesce(PAID_END, TRIAL_END)


def total_minutes(milliseconds: Column | str = "playback_ms") -> Column:
    """Sum ``milliseconds`` as integers, then convert to minutes. Return 0 if all are null."""
    return coalesce(F.sum(milliseconds), lit(0)) / MS_PER_MINUTE


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return when(denominator > 0, numerator / denominator)
