"""Forecast each active user's playback minutes over the coming weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, lit, log1p

from habitmill.features import signals as S
from habitmill.features.anchored import build_lookback_windows
from habitmill.features.habits import RECENCY, play_habits
from habitmill.functions.dates import DAYS_PER_WEEK, DateRange, Dates, as_dates
from habitmill.functions.vocabulary import SNAPSHOT, USER
from habitmill.models.linear import LinearModel
from habitmill.operators.reshape import feature_names
from habitmill.sources.logs import Logs

KEYS = [USER, SNAPSHOT]
TARGET = "actual_minutes"

_WEEKS = (1, 2, 4, 12)
_SIGNALS = (S.PLAYS, S.PLAY_DAYS, S.PLAYBACK_MINUTES)


def build_forecast_examples(
    logs: Logs, snapshot_dates: Dates, horizon_days: int = 28
) -> DataFrame:
    """Build examples for users with playback in the ``horizon_days`` before each snapshot date.

    The target is minutes played in the ``horizon_days`` starting on that date. The features are
    rolling usage, streak and recency, all computed from data before the date.
    """
    dates = as_dates(snapshot_dates)
    lookback_weeks = max(*_WEEKS, horizon_days // DAYS_PER_WEEK + 1)
    scan_range = DateRange.before(dates, DAYS_PER_WEEK * lookback_weeks).padded(
        after=horizon_days
    )
    target_sql = S.PLAYBACK_MINUTES.total(
        f"{S.OFFSET} BETWEEN 0 AND {horizon_days - 1}"
    )
    usage = (
        S.aggregate_daily_signals(logs, _SIGNALS, scan_range)
        .withColumn(SNAPSHOT, explode(lit(dates)))
        .withColumn(S.OFFSET, datediff(S.DAY, SNAPSHOT))
        .groupBy(*KEYS)
        .agg(
            *S.window_totals(_SIGNALS, build_lookback_windows(_WEEKS)),
            expr(f"greatest({target_sql}, 0) AS {TARGET}"),
        )
    )
    habits = play_habits(logs.playback, dates, lookback_weeks, id_prefix=None)
    return usage.join(habits.filter(col(RECENCY) <= horizon_days), KEYS)


def fit_forecast(examples: DataFrame) -> LinearModel:
    """Fit a regression on ln(1 + minutes) so that heavy users do not dominate the loss."""
    feature_cols = feature_names(examples, [*KEYS, TARGET])
    return LinearModel.fit(examples, feature_cols, log1p(TARGET), "gaussian")


def forecast_minutes(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Return the keys, actual minutes and ``predicted_minutes`` for each example."""
    return model.predict(examples, "expected").selectExpr(
        *KEYS, TARGET, "expm1(greatest(expected, 0D)) AS predicted_minutes"
    )
