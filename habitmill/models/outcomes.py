"""Binary subscription outcomes: churn, trial conversion and renewal.

Each has an *examples* table of keys, a label and features. To avoid leakage, the features use no
data from after the prediction time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, explode, expr, lit, when

from habitmill.features import signals as S
from habitmill.features.anchored import build_lookback_windows
from habitmill.features.subscriptions import is_paid_on, paid_ends, trials
from habitmill.functions.columns import has_user
from habitmill.functions.dates import DAYS_PER_WEEK, DateRange, Dates, as_dates
from habitmill.functions.vocabulary import (
    PAID_END,
    PAID_START,
    SIGNUP,
    SNAPSHOT,
    TRIAL_END,
    TRIAL_START,
    USER,
)
from habitmill.models.linear import LinearModel
from habitmill.operators.reshape import feature_names
from habitmill.sources.logs import Logs

DAYS_PER_YEAR = 365

# Leap years can shift an anniversary up to this many days past a multiple of 365.
LEAP_DAYS = 2

USAGE_SIGNALS = (
    S.PLAY_DAYS,
    S.PLAYBACK_MINUTES,
    S.APP_DAYS,
    S.app_event("app_starts"),
    S.app_event("subscription_amended"),
    S.app_event("survey_starts"),
)
MESSAGE_SIGNALS = (
    S.message_signal("emails_opened"),
    S.message_signal("emails_unsubscribed"),
    S.message_signal("pushnotifications_opened"),
)


@dataclass(frozen=True)
class Outcome:
    """Column names for an outcome's anchor date, label and predicted probability."""

    anchor: str
    label: str
    probability: str

    def fit(self, examples: DataFrame) -> LinearModel:
        """Fit a logistic regression using every column except the keys and label as a feature."""
        feature_cols = feature_names(examples, [USER, self.anchor, self.label])
        return LinearModel.fit(examples, feature_cols, col(self.label), "binomial")

    def score(self, model: LinearModel, examples: DataFrame) -> DataFrame:
        """Return the keys, label and predicted probability for each example."""
        predictions = model.predict(examples, self.probability)
        return predictions.select(USER, self.anchor, self.label, self.probability)


CHURN = Outcome(SNAPSHOT, "churned", "churn_probability")
CONVERSION = Outcome(SIGNUP, "converted", "conversion_probability")
RENEWAL = Outcome(PAID_END, "renewed", "renewal_probability")


def _days_since(signal: S.Signal, output_col: str, lookback_days: int) -> Column:
    """Return days from the signal's last activity to the anchor, or ``lookback_days + 1`` if none."""
    latest_offset_sql = f"max(if({signal.name} > 0, {S.OFFSET}, NULL))"
    return expr(f"coalesce(-{latest_offset_sql}, {lookback_days + 1}) AS {output_col}")


def _recency_features(lookback_days: int) -> list[Column]:
    return [
        _days_since(S.PLAY_DAYS, "days_since_last_playback", lookback_days),
        _days_since(S.APP_DAYS, "days_since_last_app_event", lookback_days),
    ]


def paying_users(
    subscriptions: DataFrame, snapshot_dates: Dates, horizon_days: int
) -> DataFrame:
    """Return the paying users on each snapshot date, with a churn label and tenure features.

    A user has churned if they are not paying ``horizon_days`` later. Features use only
    subscriptions whose paid period had started by the snapshot; paid end dates determine only the
    population and the label. The logs don't record a user's plan, but a long trial and a renewal on
    the anniversary both suggest an annual plan, which can only lapse at the next anniversary.
    """
    snapshot_date = col(SNAPSHOT)
    has_started = col(PAID_START) <= snapshot_date
    days_since_start = when(has_started, datediff(snapshot_date, PAID_START))
    tenure_days = F.max(days_since_start)
    current_period_days = F.min(days_since_start)
    trial_days = F.max(when(has_started, datediff(TRIAL_END, TRIAL_START)))
    renewal_offset = tenure_days - current_period_days
    flags = {
        "anniversary_ahead": current_period_days % DAYS_PER_YEAR + horizon_days
        >= DAYS_PER_YEAR,
        "renewed_on_anniversary": (renewal_offset >= DAYS_PER_YEAR)
        & (renewal_offset % DAYS_PER_YEAR <= LEAP_DAYS),
        "had_trial": trial_days.isNotNull(),
        "had_long_trial": trial_days > DAYS_PER_WEEK,
    }
    return (
        subscriptions.filter(has_user())
        .withColumn(SNAPSHOT, explode(lit(as_dates(snapshot_dates))))
        .groupBy(USER, SNAPSHOT)
        .agg(
            bool_or(is_paid_on(snapshot_date)).alias("paying"),
            (~bool_or(is_paid_on(snapshot_date + horizon_days))).alias(CHURN.label),
            tenure_days.alias("days_since_first_payment"),
            current_period_days.alias("days_in_current_period"),
            *(
                when(condition, 1).otherwise(0).alias(name)
                for name, condition in flags.items()
            ),
        )
        .filter("paying")
        .drop("paying")
    )


def build_churn_examples(
    logs: Logs, snapshot_dates: Dates, horizon_days: int = 56
) -> DataFrame:
    """Add usage and message features to ``paying_users`` over 1-, 4-, 8- and 26-week lookbacks."""
    lookback_weeks = (1, 4, 8, 26)
    lookback_days = DAYS_PER_WEEK * max(lookback_weeks)
    dates = as_dates(snapshot_dates)
    signals = (*USAGE_SIGNALS, *MESSAGE_SIGNALS)
    daily = S.aggregate_daily_signals(
        logs, signals, DateRange.before(dates, lookback_days)
    )
    users = paying_users(logs.subscriptions, dates, horizon_days)
    windows = build_lookback_windows(lookback_weeks)
    return S.add_anchored_totals(
        users, SNAPSHOT, daily, signals, windows, _recency_features(lookback_days)
    )


def build_conversion_examples(logs: Logs, signup_dates: DateRange) -> DataFrame:
    """Build examples with first-week usage features for trials started within ``signup_dates``."""
    windows = {"day0_": (0, 0), "days4to6_": (4, 6), "week1_": (0, 6)}
    daily = S.aggregate_daily_signals(logs, USAGE_SIGNALS, signup_dates.padded(after=6))
    trial_cohort = trials(logs.subscriptions).filter(signup_dates.covers(SIGNUP))
    return S.add_anchored_totals(trial_cohort, SIGNUP, daily, USAGE_SIGNALS, windows)


def build_renewal_examples(
    logs: Logs, end_dates: DateRange, lookback_days: int = 56
) -> DataFrame:
    """Build examples for paid periods ending in ``end_dates``, with usage 0 to ``lookback_days`` before."""
    windows = {
        "last_week_": (-min(6, lookback_days), 0),
        "later_half_": (-(lookback_days // 2), 0),
        "earlier_half_": (-lookback_days, -(lookback_days // 2) - 1),
    }
    daily = S.aggregate_daily_signals(
        logs, USAGE_SIGNALS, end_dates.padded(before=lookback_days)
    )
    period_ends = paid_ends(logs.subscriptions).filter(end_dates.covers(PAID_END))
    return S.add_anchored_totals(
        period_ends,
        PAID_END,
        daily,
        USAGE_SIGNALS,
        windows,
        _recency_features(lookback_days),
    )
