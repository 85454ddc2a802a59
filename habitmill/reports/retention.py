"""Reports relating retention, conversion and churn to playback activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    least,
    lit,
    product,
    trunc,
)

from habitmill.features import signals as S
from habitmill.features.subscriptions import (
    RENEWAL_GRACE_DAYS,
    paid_ends,
    paid_spells,
    trials,
)
from habitmill.functions.columns import has_user, total_minutes
from habitmill.functions.dates import DAYS_PER_WEEK, DateRange
from habitmill.functions.vocabulary import PAID_END, SIGNUP, USER
from habitmill.operators import calendars
from habitmill.operators.intervals import FIRST_DAY, LAST_DAY
from habitmill.sources.logs import Logs


def _with_play_calendars(
    df: DataFrame, playback: DataFrame, date_range: DateRange
) -> DataFrame:
    play_calendars = calendars.build_activity_calendars(
        playback.filter(has_user()), "dt", date_range
    )
    return df.join(play_calendars, USER, "left")


def cohort_retention(logs: Logs, log_range: DateRange, weeks: int = 52) -> DataFrame:
    """Compute the share of each monthly cohort with playback in each week since first signup.

    Weeks are relative to each user's signup date and count only if fully within ``log_range``.
    """
    first_signups = (
        logs.subscriptions.dropna(subset=[USER, "dt"])
        .groupBy(USER)
        .agg(F.min("dt").alias(SIGNUP))
    )
    is_active = calendars.is_active(
        calendars.slice_calendar(log_range, "week_start", DAYS_PER_WEEK)
    )
    return (
        _with_play_calendars(first_signups, logs.playback, log_range)
        .selectExpr("*", f"explode(sequence(1, {weeks})) AS week_number")
        .withColumn(
            "week_start", expr(f"{SIGNUP} + {DAYS_PER_WEEK} * (week_number - 1)")
        )
        .filter(log_range.padded(after=1 - DAYS_PER_WEEK).covers("week_start"))
        .groupBy(trunc(SIGNUP, "month").alias("cohort_month"), "week_number")
        .agg(
            count("*").alias("observed_users"),
            count_if(is_active).alias("active_users"),
        )
        .withColumn("retention", expr("active_users / observed_users"))
    )


def cancel_countdown_curve(
    logs: Logs, log_range: DateRange, horizon_days: int = 56
) -> DataFrame:
    """Compute daily playback leading up to the end of a paid period, split by renewal status.

    A period is included only if its lookback window and renewal grace period fall within
    ``log_range``. Days without playback count as 0 minutes.
    """
    end_date_range = log_range.padded(before=-horizon_days, after=-RENEWAL_GRACE_DAYS)
    period_ends = paid_ends(logs.subscriptions).filter(end_date_range.covers(PAID_END))
    daily_playback = S.aggregate_daily_signals(
        logs, [S.PLAYBACK_MS], end_date_range.padded(before=horizon_days)
    )
    activity = (
        S.join_days_around_anchor(
            period_ends, PAID_END, daily_playback, -horizon_days, 0, "inner"
        )
        .groupBy("renewed", (-col(S.OFFSET)).alias("days_until_cancel"))
        .agg(count("*").alias("active_endings"), total_minutes().alias("minutes"))
    )
    return (
        period_ends.groupBy("renewed")
        .agg(count("*").alias("endings"))
        .selectExpr("*", f"explode(sequence(0, {horizon_days})) AS days_until_cancel")
        .join(activity, ["renewed", "days_until_cancel"], "left")
        .fillna(0)
        .withColumn("mean_playback_minutes", expr("minutes / endings"))
        .drop("minutes")
    )


def trial_conversion_by_activity(logs: Logs, signup_dates: DateRange) -> DataFrame:
    """Compute trial-to-paid conversion rates by signup month and first-week play days."""
    playback_range = signup_dates.padded(after=DAYS_PER_WEEK - 1)
    trials_df = trials(logs.subscriptions).filter(signup_dates.covers(SIGNUP))
    play_days = calendars.count_active_days(
        calendars.slice_calendar(playback_range, SIGNUP, DAYS_PER_WEEK)
    )
    return (
        _with_play_calendars(trials_df, logs.playback, playback_range)
        .groupBy(
            trunc(SIGNUP, "month").alias("signup_month"), play_days.alias("play_days")
        )
        .agg(count("*").alias("trials"), count_if("converted").alias("conversions"))
        .withColumn("conversion_rate", expr("conversions / trials"))
    )


def paid_survival_curve(logs: Logs, log_range: DateRange) -> DataFrame:
    """Compute Kaplan-Meier curves for users' first paid spells, split by first-week playback.

    Spells must start within ``log_range`` and at least a week before it ends. Spells still active
    at the end of the range are right-censored.
    """
    first_spells = paid_spells(logs.subscriptions).filter(
        (col("number") == 1) & log_range.padded(after=-DAYS_PER_WEEK).covers(FIRST_DAY)
    )
    played_first_week = calendars.is_active(
        calendars.slice_calendar(log_range, FIRST_DAY, DAYS_PER_WEEK)
    )
    paid_days = datediff(least(LAST_DAY, lit(log_range.last)), FIRST_DAY) + 1
    has_ended = col(LAST_DAY) < log_range.last
    duration_counts = (
        _with_play_calendars(first_spells, logs.playback, log_range)
        .groupBy(
            played_first_week.alias("played_first_week"), paid_days.alias("paid_days")
        )
        .agg(count_if(has_ended).alias("ended"), count_if(~has_ended).alias("censored"))
    )
    window = Window.partitionBy("played_first_week")
    at_risk = F.sum(expr("ended + censored")).over(window.orderBy(desc("paid_days")))
    survival = product(expr("1 - ended / at_risk")).over(window.orderBy("paid_days"))
    return duration_counts.select(
        "played_first_week", "paid_days", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn("survival", survival)
