"""Subscription lifecycle events, deduplicated across repeated and amended log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    desc,
    least,
    lit,
    when,
)

from habitmill.functions.columns import access_end, has_user
from habitmill.functions.dates import DateLike, as_date
from habitmill.functions.vocabulary import (
    PAID_END,
    PAID_START,
    SIGNUP,
    TRIAL_END,
    TRIAL_START,
    USER,
)
from habitmill.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    is_valid_span,
    merge_spans,
    with_span,
)

# A new paid period that starts within this many days of the previous period's end is a renewal.
RENEWAL_GRACE_DAYS = 30


def is_paid_on(day: Column) -> Column:
    """Check whether the paid period includes ``day``. False if either bound is null."""
    return coalesce(day.between(col(PAID_START), col(PAID_END)), lit(False))


def signups(subscriptions: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and ``signup_date``, keeping the latest ``access_end``."""
    return (
        subscriptions.filter(has_user() & col("dt").isNotNull())
        .groupBy(USER, col("dt").alias(SIGNUP))
        .agg(F.max(access_end()).alias("access_end"))
    )


def first_days(subscriptions: DataFrame, horizon_days: int) -> DataFrame:
    """Return ``signups`` with a span from day 0 to ``horizon_days``, capped at ``access_end``.

    Signups with a null ``access_end`` are dropped.
    """
    last_day = least("access_end", date_add(SIGNUP, horizon_days))
    return with_span(signups(subscriptions).dropna(), col(SIGNUP), last_day)


def trials(subscriptions: DataFrame) -> DataFrame:
    """Return one row per user and trial ``signup_date``, flagged if it ``converted`` to paid."""
    return (
        subscriptions.dropna(subset=[USER, "dt", TRIAL_START])
        .groupBy(USER, col("dt").alias(SIGNUP))
        .agg((count(PAID_START) > 0).alias("converted"))
    )


def paid_ends(
    subscriptions: DataFrame, grace_days: int = RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Return one row per user and paid end date, with a ``renewed`` flag.

    A period is renewed if the user has another paid period that ends later and starts no later
    than ``grace_days`` after this period's end date.
    """
    later_periods_window = (
        Window.partitionBy(USER)
        .orderBy(desc(PAID_END))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    renewed = F.min("earliest_start").over(later_periods_window) <= date_add(
        PAID_END, grace_days
    )
    return (
        subscriptions.dropna(subset=[USER, PAID_END])
        .groupBy(USER, PAID_END)
        .agg(F.min(PAID_START).alias("earliest_start"))
        .select(USER, PAID_END, coalesce(renewed, lit(False)).alias("renewed"))
    )


def access_states(subscriptions: DataFrame, as_of_date: DateLike) -> DataFrame:
    """Return the ``access_state`` ('paid' or 'trial') of users with access on ``as_of_date``."""
    as_of = lit(as_date(as_of_date))
    in_trial = as_of.between(col(TRIAL_START), col(TRIAL_END))
    return (
        subscriptions.filter(has_user() & (is_paid_on(as_of) | in_trial))
        .groupBy(USER)
        .agg(
            when(bool_or(is_paid_on(as_of)), "paid")
            .otherwise("trial")
            .alias("access_state")
        )
    )


def _merge_into_spells(
    subscriptions: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    spans_by_start = (
        with_span(subscriptions, start_date, end_date)
        .filter(has_user() & is_valid_span())
        .groupBy(USER, FIRST_DAY)
        .agg(
            F.max(LAST_DAY).alias(LAST_DAY),
            count("*").alias("rows"),
            count(PAID_START).alias("paid_rows"),
        )
    )
    return merge_spans(
        spans_by_start,
        [
            F.sum("rows").alias("subscription_rows"),
            (F.sum("paid_rows") > 0).alias("ever_paid"),
        ],
    )


def access_spells(subscriptions: DataFrame) -> DataFrame:
    """Merge each user's subscriptions into continuous access intervals, from signup to lapse."""
    return _merge_into_spells(subscriptions, col("dt"), access_end())


def paid_spells(subscriptions: DataFrame) -> DataFrame:
    """Merge each user's paid periods into continuous intervals."""
    return _merge_into_spells(subscriptions, col(PAID_START), col(PAID_END))


def subscription_spells(subscriptions: DataFrame) -> DataFrame:
    """Return continuous access intervals, numbered per user, with the gap in days before each."""
    return access_spells(subscriptions).selectExpr(
        USER,
        "number AS spell_number",
        f"{FIRST_DAY} AS start_date",
        f"{LAST_DAY} AS end_date",
        "subscription_rows",
        "ever_paid",
        "gap_days",
    )
