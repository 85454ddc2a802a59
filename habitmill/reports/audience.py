"""Daily subscriber and active user counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, greatest, lag, least, lit, try_divide

from habitmill.features.subscriptions import access_spells, paid_spells
from habitmill.functions.dates import DateRange
from habitmill.functions.expressions import literal
from habitmill.functions.vocabulary import SNAPSHOT, USER
from habitmill.operators.intervals import FIRST_DAY, LAST_DAY, join_spans, with_span
from habitmill.operators.skew import estimate_join_tasks
from habitmill.operators.totals import union_by_name

# Access intervals can be any length, so the range join to play days is binned by quarter.
SPELL_BLOCK_DAYS = 91


def play_days(playback: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, date) pairs in ``playback``."""
    return playback.select(USER, "dt").dropna().distinct()


def daily_subscriber_activity(
    playback: DataFrame, subscriptions: DataFrame, days: DateRange
) -> DataFrame:
    """Count users with access, paying users and users with access who played, for each day."""
    access = access_spells(subscriptions)
    start = greatest(FIRST_DAY, lit(days.first))
    end = least(LAST_DAY, lit(days.last))
    plays = play_days(playback.filter(days.covers("dt")))
    intervals = with_span(access, start, end)
    n_tasks = estimate_join_tasks(playback, subscriptions)
    active_subscribers = join_spans(
        plays, intervals, "dt", SPELL_BLOCK_DAYS, "left_semi", n_tasks
    )
    date_spine = playback.sparkSession.range(len(days), numPartitions=1).selectExpr(
        f"date_add({literal(days.first)}, int(id)) AS calendar_date"
    )
    daily_dfs = [
        date_spine,
        _daily_spell_counts(access, days, "subscribers"),
        _daily_spell_counts(paid_spells(subscriptions), days, "paying_users"),
        active_subscribers.selectExpr("dt AS calendar_date", "1 AS active_subscribers"),
    ]
    count_cols = ("subscribers", "paying_users", "active_subscribers")
    return (
        union_by_name(daily_dfs)
        .groupBy("calendar_date")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("active_share", try_divide("active_subscribers", "subscribers"))
    )


def _daily_spell_counts(
    intervals: DataFrame, days: DateRange, count_col: str
) -> DataFrame:
    """Return rows whose sum per ``calendar_date`` is the number of intervals covering that date.

    Each interval emits +1 on its first day and -1 after its last. Only the net change per day is
    carried forward, so the cost does not depend on interval length.
    """
    start = literal(days.first)
    end = literal(days.last)
    return (
        intervals.selectExpr("*", "explode(array(1, -1)) AS step")
        .withColumn("day", expr(f"if(step = 1, {FIRST_DAY}, {LAST_DAY} + 1)"))
        .filter(f"day <= {end}")
        .groupBy(expr(f"greatest(day, {start}) AS day"))
        .agg(F.sum("step").alias(count_col))
        .selectExpr(f"explode(sequence(day, {end})) AS calendar_date", count_col)
    )


def active_user_counts(
    playback: DataFrame, horizons: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct counts of users who played within each horizon before every date.

    Among the previous day's users, ``new_users`` had never played before, and ``returned_users``
    had not played within the longest horizon. Each user is counted on their first play day in a
    window, so users can be pre-aggregated by date and gap since their previous play day before
    dates are exploded into windows.
    """
    max_horizon = max(horizons)
    gap = datediff("dt", lag("dt").over(Window.partitionBy(USER).orderBy("dt")))
    gap_counts = (
        play_days(playback)
        .withColumn("gap", gap)
        .groupBy("dt", expr(f"if(gap > {max_horizon}, {max_horizon + 1}, gap) AS gap"))
        .count()
    )
    conditions = {
        **{
            f"active_{h}d": f"age <= {h} AND (gap IS NULL OR age + gap > {h})"
            for h in horizons
        },
        "new_users": "age = 1 AND gap IS NULL",
        "returned_users": f"age = 1 AND gap > {max_horizon}",
    }
    return (
        gap_counts.selectExpr("*", f"explode(sequence(1, {max_horizon})) AS age")
        .groupBy(expr(f"date_add(dt, age) AS {SNAPSHOT}"))
        .agg(
            *(
                expr(f"sum(if({sql}, count, 0)) AS {name}")
                for name, sql in conditions.items()
            )
        )
    )
