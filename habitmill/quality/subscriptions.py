"""Checks for activity that the cohort tables double-count, attribute to another day or drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from habitmill.features import signals as S
from habitmill.features.subscriptions import first_days
from habitmill.functions.columns import access_end
from habitmill.functions.vocabulary import PAID_END, SIGNUP, SUBSCRIPTION_DATES, USER
from habitmill.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    join_daily_rows,
    join_spans,
)
from habitmill.operators.skew import estimate_join_tasks
from habitmill.sources.logs import Logs


def subscription_conflicts(
    logs: Logs, first_n_days: int = 28, last_n_days: int = 56
) -> DataFrame:
    """Find users with multiple subscription rows for the same signup date or paid end date.

    ``variants`` counts the distinct combinations of trial and paid dates. ``counted_plays`` is the
    total that the first-N or last-N features report for the anchor date, and ``actual_plays`` is
    the deduplicated count.
    """
    first_n_end = when(
        access_end().isNotNull(), least(access_end(), col("dt") + first_n_days)
    )
    anchor_specs = {
        "signup": (col("dt"), col("dt"), first_n_end),
        "paid_end": (col(PAID_END), col(PAID_END) - last_n_days, col(PAID_END)),
    }
    anchor_structs = (
        struct(
            lit(kind).alias("anchor_kind"),
            anchor.alias("anchor_date"),
            start.alias(FIRST_DAY),
            end.alias(LAST_DAY),
        )
        for kind, (anchor, start, end) in anchor_specs.items()
    )
    keys = ["anchor_kind", USER, "anchor_date"]
    intervals = (
        logs.subscriptions.select(
            USER, *SUBSCRIPTION_DATES, inline(array(*anchor_structs))
        )
        .dropna(subset=keys)
        .groupBy(*keys, FIRST_DAY, LAST_DAY, *SUBSCRIPTION_DATES)
        .count()
        .groupBy(*keys, FIRST_DAY, LAST_DAY)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .withColumn("on_anchor", F.sum("copies").over(Window.partitionBy(*keys)))
        .filter("on_anchor > 1")
    )
    # An anchor's intervals share a start date, so the longest contains every play in the others.
    return (
        join_daily_rows(
            intervals,
            S.aggregate_daily_signals(logs, [S.PLAYS]),
            S.DAY,
            max(first_n_days, last_n_days) + 1,
        )
        .groupBy(*intervals.columns)
        .agg(expr(S.PLAYS.total()).alias("plays"))
        .groupBy(*keys)
        .agg(
            expr("sum(copies) AS subscription_rows"),
            expr("sum(variants) AS variants"),
            expr("sum(copies * plays) AS counted_plays"),
            expr("max(plays) AS actual_plays"),
        )
    )


def arrival_day_shift(logs: Logs, horizon_days: int = 28) -> DataFrame:
    """Measure the effect of attributing first-N app events to arrival date instead of event date.

    For each day since signup, count the events attributed to the same, an earlier or a later day,
    and those dropped because they arrive after ``horizon_days`` or have a null arrival date.
    """
    event_counts = logs.app_events.groupBy(USER, "client_dt", "dt").count()
    intervals = first_days(logs.subscriptions, horizon_days)
    n_tasks = estimate_join_tasks(logs.app_events, logs.subscriptions)
    joined = join_spans(
        event_counts, intervals, "client_dt", horizon_days + 1, tasks=n_tasks
    )
    within_horizon = f"dt <= {SIGNUP} + {horizon_days}"
    conditions = {
        "event_count": "true",
        "same_day": "dt = client_dt",
        "moved_earlier": "dt < client_dt",
        "moved_later": f"dt > client_dt AND {within_horizon}",
        "left_out": f"dt IS NULL OR NOT {within_horizon}",
    }
    return joined.groupBy(datediff("client_dt", SIGNUP).alias("days_from_signup")).agg(
        *(
            expr(f"sum(if({sql}, count, 0)) AS {name}")
            for name, sql in conditions.items()
        )
    )
