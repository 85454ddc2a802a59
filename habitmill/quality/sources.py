"""Checks for source data that the feature jobs would silently drop, double-count or miss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit

from habitmill.functions.columns import access_end, has_user
from habitmill.functions.dates import DAYS_PER_WEEK, DateLike, DateRange, as_date
from habitmill.functions.expressions import literal, is_in, quoted
from habitmill.functions.vocabulary import (
    CONTENT_TYPES,
    MEMBER_PREFIX,
    PAID_END,
    PAID_START,
    TRIAL_END,
    USER,
)
from habitmill.operators.totals import union_by_name
from habitmill.sources.logs import Logs

_BASIC_RULES = {"null_user": f"{USER} IS NULL", "null_day": "dt IS NULL"}

# Validation rules per log, mapping each rule name to the SQL predicate that flags a row.
ROW_RULES = {
    "playback": {
        **_BASIC_RULES,
        "unlisted_type": f"content_type IS NULL OR NOT {is_in('content_type', CONTENT_TYPES)}",
        "negative_playback": "playback_ms < 0",
        "no_duration": "duration_ms IS NULL OR duration_ms <= 0",
    },
    "subscriptions": {
        **_BASIC_RULES,
        "no_end": f"{TRIAL_END} IS NULL AND {PAID_END} IS NULL",
        "ends_before_start": f"{PAID_END} < {PAID_START}",
    },
    "app_events": {**_BASIC_RULES, "null_day": "dt IS NULL OR client_dt IS NULL"},
    "message_events": _BASIC_RULES,
}


def source_quality_report(
    logs: Logs, rules: Mapping[str, Mapping[str, str]] = ROW_RULES
) -> DataFrame:
    """Count violations per log and rule. Duplicates (``repeated_row``) are always checked."""
    return union_by_name(
        _count_rule_violations(logs[name], name, log_rules)
        for name, log_rules in rules.items()
    )


def _count_rule_violations(
    df: DataFrame, source: str, rules: Mapping[str, str]
) -> DataFrame:
    count_exprs = {
        name: f"if({condition}, copies, 0)" for name, condition in rules.items()
    }
    count_exprs["repeated_row"] = "copies - 1"
    map_entries = ", ".join(
        f"{literal(name)}, coalesce(sum({sql}), 0)" for name, sql in count_exprs.items()
    )
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("copies"))
        .selectExpr(
            f"map({map_entries}) AS flagged", "coalesce(sum(copies), 0) AS total_rows"
        )
        .selectExpr(
            f"{literal(source)} AS source",
            "explode(flagged) AS (rule_name, flagged_rows)",
            "total_rows",
        )
    )


def event_lateness(
    app_events: DataFrame,
    delay_thresholds: Sequence[int] = (0, 1, 7, 28),
    percentile: int = 99,
) -> DataFrame:
    """Summarise app event arrival delays by event date.

    Reports the share of events that arrived within each of ``delay_thresholds`` (in days), the
    delay at the given percentile and the maximum delay.
    """
    date_window = Window.partitionBy("client_dt")
    delay_counts = (
        app_events.dropna(subset=["client_dt", "dt"])
        .groupBy("client_dt", datediff("dt", "client_dt").alias("delay"))
        .count()
        .withColumn("arrived", F.sum("count").over(date_window.orderBy("delay")))
        .withColumn("expected", F.sum("count").over(date_window))
    )
    reaches_percentile = f"100 * arrived >= {percentile} * expected"
    agg_exprs = [
        "sum(count) AS event_count",
        "sum(if(delay < 0, count, 0)) AS early_events",
        *(
            f"sum(if(delay <= {n}, count, 0)) / sum(count) AS share_by_day{n}"
            for n in delay_thresholds
        ),
        f"min(if({reaches_percentile}, delay, NULL)) AS p{percentile}_delay_days",
        "max(delay) AS max_delay_days",
    ]
    return delay_counts.groupBy("client_dt").agg(*map(expr, agg_exprs))


def snapshot_coverage(
    logs: Logs,
    snapshot_date: DateLike,
    horizon_weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Count members by access on ``snapshot_date`` and presence in each log within the horizon.

    The engagement snapshot omits members without playback, and the event snapshot omits members
    without app events.
    """
    horizon = DateRange.before(snapshot_date, DAYS_PER_WEEK * horizon_weeks)
    has_access = lit(as_date(snapshot_date)).between(col("dt"), access_end())
    sources_by_flag = {
        "has_access": logs.subscriptions.filter(has_access),
        "has_playback": logs.playback.filter(horizon.covers("dt")),
        "has_app_events": logs.app_events.filter(horizon.covers("client_dt")),
        "has_messages": logs.message_events.filter(horizon.covers("dt")),
    }
    user_flags = union_by_name(
        df.filter(has_user(id_prefix)).select(USER, lit(True).alias(flag))
        for flag, df in sources_by_flag.items()
    )
    return (
        user_flags.groupBy(USER)
        .agg(*(expr(f"count({flag}) > 0 AS {flag}") for flag in sources_by_flag))
        .groupBy(*sources_by_flag)
        .agg(count("*").alias("user_count"))
        .selectExpr(
            "collect_list(struct(*)) AS combinations", "sum(user_count) AS users"
        )
        .selectExpr("inline(combinations)", "users")
        .selectExpr(*sources_by_flag, "user_count", "user_count / users AS user_share")
    )
