"""Features comparing usage at the start and end of a paid subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, expr

from habitmill.features import signals as S
from habitmill.functions.columns import ratio_if_positive
from habitmill.functions.vocabulary import PAID_END, SIGNUP, USER
from habitmill.operators.intervals import FIRST_DAY, LAST_DAY, join_spans
from habitmill.operators.skew import estimate_join_tasks
from habitmill.operators.totals import union_by_name
from habitmill.sources.logs import Logs

KEYS = [USER, SIGNUP, PAID_END]

# Maps each period to the SQL predicate that selects its spans.
_SPAN_FILTERS = {"first": "is_first", "last": "NOT is_first"}

# Number of hash shards per user. Titles are indexed independently within each shard.
_TITLE_SHARDS = 64


def first_vs_last_weeks(logs: Logs, days: int = 28) -> DataFrame:
    """Compare play days, titles and minutes in each paid subscription's first and last ``days``.

    Both periods are clipped to the signup and paid end dates, and overlap for short subscriptions.
    ``shared_titles`` counts titles played in both periods, and ``minutes_ratio`` is
    ``last_minutes / first_minutes``.
    """
    spans_df = _build_first_last_spans(logs.subscriptions, days)
    num_tasks = estimate_join_tasks(logs.playback, logs.subscriptions)
    signals = {"play_days": S.PLAY_DAYS, "minutes": S.PLAYBACK_MINUTES}
    period_aggs = (
        expr(signal.total(predicate)).alias(f"{period}_{name}")
        for period, predicate in _SPAN_FILTERS.items()
        for name, signal in signals.items()
    )
    daily_df = S.aggregate_daily_signals(logs, list(signals.values()))
    joined_df = join_spans(daily_df, spans_df, S.DAY, days, tasks=num_tasks)
    # Union in the spans so that subscriptions with no playback still get a row.
    usage_df = union_by_name([joined_df, spans_df]).groupBy(*KEYS).agg(*period_aggs)
    distinct_spans_df = spans_df.select(USER, FIRST_DAY, LAST_DAY).distinct()
    plays_df = join_spans(
        logs.playback, distinct_spans_df, "dt", days, "left_semi", num_tasks
    )
    title_counts_df = (
        join_spans(
            _build_title_bitmaps(plays_df), spans_df, "dt", days, tasks=num_tasks
        )
        .groupBy(*KEYS, "word")
        .agg(
            *(
                expr(f"bit_or(if({predicate}, bits, 0L)) AS {period}_bits")
                for period, predicate in _SPAN_FILTERS.items()
            )
        )
        .groupBy(*KEYS)
        .agg(
            expr("sum(bit_count(first_bits)) AS first_titles"),
            expr("sum(bit_count(last_bits)) AS last_titles"),
            expr("sum(bit_count(first_bits & last_bits)) AS shared_titles"),
        )
    )
    period_cols = [
        f"{period}_{name}"
        for period in _SPAN_FILTERS
        for name in ("play_days", "titles", "minutes")
    ]
    ratio = ratio_if_positive(col("last_minutes"), col("first_minutes"))
    return (
        usage_df.join(title_counts_df, KEYS, "left")
        .fillna(0, ["first_titles", "last_titles", "shared_titles"])
        .select(*KEYS, *period_cols, "shared_titles", ratio.alias("minutes_ratio"))
    )


def _build_first_last_spans(subscriptions: DataFrame, days: int) -> DataFrame:
    """Build the first and last date spans of each paid subscription, flagged by ``is_first``."""
    return (
        subscriptions.filter(f"{USER} IS NOT NULL AND dt <= {PAID_END}")
        .select(USER, col("dt").alias(SIGNUP), PAID_END)
        .distinct()
        .selectExpr("*", "explode(array(true, false)) AS is_first")
        .selectExpr(
            "*",
            f"if(is_first, {SIGNUP}, greatest({PAID_END} - {days - 1}, {SIGNUP})) AS {FIRST_DAY}",
            f"if(is_first, least({SIGNUP} + {days - 1}, {PAID_END}), {PAID_END}) AS {LAST_DAY}",
        )
    )


def _build_title_bitmaps(playback: DataFrame) -> DataFrame:
    """Encode the titles played per user and day as a bitmap, with one row per 64-bit ``word``.

    A shared account can have thousands of titles and subscriptions. Bitmaps limit join fan-out:
    each subscription joins to a few dozen words instead of to every title.
    """
    shard_window = Window.partitionBy(USER, "shard").orderBy("content_id")
    return (
        playback.select(USER, "dt", "content_id")
        .dropna()
        .distinct()
        .withColumn("shard", expr(f"pmod(xxhash64(content_id), {_TITLE_SHARDS})"))
        .withColumn("number", dense_rank().over(shard_window) - 1)
        .groupBy(USER, "dt", "shard", expr("number div 64 AS word_in_shard"))
        .agg(expr("bit_or(shiftleft(1L, number % 64)) AS bits"))
        .selectExpr(
            USER, "dt", f"word_in_shard * {_TITLE_SHARDS} + shard AS word", "bits"
        )
    )
