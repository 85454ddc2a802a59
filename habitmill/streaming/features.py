"""Transformations used by the streaming jobs.

Some functions aggregate a whole stream in update mode, which emits a row for every changed key.
Others reduce a micro-batch to deltas that are merged into the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from habitmill.features.favourites import MOST_PLAYED, MOST_RECENT, ranking_aggregates
from habitmill.functions import measures as M
from habitmill.functions.columns import has_user, is_long_play
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import (
    MEMBER_PREFIX,
    MESSAGE_EVENT_NAMES,
    MS_PER_MINUTE,
    SIGNUP,
    USER,
)
from habitmill.operators import totals
from habitmill.operators.intervals import join_spans
from habitmill.operators.skew import spread

DAILY_ENGAGEMENT = (
    M.PLAYS,
    M.CONTENT_STARTS,
    M.TITLES,
    M.PLAYBACK_MINUTES,
    M.MEAN_CONSUMED,
)
DAILY_EVENTS = (M.EVENT_COUNT, M.APP_STARTS, M.SCREENS)
SIGNUP_COUNTS = (M.EVENT_COUNT, M.APP_STARTS, M.CLICKTHROUGHS)
APP_START_DAYS = "_app_start_days"

# An app event is accepted if it arrives at most this many days after or before its client date.
MAX_DAYS_LATE = 7
MAX_DAYS_EARLY = 1


def compute_batch_deltas(
    contributions_df: DataFrame,
    seen_values_df: DataFrame | None,
    keys: Sequence[str],
    measures: Measures,
    num_partitions: int | None,
) -> DataFrame:
    """Return one row of sums per batch key, plus one per distinct value not seen for that key.

    Batch contributions are deduplicated against the stored values in a single shuffle.
    """
    sum_defs = totals.sum_definitions(measures)
    distinct_defs = totals.distinct_definitions(measures)
    df = contributions_df.withColumn("known", lit(False))
    if seen_values_df is not None:
        df = totals.union_by_name(
            [df, seen_values_df.selectExpr(*keys, *distinct_defs, "true AS known")]
        )
    return (
        totals.split_contributions(
            spread(df, num_partitions, *keys), [*keys, "known"], measures
        )
        .filter(f"{totals.ROUTE} > 0 OR NOT known")
        .groupBy(*keys, *distinct_defs)
        .agg(bool_or("known").alias("known"), *totals.sum_aggregates(sum_defs))
        .filter("NOT known")
        .drop("known")
    )


def select_new_distinct_values(deltas_df: DataFrame, measures: Measures) -> DataFrame:
    """Select the distinct-value rows from the output of ``compute_batch_deltas``."""
    has_value = " OR ".join(
        f"{name} IS NOT NULL" for name in totals.distinct_definitions(measures)
    )
    return deltas_df.filter(has_value).drop(*map(col, totals.sum_definitions(measures)))


def update_running_measures(
    deltas_df: DataFrame,
    previous_df: DataFrame | None,
    keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Add batch deltas to the previous totals, returning totals and measures for the batch keys."""
    sum_defs = totals.sum_definitions(measures)
    distinct_defs = totals.distinct_definitions(measures)
    total_columns = [*sum_defs, *distinct_defs]
    df = deltas_df.groupBy(*keys).agg(
        *totals.sum_aggregates(sum_defs), *totals.count_aggregates(distinct_defs)
    )
    if previous_df is not None:
        previous_totals_df = previous_df.select(
            *keys, struct(*total_columns).alias("earlier")
        )
        df = df.join(previous_totals_df, list(keys), "left").selectExpr(
            *keys,
            *(
                f"coalesce({t} + earlier.{t}, {t}, earlier.{t}) AS {t}"
                for t in total_columns
            ),
        )
    return totals.finalise_measures(df, [*keys, *total_columns], measures)


def exclusion_reason() -> Column:
    """Return why an app event is excluded, or null. Lateness uses only the row's own dates."""
    delay_days = datediff("dt", "client_dt")
    return (
        when(col(USER).isNull(), "missing_user")
        .when(delay_days.isNull(), "missing_day")
        .when(delay_days > MAX_DAYS_LATE, "too_late")
        .when(delay_days < -MAX_DAYS_EARLY, "too_early")
    )


def filter_timely_events(app_events: DataFrame) -> DataFrame:
    """Return valid app events that arrived within the allowed window around their client date."""
    return app_events.filter(exclusion_reason().isNull())


def events_set_aside(app_events: DataFrame) -> DataFrame:
    """Return the app events excluded by ``filter_timely_events``, with a ``reason`` column."""
    return app_events.withColumn("reason", exclusion_reason()).filter(
        "reason IS NOT NULL"
    )


def first_days_events(
    batch_df: DataFrame, signups: DataFrame, horizon_days: int
) -> DataFrame:
    """Aggregate a batch of app events per signup. ``signups`` holds spans from ``first_days``.

    Events are pre-aggregated by user and date before the join with signups. Joining the stream
    directly would send all of a high-volume user's events to one task, and Spark does not split
    skewed joins in streaming queries.
    """
    daily_df = totals.summarise(batch_df, [USER, "client_dt"], SIGNUP_COUNTS)
    joined_df = join_spans(daily_df, signups, "client_dt", horizon_days + 1)
    app_start_dates = when(col("app_starts") > 0, array("client_dt"))
    return aggregate_signup_events(
        joined_df.withColumn(APP_START_DAYS, app_start_dates)
    )


def aggregate_signup_events(partial_counts_df: DataFrame) -> DataFrame:
    """Sum partial counts per signup, deduplicating app start dates to avoid double counting."""
    app_start_dates = array_distinct(flatten(collect_list(APP_START_DAYS)))
    return partial_counts_df.groupBy(USER, SIGNUP).agg(
        *totals.sum_aggregates(M.names(SIGNUP_COUNTS)),
        size(app_start_dates).cast("bigint").alias(M.ACTIVE_DAYS.name),
        app_start_dates.alias(APP_START_DAYS),
    )


def streaks(playback: DataFrame, id_prefix: str | None = MEMBER_PREFIX) -> DataFrame:
    """Compute each member's play days, longest streak and streak ending on their last play date.

    The state is the set of a member's play dates, so it holds at most one entry per calendar day.
    Streaks are recomputed on every update, so a late-arriving date can merge two streaks.
    """
    streak_length_sql = "if(day = seen.last + 1, seen.latest + 1, 1L)"
    streaks_sql = f"""aggregate(
        days,
        named_struct('last', CAST(NULL AS date), 'latest', 0L, 'longest', 0L),
        (seen, day) -> named_struct(
            'last', day, 'latest', {streak_length_sql}, 'longest', greatest(seen.longest, {streak_length_sql})
        )
    )"""
    return (
        playback.filter(has_user(id_prefix) & col("dt").isNotNull())
        .groupBy(USER)
        .agg(sort_array(collect_set("dt")).alias("days"))
        .selectExpr(USER, "bigint(size(days)) AS play_days", f"{streaks_sql} AS runs")
        .selectExpr(
            USER,
            "play_days",
            "runs.last AS last_play_date",
            "runs.longest AS longest_streak",
            "runs.latest AS latest_streak",
        )
    )


def content_type_scores(playback: DataFrame) -> DataFrame:
    """Aggregate the scores used to rank favourites, per user and content type."""
    plays = playback.dropna(subset=[USER, "dt"])
    return plays.groupBy(USER, "content_type").agg(*ranking_aggregates())


def get_favourite_content_types(scores: DataFrame) -> DataFrame:
    """Return each user's most played and most recent type from all their content type scores."""
    return scores.groupBy(USER).agg(
        MOST_PLAYED.winner("content_type"),
        (F.max(MOST_PLAYED.score) / MS_PER_MINUTE).alias("top_playback_minutes"),
        MOST_RECENT.winner("content_type"),
    )


def push_to_play(
    message_events: DataFrame, playback: DataFrame, attribution_days: int = 1
) -> DataFrame:
    """Aggregate long plays on the date of a push open or up to ``attribution_days`` later.

    A stream-stream join would have to keep every play in state in case an open arrives late.
    Instead, the streams are unioned and aggregated by user and candidate open date, which keeps
    only four state values per key.
    """
    push_opens = message_events.filter(
        M.is_message(MESSAGE_EVENT_NAMES["pushnotifications_opened"])
    ).selectExpr(USER, "dt AS open_date", "true AS opened")
    plays = playback.filter(is_long_play()).selectExpr(
        USER,
        f"explode(sequence(dt - {attribution_days}, dt)) AS open_date",
        "dt",
        "playback_ms",
    )
    return (
        totals.union_by_name([push_opens, plays])
        .dropna(subset=[USER, "open_date"])
        .groupBy(USER, "open_date")
        .agg(
            bool_or("opened").alias("opened"),
            count("playback_ms").alias("plays"),
            (F.sum("playback_ms") / MS_PER_MINUTE).alias("playback_minutes"),
            F.min("dt").alias("first_play_date"),
        )
        .filter("opened AND plays > 0")
        .drop("opened")
    )
