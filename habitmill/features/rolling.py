"""Rolling-window features over the days before a snapshot date, excluding the date itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from habitmill.functions import measures as M
from habitmill.functions.columns import has_user, ratio_if_positive
from habitmill.functions.dates import DateLike, DateRange, as_date
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import SNAPSHOT, USER
from habitmill.operators import totals
from habitmill.operators.ledger import GAP, build_day_ledger
from habitmill.operators.reshape import pivot_wide
from habitmill.operators.skew import spread, estimate_tasks
from habitmill.operators.trailing import HORIZON, summarise_trailing

# Playback frequency, distinct titles and playback time per user.
USAGE_MEASURES = (M.PLAY_DAYS, M.TITLES, M.PLAYBACK_MINUTES.or_zero())

HISTORY_MEASURES = (M.CONTENT_STARTS, M.TITLES, M.DEVICES, M.PLAYBACK_MINUTES)


def rolling_features(
    df: DataFrame,
    date_col: str,
    snapshot_date: DateLike,
    horizon_days: int,
    measures: Measures,
) -> DataFrame:
    """Aggregate ``measures`` per user over the ``horizon_days`` days before the snapshot date.

    Columns are named ``last<horizon_days>d_<measure>``. Users with no rows in the window are
    omitted.
    """
    recent_df = df.filter(
        has_user() & DateRange.before(snapshot_date, horizon_days).covers(date_col)
    )
    measures = M.add_prefix(f"last{horizon_days}d_", measures)
    return totals.summarise(recent_df, [USER], measures).select(
        USER, lit(as_date(snapshot_date)).alias(SNAPSHOT), *M.names(measures)
    )


def rolling_engagement(
    playback: DataFrame, snapshot_date: DateLike, horizon_days: int
) -> DataFrame:
    """Compute rolling playback volume, content and time-of-day measures per user."""
    return rolling_features(
        playback, "dt", snapshot_date, horizon_days, M.engagement_measures()
    )


def rolling_events(
    app_events: DataFrame, snapshot_date: DateLike, horizon_days: int
) -> DataFrame:
    """Compute rolling app event measures per user, based on the device date (``client_dt``)."""
    return rolling_features(
        app_events, "client_dt", snapshot_date, horizon_days, M.event_measures()
    )


def multi_horizon_trend(
    playback: DataFrame, snapshot_date: DateLike, horizons: Sequence[int] = (7, 28, 56)
) -> DataFrame:
    """Pivot usage over several horizons to one row per user to detect declining engagement.

    ``recent_ratio`` is the average daily playback of the shortest horizon divided by that of the
    longest. It is 1 for constant usage and null if the longest horizon has no playback.
    """
    long_df = summarise_trailing(
        playback.filter(has_user()), "dt", snapshot_date, horizons, USAGE_MEASURES
    ).withColumn("horizon", expr(f"concat('last', {HORIZON}, 'd')"))
    pivot_spec = {f"last{days}d": M.names(USAGE_MEASURES) for days in sorted(horizons)}
    min_horizon = min(horizons)
    max_horizon = max(horizons)
    baseline = col(f"last{max_horizon}d_playback_minutes") / (max_horizon / min_horizon)
    return pivot_wide(
        long_df, [USER, SNAPSHOT], "horizon", pivot_spec, fill_zero=True
    ).withColumn(
        "recent_ratio",
        ratio_if_positive(col(f"last{min_horizon}d_playback_minutes"), baseline),
    )


def rolling_history(
    playback: DataFrame, horizon_days: int = 7, measures: Measures = HISTORY_MEASURES
) -> DataFrame:
    """Compute rolling play days and ``measures`` for each user and date with a non-empty window."""
    prefix = f"last{horizon_days}d_"
    num_tasks = estimate_tasks(playback)
    ledger_df = build_day_ledger(
        playback.filter(has_user()), "dt", measures, horizon_days, num_tasks
    )
    # A ledger row contributes to each window in which its day's position is less than its gap.
    # Each play day has exactly one row whose gap equals horizon_days. Rows per user are bounded
    # by the date range, which limits skew when partitioning by user.
    exploded_df = (
        spread(ledger_df, num_tasks, USER)
        .selectExpr("*", f"explode(sequence(0, {GAP} - 1)) AS position")
        .withColumn(SNAPSHOT, expr(f"date_add(dt, {horizon_days} - position)"))
    )
    window_totals_df = exploded_df.groupBy(USER, SNAPSHOT).agg(
        expr(f"count_if({GAP} = {horizon_days}) AS {prefix}play_days"),
        *totals.sum_aggregates(
            [*totals.sum_definitions(measures), *totals.distinct_definitions(measures)]
        ),
    )
    return totals.finalise_measures(
        window_totals_df,
        [USER, SNAPSHOT, f"{prefix}play_days"],
        M.add_prefix(prefix, measures),
    )
