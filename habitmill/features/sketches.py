"""Approximate aggregates from sketches, for when rescanning the playback log is too expensive.

Distinct counts use HyperLogLog sketches, which merge losslessly. A sketch takes a few bytes per
value at low cardinality and never exceeds 16 kB. Its standard error is about 0.8%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from habitmill.features.rolling import USAGE_MEASURES
from habitmill.features.snapshot import (
    KEYS,
    WINDOW,
    snapshot_features,
    week_number,
    window_label,
)
from habitmill.functions.columns import has_user
from habitmill.functions.dates import DAYS_PER_WEEK, DateLike, DateRange, as_date
from habitmill.functions.vocabulary import MEMBER_PREFIX, SNAPSHOT, SNAPSHOT_WEEKS, USER
from habitmill.operators.reshape import melt

LOG2_REGISTERS = 14

# Maps each approximate distinct count column to its source column in the playback log.
SKETCHED_COLUMNS = {
    "approx_content_titles": "content_id",
    "approx_playlists": "playlist_id",
    "approx_devices": "device_id",
    "approx_content_starts": "content_start_time",
}


def _build_hll_sketch(column: str) -> Column:
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, LOG2_REGISTERS)


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def weekly_sketches(
    playback: DataFrame,
    snapshot_date: DateLike,
    weeks: int = 52,
    id_prefix: str | None = MEMBER_PREFIX,
) -> DataFrame:
    """Build sketches per member and ``week_start`` for the ``weeks`` before the snapshot date.

    The snapshot date is excluded. Stored sketches can be updated incrementally by appending each
    new week.
    """
    scan_range = DateRange.before(snapshot_date, DAYS_PER_WEEK * weeks)
    days_back = DAYS_PER_WEEK * week_number(snapshot_date, "dt")
    return (
        playback.filter(has_user(id_prefix) & scan_range.covers("dt"))
        .groupBy(
            USER, date_sub(lit(as_date(snapshot_date)), days_back).alias("week_start")
        )
        .agg(
            *(
                _build_hll_sketch(column).alias(name)
                for name, column in SKETCHED_COLUMNS.items()
            )
        )
    )


def estimate_snapshot_distincts(
    sketches: DataFrame,
    snapshot_date: DateLike,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> DataFrame:
    """Estimate distinct counts per member and cumulative window from ``weekly_sketches`` output.

    Raises:
        ValueError: If the snapshot date is not on the same weekday as ``week_start``. A weekly
            sketch cannot be split, so the estimate would include days outside the window.
    """
    scan_range = DateRange.before(snapshot_date, DAYS_PER_WEEK * max(windows))
    overlapping_df = sketches.filter(
        scan_range.padded(before=DAYS_PER_WEEK - 1).covers("week_start")
    )
    age_days = datediff(lit(as_date(snapshot_date)), "week_start")
    if (
        misaligned := overlapping_df.filter(age_days % DAYS_PER_WEEK != 0)
        .select("week_start")
        .first()
    ):
        raise ValueError(
            f"{snapshot_date} is not aligned with the week from {misaligned.week_start}"
        )
    return (
        sketches.filter(scan_range.covers("week_start"))
        .withColumn("weeks", explode(lit(list(windows))))
        .filter(week_number(snapshot_date, "week_start") <= col("weeks"))
        .groupBy(USER, "weeks")
        .agg(
            *(
                _estimate_distinct_count(col(name)).alias(name)
                for name in SKETCHED_COLUMNS
            )
        )
        .select(
            USER,
            lit(as_date(snapshot_date)).alias(SNAPSHOT),
            window_label("weeks"),
            *SKETCHED_COLUMNS,
        )
    )


def daily_user_sketches(playback: DataFrame) -> DataFrame:
    """Build a ``users`` sketch per content type and day. Null content types form one group."""
    plays = playback.dropna(subset=[USER, "dt"])
    return plays.groupBy("content_type", "dt").agg(
        _build_hll_sketch(USER).alias("users")
    )


def estimate_active_users(
    sketches: DataFrame, horizons: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate active users per date and content type from ``daily_user_sketches`` output.

    Each horizon is a trailing window, in days, that excludes the date itself.
    """
    estimates = (
        _estimate_distinct_count(when(col("age") <= days, col("users"))).alias(
            f"approx_users_{days}d"
        )
        for days in horizons
    )
    return (
        sketches.selectExpr("*", f"explode(sequence(1, {max(horizons)})) AS age")
        .groupBy(expr(f"date_add(dt, age) AS {SNAPSHOT}"), "content_type")
        .agg(*estimates)
    )


def feature_quantiles(
    playback: DataFrame,
    snapshot_date: DateLike,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of the usage features across members, per snapshot window.

    Each result is an observed value whose rank is off by at most ``rank_error`` times the number
    of members in the window.
    """
    usage_df = snapshot_features(playback, "dt", USAGE_MEASURES, snapshot_date)
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        melt(usage_df.drop(*KEYS), [WINDOW])
        .groupBy(WINDOW, "feature")
        .agg(
            count("*").alias("user_count"),
            percentile_approx("value", probabilities, int(1 / rank_error)).alias(
                "estimates"
            ),
        )
        .select("*", posexplode("estimates").alias("position", "approx_value"))
        .select(
            WINDOW,
            "feature",
            get(lit(list(percentiles)), col("position")).alias("percentile"),
            "user_count",
            "approx_value",
        )
    )
