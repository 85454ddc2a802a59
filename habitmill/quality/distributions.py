"""Feature distributions across users and their drift over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    when,
)

from habitmill.features.rolling import USAGE_MEASURES
from habitmill.functions.columns import has_user
from habitmill.functions.dates import DateLike, Dates, as_date, as_dates
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import SNAPSHOT, USER
from habitmill.operators.ranks import rank_values, value_at_rank
from habitmill.operators.reshape import feature_names, melt, name_array
from habitmill.operators.trailing import HORIZON, summarise_trailing
from habitmill.runtime import materialise


def feature_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each non-key column.

    Reports null and zero counts, range, mean, standard deviation and exact median. The input is
    scanned once to build per-column value counts, from which all statistics are derived.
    """
    counts = materialise(
        melt(df, keys).groupBy("feature", "value").count(), "value_counts"
    )
    non_null_counts = counts.filter("value IS NOT NULL")
    basic_stats = counts.groupBy("feature").agg(
        expr("sum(count) AS user_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("sum(if(value = 0, count, 0)) AS zero_count"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("sum(value * count) / sum(if(value IS NULL, NULL, count)) AS mean_value"),
    )
    # Clamp the mean to [min, max] so a constant column has a standard deviation of exactly 0.
    clamped_mean = "least(greatest(mean_value, min_value), max_value) AS mean"
    middle_sum = value_at_rank("(group_count + 1) div 2") + value_at_rank(
        "group_count div 2 + 1"
    )
    variance = "try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1)"
    stddev_and_median = (
        rank_values(non_null_counts, ["feature"])
        # Safe to broadcast: one row per feature.
        .join(broadcast(basic_stats.selectExpr("feature", clamped_mean)), "feature")
        .groupBy("feature")
        .agg(
            expr(f"sqrt({variance}) AS stddev_value"),
            (middle_sum / 2).alias("median_value"),
        )
    )
    all_features = df.sparkSession.range(1, numPartitions=1).select(
        explode(name_array(feature_names(df, keys))).alias("feature")
    )
    return all_features.join(
        basic_stats.join(stddev_and_median, "feature", "left"), "feature", "left"
    ).fillna(0, ["user_count", "null_count", "zero_count"])


def population_stability(
    history: DataFrame, baseline_date: DateLike, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and date against a baseline date.

    ``history`` has one row per user and ``snapshot_date``; its other columns are the features.
    Nulls are ignored. Bin edges are the baseline's exact quantiles, deduplicated. Additive
    smoothing of 0.5 per bin keeps the PSI finite when a bin is empty.
    """
    long_df = melt(history, [USER, SNAPSHOT]).filter("value IS NOT NULL")
    counts = materialise(
        long_df.groupBy(SNAPSHOT, "feature", "value").count(), "value_counts"
    )
    is_baseline = col(SNAPSHOT) == as_date(baseline_date)

    quantiles = (
        value_at_rank(f"({k} * group_count + {bins - 1}) div {bins}")
        for k in range(1, bins)
    )
    bin_edges = (
        rank_values(counts.filter(is_baseline), ["feature"])
        .groupBy("feature")
        .agg(array_distinct(array(*quantiles)).alias("edges"))
    )
    bin_counts = ", ".join(
        f"sum(if(bin = {bin_index}, count, 0))" for bin_index in range(bins)
    )
    smoothed_share = "(n + 0.5D) / (user_count + 0.5D * bins)"
    bin_shares = (
        # Safe to broadcast: one row per feature.
        counts.join(broadcast(bin_edges), "feature")
        .withColumn("bin", expr("size(filter(edges, edge -> edge < value))"))
        .groupBy(SNAPSHOT, "feature", expr("size(edges) + 1 AS bins"))
        .agg(expr("sum(count) AS user_count"), expr(f"array({bin_counts}) AS users"))
        .selectExpr(
            "*", f"transform(slice(users, 1, bins), n -> {smoothed_share}) AS shares"
        )
    )
    baseline = F.max(when(is_baseline, col("shares"))).over(
        Window.partitionBy("feature")
    )
    psi_terms = (
        "zip_with(shares, baseline, (now, base) -> (now - base) * ln(now / base))"
    )
    return (
        bin_shares.withColumn("baseline", baseline)
        .filter(~is_baseline)
        .selectExpr(
            SNAPSHOT,
            "feature",
            "user_count",
            "bins",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi",
        )
    )


def feature_drift(
    playback: DataFrame,
    baseline_date: DateLike,
    snapshot_dates: Dates,
    horizon_days: int = 28,
    measures: Measures = USAGE_MEASURES,
) -> DataFrame:
    """Compute the PSI of rolling playback features, building all dates in a single pass."""
    dates = [baseline_date, *as_dates(snapshot_dates)]
    history = summarise_trailing(
        playback.filter(has_user()), "dt", dates, [horizon_days], measures
    )
    return population_stability(history.drop(HORIZON), baseline_date)
