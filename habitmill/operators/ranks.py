"""Exact order statistics for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Values in adjacent bands differ by about 0.1%.
_BANDS_PER_LOG_UNIT = 1024


def rank_values(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ascending rank range of each value within its group.

    ``frequencies`` has one row per key and non-null ``value``, with its ``count``. Values are
    bucketed into narrow log-scale bands and sorted within each band, so the group-level window only
    processes band totals. Adds ``first_rank``, ``last_rank`` and ``group_count``.
    """
    banded_df = frequencies.withColumn(
        "band", expr(f"signum(value) * rint(log1p(abs(value)) * {_BANDS_PER_LOG_UNIT})")
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        banded_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("in_band"))
        .select(
            *keys,
            "band",
            (
                F.sum("in_band").over(group_window.orderBy("band")) - col("in_band")
            ).alias("below_band"),
            F.sum("in_band").over(group_window).alias("group_count"),
        )
    )
    band_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    return (
        banded_df.join(band_offsets, [*keys, "band"])
        .withColumn("last_rank", col("below_band") + band_running_count)
        .withColumn("first_rank", col("last_rank") - col("count") + 1)
        .drop("band", "below_band")
    )


def value_at_rank(rank_sql: str) -> Column:
    """Return an aggregate that selects the value at a given rank from ``rank_values`` output.

    ``rank_sql`` is a SQL expression that may reference ``group_count``.
    """
    return expr(f"max(if(({rank_sql}) BETWEEN first_rank AND last_rank, value, NULL))")
