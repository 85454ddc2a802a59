"""Calibration and lift metrics for predicted probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, trunc, try_divide

from habitmill.models.outcomes import Outcome
from habitmill.operators.ranks import rank_values


def score_bands(
    predictions: DataFrame, outcome: Outcome, num_bands: int = 10
) -> DataFrame:
    """Compute predicted and observed rates per score quantile, with the highest scores in band 1.

    Comparing the two rates shows how well the model is calibrated. ``lift`` is the band's observed
    rate divided by the overall rate. ``captured_share`` is the cumulative gain: the fraction of all
    positives in this band or a higher-scoring one. Each anchor month is banded separately using
    exact ranks; tied scores share a band.
    """
    month = trunc(outcome.anchor, "month").alias("month")
    score_counts = predictions.groupBy(
        month, col(outcome.probability).alias("value")
    ).agg(count("*").alias("count"), count_if(outcome.label).alias("positives"))
    band_metrics = (
        rank_values(score_counts, ["month"])
        .withColumn(
            "band",
            expr(f"int((group_count - last_rank) * {num_bands} div group_count) + 1"),
        )
        .groupBy("month", "band")
        .agg(
            expr("sum(count) AS users"),
            expr("sum(positives) AS positives"),
            expr("min(value) AS lowest_score"),
            expr("sum(value * count) / sum(count) AS predicted_rate"),
            expr("sum(positives) / sum(count) AS observed_rate"),
        )
    )
    month_window = Window.partitionBy("month")
    total_users = F.sum("users").over(month_window)
    total_positives = F.sum("positives").over(month_window)
    cumulative_positives = F.sum("positives").over(month_window.orderBy("band"))
    return band_metrics.withColumns(
        {
            "lift": try_divide(col("observed_rate") * total_users, total_positives),
            "captured_share": try_divide(cumulative_positives, total_positives),
        }
    )
