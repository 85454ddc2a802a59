"""Univariate screening of last-N features as predictors of renewal versus churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, lit

from habitmill.features.cohorts import Cohort, events, plays
from habitmill.features.subscriptions import paid_ends
from habitmill.functions.dates import DateRange
from habitmill.functions.vocabulary import PAID_END, USER
from habitmill.operators.ranks import rank_values
from habitmill.operators.reshape import name_array
from habitmill.operators.totals import union_by_name
from habitmill.plans import feature_tables as T
from habitmill.runtime import materialise
from habitmill.sources.logs import Logs

KEYS = ["table_name", "feature"]
DECIMALS = 6


def screen_renewal_features(
    logs: Logs, end_dates: DateRange, horizon_days: int = 56
) -> DataFrame:
    """Compute the AUC and the renewed and lapsed means of each feature in both last-N tables.

    ``auc`` is the exact fraction of renewed-lapsed pairs in which the renewed paid period has the
    larger value, with ties counting as half. Values are rounded, and missing or non-finite values
    are treated as 0.

    The features are sparse, so only nonzero values are built and ranked. Zero counts are derived
    from the totals.
    """
    labels = paid_ends(logs.subscriptions).filter(end_dates.covers(PAID_END))
    labels = materialise(labels, "endings")
    n_renewed, n_lapsed = labels.selectExpr(
        "count_if(renewed)", "count_if(NOT renewed)"
    ).first()

    cohort = Cohort.last_n(logs.subscriptions, horizon_days, end_dates)
    logs_by_table = {
        T.last_n_engagement().name: plays(logs.playback),
        T.last_n_events().name: events(logs.app_events),
    }
    value_counts = (
        union_by_name(
            cohort.nonzero_cells(log).withColumn(KEYS[0], lit(name))
            for name, log in logs_by_table.items()
        )
        .withColumn("value", F.round("value", DECIMALS))
        .filter("value != 0 AND abs(value) < double('inf')")
        .join(labels, [USER, PAID_END])
        .groupBy(*KEYS, "value")
        .agg(count("*").alias("count"), count_if("renewed").alias("renewals"))
    )
    all_features = union_by_name(
        labels.sparkSession.range(1, numPartitions=1)
        .select(lit(name), explode(name_array(cohort.feature_names(log))))
        .toDF(*KEYS)
        for name, log in logs_by_table.items()
    )
    # Zeros rank between the negative and positive values.
    rank_offset = f"if(value > 0, {n_renewed + n_lapsed} - group_count, 0)"
    sum_exprs = {
        "nonzero_endings": "count",
        "negative": "if(value < 0, count, 0)",
        "nonzero_renewals": "renewals",
        "renewed_ranks": f"renewals * ((first_rank + last_rank) / 2 + {rank_offset})",
        "renewed_total": "renewals * value",
        "lapsed_total": "(count - renewals) * value",
    }
    zero_rank = f"negative + ({n_renewed + n_lapsed} - nonzero_endings + 1) / 2"
    rank_sum = f"renewed_ranks + ({n_renewed} - nonzero_renewals) * ({zero_rank})"
    return (
        union_by_name(
            [rank_values(materialise(value_counts, "frequencies"), KEYS), all_features]
        )
        .groupBy(*KEYS)
        .agg(
            *(
                expr(f"coalesce(sum({sql}), 0) AS {name}")
                for name, sql in sum_exprs.items()
            )
        )
        .selectExpr(
            *KEYS,
            f"{n_renewed}L AS renewed_endings",
            f"{n_lapsed}L AS lapsed_endings",
            "nonzero_endings",
            f"try_divide(renewed_total, {n_renewed}) AS mean_renewed",
            f"try_divide(lapsed_total, {n_lapsed}) AS mean_lapsed",
            f"try_divide({rank_sum} - {n_renewed * (n_renewed + 1) // 2}, {n_renewed * n_lapsed}) AS auc",
        )
    )
