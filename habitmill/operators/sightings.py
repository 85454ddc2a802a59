"""Incrementally updatable totals per user and day, including distinct counts.

All windows of a snapshot end on the same day, so a value is in a window if and only if its
last-seen date is. Counting each value only on that date makes distinct counts additive across days.
When a value recurs later, the new date gets a delta of +1 and the previous date gets -1. The state
written for an update is therefore proportional to the number of new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import USER
from habitmill.operators import totals
from habitmill.operators.skew import spread


def get_last_seen(
    df: DataFrame, date_col: str, measures: Measures, tasks: int | None = None
) -> DataFrame:
    """Return one row per user and distinct value in the log, with its latest ``date_col``."""
    contributions = totals.project_contributions(df, [USER, date_col], measures)
    last_seen = totals.union_by_name(
        totals.aggregate_per_user_value(contributions, date_col, F.max, measures, tasks)
    )
    return last_seen.filter(
        " OR ".join(
            f"{name} IS NOT NULL" for name in totals.distinct_definitions(measures)
        )
    )


def compute_daily_deltas(
    new_df: DataFrame,
    new_last_seen: DataFrame,
    prior_last_seen: DataFrame | None,
    date_col: str,
    measures: Measures,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the signed deltas that new log rows contribute to the totals per user and day.

    Args:
        new_last_seen: The output of ``get_last_seen`` for ``new_df``.
        prior_last_seen: The same for all earlier rows, if any. A value may appear more than once.
        tasks: Number of partitions for aggregating the deltas. By default, Spark chooses.
    """
    sum_defs = totals.sum_definitions(measures)
    distinct_defs = totals.distinct_definitions(measures)
    distinct_deltas = new_last_seen.withColumn("change", lit(1))
    if prior_last_seen is not None:
        # Prefilter with a semi join on a narrow hash key; the groupBy then compares exact values.
        value_hash = xxhash64(USER, *distinct_defs)
        new_hashes = new_last_seen.select(value_hash.alias("wanted"))
        prior_matches = prior_last_seen.join(
            new_hashes, value_hash == col("wanted"), "left_semi"
        )
        distinct_deltas = (
            totals.union_by_name(
                [new_last_seen, prior_matches.withColumnRenamed(date_col, "earlier")]
            )
            .groupBy(USER, *distinct_defs)
            .agg(F.max(date_col).alias("later"), F.max("earlier").alias("earlier"))
            .filter("earlier IS NULL OR later > earlier")
            .selectExpr(
                USER,
                *distinct_defs,
                f"stack(2, later, 1, earlier, -1) AS ({date_col}, change)",
            )
            .dropna(subset=date_col)
        )
    contributions = totals.project_contributions(new_df, [USER, date_col], measures)
    delta_dfs = [
        contributions.selectExpr(
            USER, date_col, *sum_defs, *(f"0 AS {name}" for name in distinct_defs)
        ),
        distinct_deltas.selectExpr(
            USER,
            date_col,
            *(f"if({c} IS NULL, 0, change) AS {c}" for c in distinct_defs),
        ),
    ]
    deltas = totals.union_by_name(delta_dfs)
    if tasks:
        deltas = spread(deltas, tasks, USER, date_col)
    return totals.merge_partial_totals(deltas, [USER, date_col], measures)
