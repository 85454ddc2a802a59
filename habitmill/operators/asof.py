"""Point-in-time (as-of) join against a feature history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from habitmill.functions.expressions import quoted
from habitmill.functions.vocabulary import USER


def join_as_of(
    requests: DataFrame,
    history: DataFrame,
    request_date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Left-join each request to its user's latest ``history`` row on or before the request date.

    Each input must have at most one row per user and date. The inputs are unioned and sorted by
    date per user, which avoids the fan-out of a range join. The history row is forward-filled as a
    whole, so its nulls are not filled from older rows.
    """
    history_cols = [quoted(name) for name in history.columns if name != USER]
    history_rows = history.filter(col(history_date_col).isNotNull()).select(
        USER,
        col(history_date_col).alias("moment"),
        struct(*history_cols).alias("found"),
    )
    request_rows = requests.withColumn("moment", col(request_date_col))
    is_request = col("found").isNull()
    as_of_window = (
        Window.partitionBy(USER)
        .orderBy("moment", is_request)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        request_rows.unionByName(history_rows, allowMissingColumns=True)
        .withColumn("newest", last("found", ignorenulls=True).over(as_of_window))
        .filter(is_request)
        .select(*map(quoted, requests.columns), "newest.*")
    )
