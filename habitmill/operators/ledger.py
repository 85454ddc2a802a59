"""Daily partial aggregates that sum to exact distinct counts over any short date range.

Daily distinct counts are not additive, because a value can recur on several days. They become
additive once each day's values are grouped by their *gap*, the number of days since the value was
last seen: within a range, a value is counted only on the day whose previous occurrence falls
before the start of the range.

Values are therefore shuffled once, regardless of the number of ranges or each user's start dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from habitmill.functions.dates import require_at_least
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import USER
from habitmill.operators import totals
from habitmill.operators.skew import spread

GAP = "gap"

# Dates are bucketed into pages. A value's dates are stored as one integer bitmap per page.
_MAX_PAGE_DAYS = 63
# Each (user, page) goes to one task. Shorter pages reduce hot-user skew but replicate more rows.
_RANGES_PER_PAGE = 4


def build_day_ledger(
    df: DataFrame,
    date_col: str,
    measures: Measures,
    range_days: int,
    tasks: int | None = None,
) -> DataFrame:
    """Compute partial totals per user, date and ``gap``, for ranges of up to ``range_days``.

    Gaps are capped at ``range_days``, so a user has at most ``range_days + 1`` rows per day. To
    aggregate a range, filter its rows with ``is_first_in_range`` and sum them. The input is scanned
    once, and is repartitioned into ``tasks`` partitions before being exploded into values.
    """
    require_at_least(1, range_days=range_days)
    df = df.filter(col(date_col).isNotNull())
    sum_defs = totals.sum_definitions(measures)
    distinct_defs = totals.distinct_definitions(measures)
    if range_days == 1 or not distinct_defs:
        df = spread(df, tasks, USER, date_col) if distinct_defs else df
        contributions = totals.project_contributions(df, [USER, date_col], measures)
        daily_totals = totals.aggregate_single_pass(
            contributions, [USER, date_col], measures
        )
        return daily_totals.withColumn(GAP, lit(range_days))
    return (
        _sightings(df, date_col, measures, range_days, tasks)
        .groupBy(USER, "page_start", date_col, GAP)
        .agg(*totals.sum_aggregates(sum_defs), *totals.count_aggregates(distinct_defs))
        .drop("page_start")
    )


def is_first_in_range(days_since_range_start: Column) -> Column:
    """Return a predicate matching ledger rows whose values were not seen earlier in the range."""
    return col(GAP) > days_since_range_start


def _sightings(
    df: DataFrame, date_col: str, measures: Measures, range_days: int, tasks: int | None
) -> DataFrame:
    """Return one row per user, value and date seen, with its gap, plus rows for the daily sums."""
    sum_defs = totals.sum_definitions(measures)
    distinct_defs = totals.distinct_definitions(measures)
    # Replicate each value, with a negative slot, to the later pages its range overlaps, so every
    # gap is computed within one page without sorting. Sums are grouped by day and get the full gap.
    page_days = min(_RANGES_PER_PAGE * range_days, _MAX_PAGE_DAYS)
    is_sum = f"{totals.ROUTE} = 0"
    slot = f"pmod(unix_date({date_col}), {page_days})"
    first_page_start = f"unix_date({date_col}) - {slot}"
    range_end = f"unix_date({date_col}) + {range_days - 1}"
    page_starts = expr(
        f"explode(sequence({first_page_start}, {range_end}, {page_days}))"
    )
    paged_df = df.withColumn("page_start", page_starts)
    keys = [USER, "page_start", date_col]
    contributions = totals.project_contributions(
        spread(paged_df, tasks, USER, "page_start"), keys, measures
    )
    page_bitmaps = (
        totals.split_contributions(contributions, keys, measures)
        .selectExpr(
            "*",
            f"unix_date({date_col}) - page_start AS slot",
            f"if({is_sum}, {date_col}, NULL) AS summed_day",
        )
        .groupBy(USER, "page_start", "summed_day", *distinct_defs)
        .agg(
            expr("bit_or(if(slot < 0, 0L, shiftleft(1L, slot))) AS seen"),
            expr("max(if(slot < 0, slot, NULL)) AS before_page"),
            *totals.sum_aggregates(sum_defs),
        )
    )

    def nth_slot_sql(nth: str) -> str:
        return f"length(substring_index(days, '1', {nth}))"

    previous_slot = f"if(nth = 1, before_page, {nth_slot_sql('nth - 1')})"
    return (
        page_bitmaps.filter("seen != 0")
        .selectExpr("*", "reverse(bin(seen)) AS days")
        .selectExpr("*", "explode(sequence(1, bit_count(seen))) AS nth")
        .selectExpr(
            USER,
            "page_start",
            f"date_from_unix_date(page_start + {nth_slot_sql('nth')}) AS {date_col}",
            f"least({nth_slot_sql('nth')} - {previous_slot}, {range_days}) AS {GAP}",
            *sum_defs,
            *distinct_defs,
        )
    )
