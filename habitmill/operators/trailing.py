"""Single-pass aggregation over many overlapping trailing windows shared by all users.

Replicating each log row into every window that contains it would multiply the largest shuffle by
the number of windows. Instead, each row carries a bitmask with one bit per window. The bitwise OR
over a value's rows gives the windows it appears in, so each value is shuffled once and only a few
counters per user are fanned out.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from habitmill.functions.dates import DateLike, DateRange, Dates, as_dates
from habitmill.functions.expressions import literal
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import SNAPSHOT, USER
from habitmill.operators import totals
from habitmill.operators.skew import estimate_tasks

HORIZON = "horizon_days"
_BITS = "window_bits"

# The number of bits available in a non-negative 64-bit integer.
WINDOWS_PER_PASS = 63

# Pairs of (snapshot date, lookback in days).
Windows = Sequence[tuple[date, int]]


def summarise_trailing(
    df: DataFrame,
    date_col: str,
    snapshot_dates: Dates,
    horizons: Sequence[int],
    measures: Measures,
    bitmap_exprs: Mapping[str, str] | None = None,
    lazy: bool = False,
) -> DataFrame:
    """Aggregate each user's rows dated 1 to H days before each snapshot date, for each horizon H.

    Returns ``user_id``, ``snapshot_date``, ``horizon_days`` and the measures, for every window
    in which the user has a row.

    Args:
        bitmap_exprs: Maps extra output columns to SQL expressions that are combined per window
            with bitwise OR. They are aggregated alongside the sums and need no additional scan.
        lazy: If true, do not trigger a job. Otherwise, a large log is first sampled for hot users,
            so that the distinct values of all other users can be counted in small tasks.
    """
    bitmap_exprs = bitmap_exprs or {}
    aliased_bitmaps = (f"{sql} AS {name}" for name, sql in bitmap_exprs.items())
    contributions = totals.project_contributions(
        df, [USER, date_col, *aliased_bitmaps], measures
    )

    def aggregate_batch(windows: Windows) -> DataFrame:
        tagged_df = _with_window_bits(contributions, date_col, windows)
        partial_dfs = []
        if agg_exprs := [
            *totals.sum_aggregates(totals.sum_definitions(measures)),
            *_bit_or_aggregates(bitmap_exprs),
        ]:
            partial_dfs.append(tagged_df.groupBy(USER, _BITS).agg(*agg_exprs))
        if distinct_defs := totals.distinct_definitions(measures):
            tasks = None if lazy else estimate_tasks(tagged_df)
            for values_df in totals.aggregate_per_user_value(
                tagged_df, _BITS, bit_or, measures, tasks
            ):
                partial_dfs.append(
                    values_df.groupBy(USER, _BITS).agg(
                        *totals.count_aggregates(distinct_defs)
                    )
                )
        return _aggregate_per_window(
            totals.union_by_name(partial_dfs), windows, measures, list(bitmap_exprs)
        )

    return totals.union_by_name(
        map(aggregate_batch, _batch_windows(snapshot_dates, horizons))
    )


def summarise_day_totals(
    daily_totals: DataFrame,
    date_col: str,
    snapshot_date: DateLike,
    horizons: Sequence[int],
    measures: Measures,
) -> DataFrame:
    """Compute the ``summarise_trailing`` result for one date from ``sightings`` daily totals."""

    def aggregate_batch(windows: Windows) -> DataFrame:
        tagged_df = _with_window_bits(daily_totals, date_col, windows)
        return _aggregate_per_window(
            totals.merge_partial_totals(tagged_df, [USER, _BITS], measures),
            windows,
            measures,
        )

    return totals.union_by_name(
        map(aggregate_batch, _batch_windows(snapshot_date, horizons))
    )


def _bit_or_aggregates(columns: Iterable[str]) -> list[Column]:
    return [bit_or(name).alias(name) for name in columns]


def _batch_windows(snapshot_dates: Dates, horizons: Sequence[int]) -> list[Windows]:
    windows = [
        (end, days)
        for end in as_dates(snapshot_dates)
        for days in sorted(set(horizons))
    ]
    if not windows:
        raise ValueError("at least one snapshot date and one horizon are needed")
    return [
        windows[i : i + WINDOWS_PER_PASS]
        for i in range(0, len(windows), WINDOWS_PER_PASS)
    ]


def _with_window_bits(df: DataFrame, date_col: str, windows: Windows) -> DataFrame:
    ranges = [DateRange.before(end, days) for end, days in windows]
    scan_range = DateRange(min(r.first for r in ranges), max(r.last for r in ranges))
    bitmask_sql = " | ".join(
        f"if({date_col} BETWEEN {literal(r.first)} AND {literal(r.last)}, {1 << bit}L, 0L)"
        for bit, r in enumerate(ranges)
    )
    return df.filter(scan_range.covers(date_col)).withColumn(_BITS, expr(bitmask_sql))


def _aggregate_per_window(
    partial_totals: DataFrame,
    windows: Windows,
    measures: Measures,
    bitmap_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute measures per user and window from partial totals per user and window bitmask."""
    window_structs = ", ".join(
        f"struct({bit}, {literal(end)}, {days})"
        for bit, (end, days) in enumerate(windows)
    )
    keys = [USER, SNAPSHOT, HORIZON]
    sum_exprs = totals.sum_aggregates(
        [*totals.sum_definitions(measures), *totals.distinct_definitions(measures)]
    )
    window_totals = (
        partial_totals.repartition(USER)
        .selectExpr(
            "*",
            f"inline(array({window_structs})) AS (window_bit, {SNAPSHOT}, {HORIZON})",
        )
        .filter(f"getbit({_BITS}, window_bit) = 1")
        .groupBy(*keys)
        .agg(*sum_exprs, *_bit_or_aggregates(bitmap_cols))
    )
    return totals.finalise_measures(window_totals, [*keys, *bitmap_cols], measures)
