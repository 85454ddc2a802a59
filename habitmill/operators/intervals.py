"""Range joins and interval merging for per-user date spans.

A span is a row with ``user_id``, ``first_day`` and ``last_day``. Both bounds are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, explode_outer, expr, when

from habitmill.functions.vocabulary import USER
from habitmill.operators.skew import spread

FIRST_DAY = "first_day"
LAST_DAY = "last_day"


def with_span(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Add the span columns ``first_day`` and ``last_day``."""
    return df.withColumns({FIRST_DAY: first_day, LAST_DAY: last_day})


def is_valid_span() -> Column:
    """Return a predicate matching spans whose bounds are non-null and in order."""
    return expr(f"{FIRST_DAY} <= {LAST_DAY}")


def in_span(date_col: str) -> Column:
    """Return a predicate matching rows whose ``date_col`` falls within their span."""
    return expr(f"{date_col} BETWEEN {FIRST_DAY} AND {LAST_DAY}")


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    date_col: str,
    span_days: int,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Range-join log rows to the same user's spans that contain their ``date_col``.

    Dates are binned into blocks of ``span_days``, the typical span length, and the block index is
    added to the join key. Each row is compared only with nearby spans, and a hot user's rows are
    distributed across many tasks; adaptive query execution splits any partitions that remain
    skewed. Use ``how="left_semi"`` to filter only.

    Args:
        tasks: If set, both sides are repartitioned into at least this many partitions, and neither
            is broadcast or split further. A semi join then holds only its partition of the spans
            in memory and streams the rows. Other join types use a sort-merge join and can spill.
    """
    blocks = _explode_span_blocks(
        spans.filter(is_valid_span()), span_days
    ).withColumnRenamed(USER, "span_user")
    if tasks:
        join_hint = "shuffle_hash" if how == "left_semi" else "merge"
        df = spread(df, tasks, USER, expr(_block_index_sql(date_col, span_days)))
        blocks = spread(blocks, tasks, "span_user", "span_block").hint(join_hint)
    same_block = expr(
        f"{USER} = span_user AND {_block_index_sql(date_col, span_days)} = span_block"
    )
    return df.join(blocks, same_block & in_span(date_col), how).drop(
        "span_user", "span_block"
    )


def join_daily_rows(
    spans: DataFrame,
    daily_df: DataFrame,
    date_col: str,
    span_days: int,
    how: str = "left",
) -> DataFrame:
    """Range-join each span to its user's rows in ``daily_df``, binning dates as in ``join_spans``.

    The default left join keeps spans with no matching rows. Each unmatched block of a span yields
    a null-padded row, so count ``date_col`` downstream rather than counting rows.
    """
    blocks = _explode_span_blocks(spans, span_days)
    daily_rows = daily_df.withColumnRenamed(USER, "day_user")
    same_block = expr(
        f"{USER} = day_user AND span_block = {_block_index_sql(date_col, span_days)}"
    )
    return blocks.join(daily_rows, same_block & in_span(date_col), how).drop(
        "day_user", "span_block"
    )


def _block_index_sql(date_col: str, span_days: int) -> str:
    return f"unix_date({date_col}) div {span_days}"


def _explode_span_blocks(spans: DataFrame, span_days: int) -> DataFrame:
    """Explode spans into one row per overlapping ``span_block``; invalid spans get a null block."""
    block_indices = expr(
        f"sequence({_block_index_sql(FIRST_DAY, span_days)}, {_block_index_sql(LAST_DAY, span_days)})"
    )
    return spans.withColumn(
        "span_block", explode_outer(when(is_valid_span(), block_indices))
    )


def merge_spans(spans: DataFrame, aggregates: Sequence[Column] = ()) -> DataFrame:
    """Merge each user's overlapping or adjacent spans (gaps and islands).

    A user's spans must have distinct start dates, which bounds the size of each window partition.
    Returns ``user_id``, ``number`` (1-based, in date order), ``first_day``, ``last_day``,
    ``gap_days`` (uncovered days since the previous merged span) and the ``aggregates``.
    """
    user_window = Window.partitionBy(USER).orderBy(FIRST_DAY)
    previous_max_end = F.max(LAST_DAY).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = expr("if(free_days <= 0, 0, 1)")
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("free_days", datediff(FIRST_DAY, previous_max_end) - 1)
        .withColumn("number", F.sum(is_new_span).over(running_window).cast("int"))
        .groupBy(USER, "number")
        .agg(
            F.min(FIRST_DAY).alias(FIRST_DAY),
            F.max(LAST_DAY).alias(LAST_DAY),
            expr("max(if(free_days > 0, free_days, NULL)) AS gap_days"),
            *aggregates,
        )
    )
