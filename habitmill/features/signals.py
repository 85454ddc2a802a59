"""Daily signals: the three activity logs aggregated to one row per user and day.

Signals are additive across days. Features with a per-row anchor date are built on them because
this pre-aggregation limits each user to one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, expr

from habitmill.functions.columns import has_user
from habitmill.functions.dates import DateRange
from habitmill.functions.measures import is_event, is_message
from habitmill.functions.vocabulary import (
    APP_EVENT_TYPES,
    MESSAGE_EVENT_NAMES,
    MS_PER_MINUTE,
    USER,
)
from habitmill.operators.intervals import join_daily_rows, with_span
from habitmill.operators.totals import union_by_name
from habitmill.sources.logs import Logs
from habitmill.sources.schemas import LOG_SCHEMAS

DAY = "day"
OFFSET = "offset"

# Maps each column prefix to inclusive (start, end) day offsets from the anchor date.
Windows = Mapping[str, tuple[int, int]]


@dataclass(frozen=True)
class Signal:
    """A metric aggregated per user and day.

    Attributes:
        name: Output column name.
        log: Name of the source log.
        condition: SQL predicate selecting the rows to aggregate.
        amount: SQL expression for the value each row contributes.
        combine: Aggregate function applied to each day's values.
        unit: Optional divisor applied after summing across days.
    """

    name: str
    log: str
    condition: str = "true"
    amount: str = "1"
    combine: str = "sum"
    unit: int | None = None

    def total(self, predicate: str = "true") -> str:
        """Return SQL summing the signal over daily rows matching ``predicate``, defaulting to 0."""
        sum_expr = f"coalesce(sum(if({predicate}, {self.name}, NULL)), 0)"
        return f"{sum_expr} / {self.unit}" if self.unit else sum_expr


PLAYS = Signal("plays", "playback")
PLAY_DAYS = Signal("play_days", "playback", combine="max")
PLAYBACK_MS = Signal("playback_ms", "playback", amount="playback_ms")
PLAYBACK_MINUTES = Signal(
    "playback_minutes", "playback", amount="playback_ms", unit=MS_PER_MINUTE
)
APP_EVENTS = Signal("app_events", "app_events")
APP_DAYS = Signal("app_days", "app_events", combine="max")


def app_event(name: str) -> Signal:
    """Return a signal counting the app event type ``APP_EVENT_TYPES[name]``."""
    return Signal(name, "app_events", is_event(APP_EVENT_TYPES[name]))


def message_signal(name: str) -> Signal:
    """Return a signal counting the message event ``MESSAGE_EVENT_NAMES[name]``."""
    return Signal(name, "message_events", is_message(MESSAGE_EVENT_NAMES[name]))


def aggregate_daily_signals(
    logs: Logs, signals: Sequence[Signal], date_range: DateRange | None = None
) -> DataFrame:
    """Aggregate ``signals`` by ``user_id`` and ``day``, omitting days with no matching rows."""
    source_dfs = []
    for log in dict.fromkeys(signal.log for signal in signals):
        log_signals = [signal for signal in signals if signal.log == log]
        date_col = LOG_SCHEMAS[log].day_column
        in_range = (
            col(date_col).isNotNull()
            if date_range is None
            else date_range.covers(date_col)
        )
        matches_signal = expr(
            " OR ".join(f"({signal.condition})" for signal in log_signals)
        )
        amount_exprs = (
            f"if({s.condition}, {s.amount}, NULL) AS {s.name}" for s in log_signals
        )
        filtered_df = logs[log].filter(has_user() & in_range & matches_signal)
        source_dfs.append(
            filtered_df.selectExpr(USER, f"{date_col} AS {DAY}", *amount_exprs)
        )
    agg_exprs = (
        expr(f"{signal.combine}({signal.name}) AS {signal.name}") for signal in signals
    )
    return union_by_name(source_dfs).groupBy(USER, DAY).agg(*agg_exprs)


def join_days_around_anchor(
    anchors: DataFrame,
    anchor_col: str,
    daily_df: DataFrame,
    start: int,
    end: int,
    how: str = "left",
) -> DataFrame:
    """Range-join each anchor to its user's daily rows from ``start`` to ``end`` days after it.

    Adds each day's ``offset`` from the anchor date. The default left join keeps every anchor, with
    null-filled rows for intervals that have no daily rows. ``anchors`` must have at most one row
    per user and date.
    """
    spans = with_span(anchors, date_add(anchor_col, start), date_add(anchor_col, end))
    joined_df = join_daily_rows(spans, daily_df, DAY, end - start + 1, how)
    return joined_df.withColumn(OFFSET, datediff(DAY, anchor_col))


def window_totals(signals: Sequence[Signal], windows: Windows) -> list[Column]:
    """Build a ``<prefix><signal>`` aggregate per window and signal, filtering on ``offset``."""
    return [
        expr(signal.total(f"{OFFSET} BETWEEN {start} AND {end}")).alias(
            prefix + signal.name
        )
        for prefix, (start, end) in windows.items()
        for signal in signals
    ]


def add_anchored_totals(
    anchors: DataFrame,
    anchor_col: str,
    daily_df: DataFrame,
    signals: Sequence[Signal],
    windows: Windows,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Add totals of ``signals`` to each row of ``anchors``, over windows relative to its date.

    ``extra_aggs`` are additional aggregates over the full date range spanned by the windows.
    """
    min_offset = min(start for start, _ in windows.values())
    max_offset = max(end for _, end in windows.values())
    joined_df = join_days_around_anchor(
        anchors, anchor_col, daily_df, min_offset, max_offset
    )
    return joined_df.groupBy(*anchors.columns).agg(
        *window_totals(signals, windows), *extra_aggs
    )


def daily_series(signal: Signal, horizon_days: int, predicate: str = "true") -> Column:
    """Aggregate the signal into an array of daily totals for offsets 0 to ``horizon_days``.

    Apply to the output of ``join_days_around_anchor``.
    """
    totals = (
        signal.total(f"{OFFSET} = {day} AND {predicate}")
        for day in range(horizon_days + 1)
    )
    return expr(f"array({', '.join(totals)})")


def play_totals() -> list[Column]:
    """Aggregate daily ``PLAYBACK_MS`` rows into play days and minutes (null with no values)."""
    return [
        count(DAY).alias("play_days"),
        (F.sum(PLAYBACK_MS.name) / MS_PER_MINUTE).alias("playback_minutes"),
    ]
