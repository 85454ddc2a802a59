"""Shared measure definitions for the feature tables.

A measure is a formula over intermediate aggregates (*totals*), each a sum or a distinct count.
Separating the formula from its totals lets the operators aggregate in stages, reuse totals across
measures and periods, and apply the formula last.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from habitmill.functions.expressions import contains_in_order, literal, is_in
from habitmill.functions.vocabulary import (
    APP_EVENT_TYPES,
    CONTENT_TYPES,
    DAYPARTS,
    MESSAGE_EVENT_NAMES,
    MS_PER_MINUTE,
    SCREEN_WORDS,
    TAB_WORDS,
)


@dataclass(frozen=True)
class Measure:
    """An aggregate metric computed over a group of log rows.

    Attributes:
        name: Output column name.
        formula: SQL expression over the column names in ``sums`` and ``values``.
        sums: Maps each sum column to the per-row SQL expression to sum.
        values: Maps each distinct count column to the SQL expression to count. Nulls are ignored.
        family: Distinct counts in the same family share a single grouping. This is valid
            when a non-null value of any one functionally determines all the others.
        additive: Whether the measure doubles when every row is duplicated.
    """

    name: str
    formula: str
    sums: Mapping[str, str] = field(default_factory=dict)
    values: Mapping[str, str] = field(default_factory=dict)
    family: str | None = None
    additive: bool = False

    def named(self, name: str) -> Measure:
        """Return a renamed copy that shares this measure's intermediate aggregates."""
        return replace(self, name=name)

    def or_zero(self) -> Measure:
        """Return a copy that coalesces null results to 0."""
        return replace(self, formula=f"coalesce({self.formula}, 0)")


Measures = Sequence[Measure]


def _sum_column_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name):
        raise ValueError(
            f"a measure's name takes letters, digits and underscores, not {name!r}"
        )
    return f"`_{name}`"


def row_count(name: str, condition: str = "true") -> Measure:
    """Define a count of the rows matching ``condition``."""
    count_col = _sum_column_name(name)
    return Measure(
        name, count_col, sums={count_col: f"if({condition}, 1, 0)"}, additive=True
    )


def distinct_count(name: str, value_expr: str, family: str | None = None) -> Measure:
    """Define an exact count of the distinct non-null values of ``value_expr``."""
    count_col = _sum_column_name(name)
    return Measure(
        name, count_col, values={count_col: value_expr}, family=family or name
    )


def minutes(name: str, ms_expr: str) -> Measure:
    """Define a sum of milliseconds converted to minutes; null if all inputs are null."""
    sum_col = _sum_column_name(name)
    return Measure(
        name, f"{sum_col} / {MS_PER_MINUTE}", sums={sum_col: ms_expr}, additive=True
    )


def minutes_played(label: str, condition: str) -> Measure:
    """Define playback minutes for rows matching ``condition``. Other rows contribute 0."""
    return minutes(f"{label}_playback_minutes", f"if({condition}, playback_ms, 0)")


def ratio_of_sums(name: str, numerator: Measure, denominator: Measure) -> Measure:
    """Define the ratio of two sums with the same unit; null if the denominator is 0."""
    (num_col,), (denom_col,) = numerator.sums, denominator.sums
    return Measure(
        name,
        f"try_divide({num_col}, {denom_col})",
        {**numerator.sums, **denominator.sums},
    )


def mean_fraction(name: str, percentage_expr: str) -> Measure:
    """Define the mean of the non-null percentages as a fraction from 0 to 1."""
    sum_col = _sum_column_name(f"{name}_sum")
    count_col = _sum_column_name(f"{name}_rows")
    sums = {sum_col: percentage_expr, count_col: f"if({percentage_expr} IS NULL, 0, 1)"}
    return Measure(name, f"try_divide({sum_col}, {count_col}) / 100", sums)


def names(measures: Iterable[Measure]) -> list[str]:
    return [measure.name for measure in measures]


def add_prefix(prefix: str, measures: Iterable[Measure]) -> list[Measure]:
    return [measure.named(prefix + measure.name) for measure in measures]


def without(measures: Iterable[Measure], *excluded_names: str) -> list[Measure]:
    return [measure for measure in measures if measure.name not in excluded_names]


def content_type_label(content_type: str) -> str:
    """Strip non-word characters for use in column names: 'wind down' becomes ``winddown``."""
    return re.sub(r"\W", "", content_type)


PLAYS = row_count("plays")
PLAY_DAYS = distinct_count("play_days", "dt")
CONTENT_TYPES_USED = distinct_count("distinct_content_types", "content_type")
TITLES = distinct_count("distinct_content_titles", "content_id")
PLAYLISTS = distinct_count("distinct_playlists", "playlist_id")
DEVICES = distinct_count("distinct_devices", "device_id")
CONTENT_STARTS = distinct_count("content_starts", "content_start_time")
PLAYBACK_MINUTES = minutes("playback_minutes", "playback_ms")
DURATION_MINUTES = minutes("duration_minutes", "duration_ms")
MEAN_CONSUMED = mean_fraction(
    "avg_content_percentage_consumed", "content_percentage_consumed"
)
OVERALL_CONSUMED = ratio_of_sums(
    "content_percentage_consumed", PLAYBACK_MINUTES, DURATION_MINUTES
)


def distinct_count_measures(grain: str | None = None) -> list[Measure]:
    """Return distinct count measures for content types, titles, playlists and devices.

    ``grain`` affects only the column names.
    """
    prefix = f"distinct_{grain}_" if grain else "distinct_"
    return [
        measure.named(prefix + measure.name.removeprefix("distinct_"))
        for measure in (CONTENT_TYPES_USED, TITLES, PLAYLISTS, DEVICES)
    ]


def engagement_measures(
    grain: str | None = None,
    content_types: Sequence[str] = CONTENT_TYPES,
    dayparts: Mapping[str, Sequence[int]] = DAYPARTS,
) -> list[Measure]:
    """Return playback engagement measures, including minutes by content type and daypart."""
    by_type = {
        content_type_label(name): f"content_type = {literal(name)}"
        for name in content_types
    }
    by_daypart = {
        name: is_in("hour(content_start_time)", hours)
        for name, hours in dayparts.items()
    }
    return [
        *distinct_count_measures(grain),
        CONTENT_STARTS,
        PLAYBACK_MINUTES,
        DURATION_MINUTES,
        MEAN_CONSUMED,
        OVERALL_CONSUMED,
        *(
            minutes_played(label, condition)
            for label, condition in (by_type | by_daypart).items()
        ),
    ]


def is_event(event_type: str) -> str:
    """Build a SQL predicate matching the app event type, ignoring case."""
    return f"lower(event_type) = {literal(event_type.lower())}"


def is_message(event_name: str) -> str:
    """Build a SQL predicate matching the message event name exactly."""
    return f"event_name = {literal(event_name)}"


def _distinct_event_count(name: str, condition: str, value_expr: str) -> Measure:
    # These counts can share a family: an app start is never a screen view, and a screen's
    # event type determines whether it is a tab.
    return distinct_count(
        name, f"if({condition}, {value_expr}, NULL)", family="app_event"
    )


EVENT_COUNT = row_count("event_count")
APP_STARTS = row_count("app_starts", is_event(APP_EVENT_TYPES["app_starts"]))
CLICKTHROUGHS = row_count(
    "button_clickthroughs", is_event(APP_EVENT_TYPES["button_clickthroughs"])
)
ACTIVE_DAYS = _distinct_event_count(
    "active_days_app_start", is_event(APP_EVENT_TYPES["app_starts"]), "client_dt"
)
SCREENS = _distinct_event_count(
    "distinct_screens_viewed",
    contains_in_order("lower(event_type)", SCREEN_WORDS),
    "event_type",
)
TABS = _distinct_event_count(
    "distinct_tabs_viewed",
    contains_in_order("lower(event_type)", TAB_WORDS),
    "event_type",
)


def screen_measures() -> list[Measure]:
    """Return case-sensitive distinct count measures for screens and tabs viewed."""
    return [SCREENS, TABS]


def event_measures(event_types: Mapping[str, str] = APP_EVENT_TYPES) -> list[Measure]:
    """Return measures for app event counts, active days, and distinct screens and tabs."""
    counts = [
        row_count(name, is_event(event_type))
        for name, event_type in event_types.items()
    ]
    return [*counts, ACTIVE_DAYS, *screen_measures()]


def message_measures(
    event_names: Mapping[str, str] = MESSAGE_EVENT_NAMES,
) -> list[Measure]:
    """Return count measures for email and push notification deliveries and interactions."""
    return [row_count(name, is_message(event)) for name, event in event_names.items()]
