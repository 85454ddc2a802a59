"""Wide feature table definitions: source logs, anchor dates and schema evolution rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from habitmill.features import snapshot
from habitmill.features.cohorts import Cohort, events, plays
from habitmill.functions.dates import DateLike, add_days
from habitmill.functions.vocabulary import (
    MEMBER_PREFIX,
    PAID_END,
    SIGNUP,
    SNAPSHOT,
    SNAPSHOT_WEEKS,
)
from habitmill.operators.trailing import WINDOWS_PER_PASS
from habitmill.sources.logs import Logs

Build = Callable[[Logs, Sequence[date]], DataFrame]


@dataclass(frozen=True)
class FeatureTable:
    """A wide table with one row per user and anchor date, partitioned by that date.

    Attributes:
        name: The table name within its store, or a database-qualified name.
        anchor: The anchor date column.
        reads: The names of the source logs.
        build: Builds the DataFrame for the given anchor dates.
        lag_days: Days between an anchor date and the daily run that builds it.
        evolves: Whether schema evolution (adding columns) is allowed.
        dates_per_step: The default number of dates per backfill batch.
        settings: The serialised ``build`` parameters, used to reject changes when a run resumes.
    """

    name: str
    anchor: str
    reads: Sequence[str]
    build: Build
    lag_days: int
    evolves: bool
    dates_per_step: int = 1000
    settings: str = ""

    def due_on(self, run_date: DateLike) -> date:
        """Return the anchor date that the daily run builds on ``run_date``."""
        return add_days(run_date, -self.lag_days)

    def named(self, name: str) -> FeatureTable:
        return replace(self, name=name)


def first_n_engagement(horizon_days: int = 28) -> FeatureTable:
    """Define the post-signup playback table, built ``horizon_days`` after signup."""

    def build(logs: Logs, dates: Sequence[date]) -> DataFrame:
        cohort = Cohort.first_n(logs.subscriptions, horizon_days, dates)
        return cohort.table(plays(logs.playback), staged=True)

    table = _cohort_table(
        "engagement_first_n_days", SIGNUP, "playback", build, horizon_days
    )
    return replace(table, settings=f"{horizon_days=}")


def first_n_events(horizon_days: int = 28, by_arrival: bool = True) -> FeatureTable:
    """Define the post-signup app event table, built ``horizon_days`` after signup.

    Events are bucketed by arrival date, or by device date if ``by_arrival`` is false.
    """

    def build(logs: Logs, dates: Sequence[date]) -> DataFrame:
        cohort = Cohort.first_n(logs.subscriptions, horizon_days, dates)
        return cohort.table(events(logs.app_events, by_arrival), staged=True)

    table = _cohort_table(
        "events_first_n_days", SIGNUP, "app_events", build, horizon_days
    )
    return replace(table, settings=f"{horizon_days=}, {by_arrival=}")


def last_n_engagement(horizon_days: int = 56) -> FeatureTable:
    """Define the table of playback before a paid end date, built the day after that date."""

    def build(logs: Logs, dates: Sequence[date]) -> DataFrame:
        cohort = Cohort.last_n(logs.subscriptions, horizon_days, dates)
        return cohort.table(plays(logs.playback), staged=True)

    table = _cohort_table(
        "engagement_last_n_days", PAID_END, "playback", build, lag_days=1
    )
    return replace(table, settings=f"{horizon_days=}")


def last_n_events(horizon_days: int = 56) -> FeatureTable:
    """Define the table of app events before a paid end date, built the day after that date."""

    def build(logs: Logs, dates: Sequence[date]) -> DataFrame:
        cohort = Cohort.last_n(logs.subscriptions, horizon_days, dates)
        return cohort.table(events(logs.app_events), staged=True)

    table = _cohort_table(
        "events_last_n_days", PAID_END, "app_events", build, lag_days=1
    )
    return replace(table, settings=f"{horizon_days=}")


def snapshot_engagement(
    horizon_weeks: int | None = None,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> FeatureTable:
    """Define the run-date snapshot of member playback, streak and recency (default: all windows)."""
    weeks = max(windows) if horizon_weeks is None else horizon_weeks

    def build(logs: Logs, dates: Sequence[date]) -> DataFrame:
        return snapshot.snapshot_engagement_table(
            logs.playback, dates, weeks, id_prefix, windows=windows, lazy=False
        )

    window_days = snapshot.window_days(weeks, windows)
    return _snapshot_table(
        "engagement_snapshot", ("playback",), build, window_days, id_prefix
    )


def snapshot_events(
    horizon_weeks: int | None = None,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> FeatureTable:
    """Define the run-date snapshot of member app events and messages (default: all windows)."""
    weeks = max(windows) if horizon_weeks is None else horizon_weeks

    def build(logs: Logs, dates: Sequence[date]) -> DataFrame:
        return snapshot.snapshot_events_table(
            logs.app_events, logs.message_events, dates, weeks, id_prefix, windows
        )

    sources = ("app_events", "message_events")
    window_days = snapshot.window_days(weeks, windows)
    return _snapshot_table("events_snapshot", sources, build, window_days, id_prefix)


def first_n_tables(by_arrival: bool = True) -> tuple[FeatureTable, ...]:
    """Return the four post-signup table definitions used by the daily run."""
    return (
        first_n_engagement(28),
        first_n_events(28, by_arrival),
        first_n_engagement(7).named("engagement_first_7_days"),
        first_n_events(7, by_arrival).named("events_first_7_days"),
    )


def snapshot_tables(
    horizon_weeks: int | None = None,
    id_prefix: str | None = MEMBER_PREFIX,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> tuple[FeatureTable, FeatureTable]:
    """Return the engagement and event snapshot table definitions."""
    settings = (horizon_weeks, id_prefix, windows)
    return snapshot_engagement(*settings), snapshot_events(*settings)


def rename_tables(
    tables: Sequence[FeatureTable], name_map: Mapping[str, str]
) -> list[FeatureTable]:
    """Return all tables, renaming those in ``name_map`` (default name to new name)."""
    if unknown_names := name_map.keys() - {table.name for table in tables}:
        raise ValueError(
            f"this run writes no table called {', '.join(sorted(unknown_names))}"
        )
    return [table.named(name_map.get(table.name, table.name)) for table in tables]


def _cohort_table(
    name: str, anchor: str, source: str, build: Build, lag_days: int
) -> FeatureTable:
    return FeatureTable(
        name, anchor, (source, "subscriptions"), build, lag_days, evolves=True
    )


def _snapshot_table(
    name: str,
    sources: Sequence[str],
    build: Build,
    window_days: list[int],
    id_prefix: str | None,
) -> FeatureTable:
    table = FeatureTable(name, SNAPSHOT, sources, build, lag_days=0, evolves=False)
    # Streak and recency need one additional window.
    dates_per_pass = max(WINDOWS_PER_PASS // (len(window_days) + 1), 1)
    return replace(
        table, dates_per_step=dates_per_pass, settings=f"{window_days=}, {id_prefix=}"
    )


FIRST_N_TABLES = first_n_tables()
LAST_N_TABLES = (last_n_engagement(56), last_n_events(56))
SNAPSHOT_TABLES = snapshot_tables()
DAILY_TABLES = (*FIRST_N_TABLES, *LAST_N_TABLES, *SNAPSHOT_TABLES)
