"""Write the wide feature tables: appends, daily refreshes and backfills."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from habitmill.functions.dates import (
    DateLike,
    Dates,
    as_date,
    as_dates,
    require_at_least,
)
from habitmill.functions.vocabulary import SNAPSHOT_WEEKS
from habitmill.plans import feature_tables as T
from habitmill.plans.feature_tables import FeatureTable
from habitmill.plans.journal import Journal
from habitmill.runtime import run_in_parallel
from habitmill.sinks.tables import Store, Table
from habitmill.sources.logs import Logs

logger = logging.getLogger(__name__)

# The anchor dates to build for each table.
DatesByTable = Mapping[FeatureTable, Sequence[date]]


class Step(NamedTuple):
    """A batch of dates for one table that is built, committed and checkpointed as a unit."""

    table: FeatureTable
    dates: Sequence[date]


class RunStopped(RuntimeError):
    """Raised when a run reaches ``max_steps`` with steps still pending."""


def append(
    logs: Logs, table: FeatureTable, anchor_dates: Dates, destination: Table
) -> None:
    """Append the rows for ``anchor_dates`` to ``destination`` without checking for duplicates."""
    features_df = table.build(logs, as_dates(anchor_dates))
    destination.append(features_df, table.anchor, evolve=table.evolves)


def refresh(
    logs: Logs, store: Store, tables: Sequence[FeatureTable], run_date: DateLike
) -> None:
    """Overwrite the anchor date that is due on ``run_date`` in each table."""
    _replace_dates(logs, store, _get_due_dates(tables, run_date))


def run_daily(
    logs: Logs,
    store: Store,
    run_date: DateLike,
    tables: Sequence[FeatureTable] = T.DAILY_TABLES,
    max_steps: int | None = None,
) -> None:
    """Run a resumable ``refresh``. Rerunning after an interruption skips completed tables.

    Raises:
        RunStopped: If tables are still pending after ``max_steps`` have been written.
    """
    run_id = f"daily {as_date(run_date)}"
    _replace_dates(
        logs, store, _get_due_dates(tables, run_date), run_id, max_steps=max_steps
    )


def backfill(
    logs: Logs,
    store: Store,
    tables: Sequence[FeatureTable],
    anchor_dates: Dates,
    run_id: str | None = None,
    dates_per_step: int | None = None,
    max_steps: int | None = None,
) -> None:
    """Overwrite multiple anchor dates in each table. Equivalent to one run per date.

    Args:
        run_id: ID under which completed steps are checkpointed, so that a rerun skips them.
        dates_per_step: Number of dates built for a table in one scan of the logs. Smaller
            batches need more scans, but lose less work if the run is interrupted.
        max_steps: Maximum number of steps to run, to fit a long backfill into off-peak hours.

    Raises:
        RunStopped: If steps are still pending after ``max_steps``.
        RunMismatch: If a run with this ID built one of the tables with different parameters.
    """
    dates_by_table = dict.fromkeys(tables, as_dates(anchor_dates))
    _replace_dates(logs, store, dates_by_table, run_id, dates_per_step, max_steps)


def refresh_all(
    logs: Logs,
    store: Store,
    run_date: DateLike,
    destinations: Mapping[str, str] | None = None,
    windows: Sequence[int] = SNAPSHOT_WEEKS,
) -> None:
    """Refresh all eight daily tables, optionally writing to custom destinations.

    Args:
        destinations: Mapping of default to target table names. Database-qualified names are
            used as is. An existing table keeps its format and its rows for other dates.
        windows: Snapshot window lengths, in weeks.
    """
    tables = [*T.FIRST_N_TABLES, *T.LAST_N_TABLES, *T.snapshot_tables(windows=windows)]
    refresh(logs, store, T.rename_tables(tables, destinations or {}), run_date)


def refresh_first_n(logs: Logs, store: Store, run_date: DateLike) -> None:
    """Refresh the four post-signup tables for the cohorts that turn 28 and 7 days old."""
    refresh(logs, store, T.FIRST_N_TABLES, run_date)


def refresh_last_n(logs: Logs, store: Store, run_date: DateLike) -> None:
    """Refresh both last-56-day tables for paid periods that ended the day before ``run_date``."""
    refresh(logs, store, T.LAST_N_TABLES, run_date)


def refresh_snapshot(
    logs: Logs, store: Store, snapshot_date: DateLike, horizon_weeks: int = 52
) -> None:
    """Refresh both snapshot tables for a single date."""
    backfill_snapshot(logs, store, snapshot_date, horizon_weeks)


def backfill_first_n(
    logs: Logs,
    store: Store,
    signup_dates: Dates,
    horizon_days: int = 28,
    run_id: str | None = None,
) -> None:
    """Backfill both post-signup tables for the given signup dates."""
    tables = [T.first_n_engagement(horizon_days), T.first_n_events(horizon_days)]
    backfill(logs, store, tables, signup_dates, run_id)


def backfill_last_n(
    logs: Logs,
    store: Store,
    end_dates: Dates,
    horizon_days: int = 56,
    run_id: str | None = None,
) -> None:
    """Backfill both last-N tables for the given paid end dates."""
    tables = [T.last_n_engagement(horizon_days), T.last_n_events(horizon_days)]
    backfill(logs, store, tables, end_dates, run_id)


def backfill_snapshot(
    logs: Logs,
    store: Store,
    snapshot_dates: Dates,
    horizon_weeks: int = 52,
    run_id: str | None = None,
) -> None:
    """Backfill both snapshot tables for the given dates."""
    tables = [T.snapshot_engagement(horizon_weeks), T.snapshot_events(horizon_weeks)]
    backfill(logs, store, tables, snapshot_dates, run_id)


def _get_due_dates(tables: Sequence[FeatureTable], run_date: DateLike) -> DatesByTable:
    return {table: [table.due_on(run_date)] for table in tables}


def _plan_pending_steps(
    dates_by_table: DatesByTable,
    completed: set[tuple[str, date]],
    dates_per_step: int | None,
) -> list[Step]:
    """Batch each table's pending dates into steps."""
    if len({table.name for table in dates_by_table}) < len(dates_by_table):
        raise ValueError("the tables of a run need different names")
    steps = []
    for table, requested_dates in dates_by_table.items():
        dates = [day for day in requested_dates if (table.name, day) not in completed]
        batch_size = table.dates_per_step if dates_per_step is None else dates_per_step
        require_at_least(1, dates_per_step=batch_size)
        steps += [
            Step(table, dates[i : i + batch_size])
            for i in range(0, len(dates), batch_size)
        ]
    return steps


def _replace_dates(
    logs: Logs,
    store: Store,
    dates_by_table: DatesByTable,
    run_id: str | None = None,
    dates_per_step: int | None = None,
    max_steps: int | None = None,
) -> None:
    """Write the tables in parallel, running each table's steps sequentially."""
    settings = {table.name: table.settings for table in dates_by_table}
    journal = Journal(store, run_id, settings) if run_id else None
    pending = _plan_pending_steps(
        dates_by_table, journal.finished() if journal else set(), dates_per_step
    )
    scheduled = pending[:max_steps]
    logs.check(name for step in pending for name in step.table.reads)

    def write_table(table: FeatureTable) -> None:
        for dates in (step.dates for step in scheduled if step.table is table):
            features_df = table.build(logs, dates)
            store.table(table.name).replace_dates(
                features_df, table.anchor, dates, table.evolves
            )
            if journal:
                journal.record(table.name, dates)
            logger.info("%s: finished %s to %s", table.name, dates[0], dates[-1])

    run_in_parallel(store.spark, write_table, list(dates_by_table))
    if len(scheduled) < len(pending):
        raise RunStopped(
            f"stopped with {len(pending) - len(scheduled)} of {len(pending)} steps to go"
        )
