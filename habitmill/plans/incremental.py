"""Update the engagement snapshot incrementally each day, without rescanning a year of playback."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from habitmill.features.snapshot import (
    ENGAGEMENT_MEASURES,
    KEYS,
    WINDOW,
    label_windows,
    window_days,
)
from habitmill.functions.columns import has_user
from habitmill.functions.dates import DateLike, DateRange, as_date, add_days
from habitmill.functions.expressions import is_in
from habitmill.functions.measures import CONTENT_STARTS, names
from habitmill.functions.vocabulary import MEMBER_PREFIX, SNAPSHOT, SNAPSHOT_WEEKS
from habitmill.operators.sightings import compute_daily_deltas, get_last_seen
from habitmill.operators.skew import estimate_tasks
from habitmill.operators.trailing import summarise_day_totals
from habitmill.plans.journal import Journal
from habitmill.sinks.tables import Store

RUN = "run_date"
_START_DAY = "start_day"
_STATE = "engagement_state"
_HORIZONS = window_days(max(SNAPSHOT_WEEKS))


class IncrementalSnapshot:
    """The long-format engagement snapshot and the state needed to compute the next day's.

    Each run appends last-seen records for the values in that day's data, plus deltas to the totals
    per user and day (see ``operators.sightings``). State is append-only, and a snapshot is a simple
    sum of daily totals. Both state tables are partitioned by run date, and a run never reads a
    later run's partitions, so reruns are idempotent.

    Partitions older than a year can be expired. Late-arriving plays are ignored if their date has
    already been processed.
    """

    def __init__(self, store: Store, id_prefix: str | None = MEMBER_PREFIX):
        self.id_prefix = id_prefix
        self.day_totals = store.table("engagement_day_totals")
        self.sightings = store.table("engagement_sightings")
        self.snapshots = store.table("engagement_windows")
        self._journal = Journal(
            store, "incremental snapshot", {_STATE: f"{id_prefix=}"}
        )

    def start(self, playback: DataFrame, snapshot_date: DateLike) -> None:
        """Initialise the state as of ``snapshot_date`` from the preceding year of playback."""
        run_date = as_date(snapshot_date)
        if self._state_dates() - {run_date}:
            raise ValueError("this store already has state for other dates")
        self._add_plays(
            playback,
            DateRange.before(run_date, max(_HORIZONS)),
            run_date,
            is_first=True,
        )

    def advance(self, playback: DataFrame, snapshot_date: DateLike) -> None:
        """Write the snapshot for ``snapshot_date`` from the state and the previous day's plays."""
        run_date = as_date(snapshot_date)
        previous_date = add_days(snapshot_date, -1)
        if previous_date not in self._state_dates():
            raise ValueError(f"there is no state as of {previous_date} to advance from")
        self._add_plays(
            playback, DateRange.before(run_date, 1), run_date, is_first=False
        )

        run_dates = DateRange.before(run_date, max(_HORIZONS)).padded(after=1)
        day_totals_df = self.day_totals.read().filter(run_dates.covers(RUN))
        long_df = summarise_day_totals(
            day_totals_df, "dt", run_date, _HORIZONS, ENGAGEMENT_MEASURES
        )
        self.snapshots.replace(
            label_windows(long_df, ENGAGEMENT_MEASURES), SNAPSHOT, [run_date]
        )

    def read(self, snapshot_date: DateLike) -> DataFrame:
        """Read the stored snapshot for ``snapshot_date``."""
        snapshot_df = self.snapshots.read().filter(
            col(SNAPSHOT) == as_date(snapshot_date)
        )
        return snapshot_df.select(*KEYS, WINDOW, *names(ENGAGEMENT_MEASURES))

    def _state_dates(self) -> set[date]:
        """Return the dates for which both state tables have been written."""
        return {day for _, day in self._journal.finished()}

    def _add_plays(
        self, playback: DataFrame, date_range: DateRange, run_date: date, is_first: bool
    ) -> None:
        plays_df = playback.filter(has_user(self.id_prefix) & date_range.covers("dt"))
        num_tasks = estimate_tasks(plays_df) if is_first else None
        [start_time] = CONTENT_STARTS.values
        last_seen_df = (
            get_last_seen(plays_df, "dt", ENGAGEMENT_MEASURES, num_tasks)
            .withColumns({_START_DAY: to_date(start_time), RUN: lit(run_date)})
            .sortWithinPartitions(_START_DAY)
        )
        self.sightings.replace(last_seen_df, RUN, [run_date])

        current_df = self.sightings.read().filter(col(RUN) == run_date)
        history_df = None if is_first else self._earlier_sightings(current_df, run_date)
        deltas_df = compute_daily_deltas(
            plays_df, current_df, history_df, "dt", ENGAGEMENT_MEASURES, num_tasks
        )
        self.day_totals.replace(
            deltas_df.withColumn(RUN, lit(run_date)), RUN, [run_date]
        )
        self._journal.record(_STATE, [run_date])

    def _earlier_sightings(self, current_df: DataFrame, run_date: date) -> DataFrame:
        """Return last-seen records from earlier runs whose values may recur in ``current_df``.

        Half of all values are start times, which can only have duplicates on the same start date.
        Files are sorted by that date, so data skipping prunes nearly all of them from the scan.
        """
        start_days = [
            day
            for (day,) in current_df.select(_START_DAY).dropna().distinct().collect()
        ]
        return (
            self.sightings.read()
            .filter(DateRange.before(run_date, max(_HORIZONS)).covers(RUN))
            .filter(f"{_START_DAY} IS NULL OR {is_in(_START_DAY, start_days)}")
        )
