"""Restatements and upserts that merge late-arriving or newer data into stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from habitmill.features.snapshot import (
    EVENT_MEASURES,
    KEYS,
    WINDOW,
    label_windows,
    window_days,
)
from habitmill.functions.columns import has_user
from habitmill.functions.dates import DateLike, DateRange, as_date
from habitmill.functions.measures import names
from habitmill.functions.vocabulary import MEMBER_PREFIX, SNAPSHOT, USER
from habitmill.operators.sightings import compute_daily_deltas, get_last_seen
from habitmill.operators.trailing import summarise_day_totals
from habitmill.runtime import materialise
from habitmill.sinks.keyed import KeyedTable
from habitmill.sinks.tables import Table

CHANGE_KIND = "change_kind"
_DAY = "client_dt"


def store_event_snapshot(
    app_events: DataFrame,
    table: Table,
    snapshot_date: DateLike,
    horizon_weeks: int = 52,
) -> None:
    """Write the long-format event snapshot from events that arrived before ``snapshot_date``.

    Daily totals and each value's last-seen date are written to two companion state tables, so a
    restatement does not need to rescan these events. The state for a snapshot date can be expired
    once no more late events are expected.
    """
    as_of_date = as_date(snapshot_date)
    horizons = window_days(horizon_weeks)
    events = _filter_to_windows(app_events, as_of_date, horizons).filter(
        col("dt") < as_of_date
    )

    def write_and_reload_state(suffix: str, df: DataFrame) -> DataFrame:
        table.beside(suffix).replace(
            df.withColumn(SNAPSHOT, lit(as_of_date)), SNAPSHOT, [as_of_date]
        )
        return _read_state(table, suffix, as_of_date)

    last_seen = write_and_reload_state(
        "_sightings", get_last_seen(events, _DAY, EVENT_MEASURES)
    )
    daily_totals = write_and_reload_state(
        "_day_totals",
        compute_daily_deltas(events, last_seen, None, _DAY, EVENT_MEASURES),
    )
    snapshot_df = _summarise_windows(daily_totals, as_of_date, horizons)
    table.replace(
        snapshot_df.withColumn(CHANGE_KIND, lit("unchanged")), SNAPSHOT, [as_of_date]
    )


def restate_event_snapshot(
    app_events: DataFrame,
    table: Table,
    snapshot_date: DateLike,
    horizon_weeks: int = 52,
) -> None:
    """Restate a stored event snapshot with events that had not arrived before ``snapshot_date``.

    Only the late events are read, and only the affected users are recomputed, using the totals
    saved with the original snapshot. The new measures are upserted; no stored rows are deleted.
    ``change_kind`` records how each row compares with the original snapshot: 'inserted', 'updated'
    or 'unchanged'. The operation is idempotent.
    """
    as_of_date = as_date(snapshot_date)
    horizons = window_days(horizon_weeks)
    late_events = _filter_to_windows(app_events, as_of_date, horizons).filter(
        (col("dt") >= as_of_date) | col("dt").isNull()
    )
    late_events = materialise(
        late_events.select(USER, _DAY, "event_type"), "late_events"
    )

    def read_affected_state(suffix: str) -> DataFrame:
        return _read_state(table, suffix, as_of_date).join(
            late_events.select(USER).distinct(), USER, "left_semi"
        )

    last_seen = get_last_seen(late_events, _DAY, EVENT_MEASURES)
    deltas = compute_daily_deltas(
        late_events, last_seen, read_affected_state("_sightings"), _DAY, EVENT_MEASURES
    )
    restated_df = _summarise_windows(
        deltas.unionByName(read_affected_state("_day_totals")), as_of_date, horizons
    )

    keys = [*KEYS, WINDOW]
    measures_struct = struct(*names(EVENT_MEASURES))
    stored_df = table.read().filter(col(SNAPSHOT) == as_of_date)
    joined_df = stored_df.select(*keys, measures_struct.alias("old"), CHANGE_KIND).join(
        restated_df.select(*keys, measures_struct.alias("new")), keys, "full"
    )
    change_kind = (
        when(col("old").isNull() | (col(CHANGE_KIND) == "inserted"), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise(col(CHANGE_KIND))
    )
    merged_df = joined_df.select(
        *keys, coalesce("new", "old").alias("now"), change_kind.alias(CHANGE_KIND)
    )
    table.replace(merged_df.select(*keys, "now.*", CHANGE_KIND), SNAPSHOT, [as_of_date])


def _filter_to_windows(
    app_events: DataFrame, as_of_date: date, horizons: list[int]
) -> DataFrame:
    longest_window = DateRange.before(as_of_date, max(horizons))
    return app_events.filter(has_user(MEMBER_PREFIX) & longest_window.covers(_DAY))


def _read_state(table: Table, suffix: str, as_of_date: date) -> DataFrame:
    return (
        table.beside(suffix).read().filter(col(SNAPSHOT) == as_of_date).drop(SNAPSHOT)
    )


def _summarise_windows(
    daily_totals: DataFrame, as_of_date: date, horizons: list[int]
) -> DataFrame:
    long_df = summarise_day_totals(
        daily_totals, _DAY, as_of_date, horizons, EVENT_MEASURES
    )
    return label_windows(long_df, EVENT_MEASURES)


def upsert_latest(
    table: KeyedTable, batch_df: DataFrame, version_col: str = SNAPSHOT
) -> None:
    """Upsert ``batch_df``, keeping the row with the highest ``version_col`` for each key.

    Batches can arrive out of order or be replayed. Keys absent from the batch are left unchanged.
    """
    if table.exists():
        stored_versions = table.read().select(
            *table.keys, col(version_col).alias("stored_version")
        )
        batch_df = (
            batch_df.join(stored_versions, table.keys, "left")
            .filter(
                col("stored_version").isNull()
                | (col(version_col) > col("stored_version"))
            )
            .drop("stored_version")
        )
    table.upsert(batch_df)
