"""Preset queries for the table jobs. Each writes to a scratch store and returns the stored data."""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from habitmill.features import first_n
from habitmill.features.anchored import early_playback
from habitmill.features.profiles import monthly_features, weekly_features
from habitmill.features.subscriptions import paid_ends
from habitmill.functions.dates import DateRange, add_days
from habitmill.functions.vocabulary import (
    PAID_END,
    PAID_START,
    SIGNUP,
    SNAPSHOT,
    TRIAL_START,
    USER,
)
from habitmill.operators.asof import join_as_of
from habitmill.operators.reshape import feature_names, melt
from habitmill.operators.skew import repartition_by_date
from habitmill.plans import corrections, runs
from habitmill.plans import feature_tables as T
from habitmill.plans.contents import build_run_report, read_stored_cells
from habitmill.plans.incremental import IncrementalSnapshot
from habitmill.presets import RUN_DATE
from habitmill.sinks.keyed import KeyedTable
from habitmill.sinks.tables import Store, TableSchemaError
from habitmill.sources import ingest
from habitmill.sources.logs import Logs

logger = logging.getLogger(__name__)


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four source logs and count the accepted and rejected rows per day."""
    store = Store.scratch(spark)
    ingest.load_sources(Logs.from_folder(spark, data_dir), store, delivery=1)
    return ingest.build_load_report(store)


def _append_and_read_cells(
    spark: SparkSession, data_dir: str, table: T.FeatureTable, value_type: str
) -> DataFrame:
    destination = Store.scratch(spark).table(table.name)
    runs.append(
        Logs.from_folder(spark, data_dir), table, table.due_on(RUN_DATE), destination
    )
    return melt(destination.read(), [USER, table.anchor], value_type)


def _select_keys_first(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.select(*keys, *feature_names(rows, keys))


def first_n_engagement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted playback table for the cohort that signed up 28 days ago."""
    return _append_and_read_cells(spark, data_dir, T.first_n_engagement(28), "double")


def first_n_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted app event table for the cohort that signed up 28 days ago."""
    return _append_and_read_cells(spark, data_dir, T.first_n_events(28), "bigint")


def first_n_events_by_device_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero app event features for every cohort's first 28 days, by device date."""
    logs = Logs.from_folder(spark, data_dir)
    table = T.first_n_events(28, by_arrival=False)
    destination = Store.scratch(spark).table(table.name)
    # Safe to collect: at most one row per calendar day.
    signup_dates = [
        row.dt for row in logs.subscriptions.select("dt").dropna().distinct().collect()
    ]
    runs.append(logs, table, signup_dates, destination)
    return melt(destination.read(), [USER, SIGNUP], "bigint").filter("value != 0")


def last_n_engagement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted last-28-day playback table for paid periods that ended yesterday."""
    return _append_and_read_cells(spark, data_dir, T.last_n_engagement(28), "double")


def last_n_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted last-28-day app event table for paid periods that ended yesterday."""
    return _append_and_read_cells(spark, data_dir, T.last_n_events(28), "bigint")


def snapshot_engagement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted engagement snapshot."""
    return _append_and_read_cells(spark, data_dir, T.snapshot_engagement(52), "double")


def snapshot_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted event and message snapshot."""
    return _append_and_read_cells(spark, data_dir, T.snapshot_events(52), "bigint")


def observed_period_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unpivoted first-week event table with features for observed periods only."""
    logs = Logs.from_folder(spark, data_dir)
    table = Store.scratch(spark).table("observed_events")
    features_df = first_n.events_table(
        logs.app_events,
        logs.subscriptions,
        7,
        add_days(RUN_DATE, -7),
        observed_periods=True,
    )
    table.append(features_df, SIGNUP, evolve=True)
    return melt(table.read(), [USER, SIGNUP], "bigint")


def refresh_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily post-signup job and return its four tables, unpivoted."""
    store = Store.scratch(spark)
    runs.refresh_first_n(Logs.from_folder(spark, data_dir), store, RUN_DATE)
    return read_stored_cells(store, T.FIRST_N_TABLES)


def refresh_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for ended subscriptions and return its two tables, unpivoted."""
    store = Store.scratch(spark)
    runs.refresh_last_n(Logs.from_folder(spark, data_dir), store, RUN_DATE)
    return read_stored_cells(store, T.LAST_N_TABLES)


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily snapshot job and return its two tables, unpivoted."""
    store = Store.scratch(spark)
    runs.refresh_snapshot(Logs.from_folder(spark, data_dir), store, RUN_DATE, 52)
    return read_stored_cells(store, T.SNAPSHOT_TABLES)


def backfill_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all signup cohorts at least 28 days old and return the non-zero feature values."""
    logs = Logs.from_folder(spark, data_dir)
    store = Store.scratch(spark)
    cutoff_date = add_days(RUN_DATE, -28)
    earlier_dates_df = (
        logs.subscriptions.filter(col("dt") < cutoff_date).select("dt").distinct()
    )
    # Safe to collect: at most one row per calendar day.
    runs.backfill_first_n(
        logs, store, [cutoff_date, *(row.dt for row in earlier_dates_df.collect())], 28
    )
    return read_stored_cells(
        store, [T.first_n_engagement(), T.first_n_events()]
    ).filter("value != 0")


def backfill_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the paid end dates in 2023 and return the non-zero feature values."""
    store = Store.scratch(spark)
    date_range = DateRange.between("2023-01-01", "2023-12-31")
    runs.backfill_last_n(Logs.from_folder(spark, data_dir), store, date_range, 56)
    return read_stored_cells(store, T.LAST_N_TABLES).filter("value != 0")


def backfill_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill four days of snapshots and return the non-null, non-zero feature values."""
    store = Store.scratch(spark)
    date_range = DateRange(add_days(RUN_DATE, -3), RUN_DATE)
    runs.backfill_snapshot(Logs.from_folder(spark, data_dir), store, date_range, 52)
    return read_stored_cells(store, T.SNAPSHOT_TABLES).filter("value != 0")


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the daily run after four tables, resume it, and report on all eight."""
    logs = Logs.from_folder(spark, data_dir)
    store = Store.scratch(spark)
    with suppress(runs.RunStopped):
        runs.run_daily(logs, store, RUN_DATE, max_steps=4)
    runs.run_daily(logs, store, RUN_DATE)
    return build_run_report(store, T.DAILY_TABLES, RUN_DATE)


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 7-, 28- and 7-day batches with schema evolution, then profile the table's columns."""
    logs = Logs.from_folder(spark, data_dir)
    table = Store.scratch(spark).table("event_history")
    for horizon_days in (7, 28, 7):
        spec = T.first_n_events(horizon_days)
        runs.append(logs, spec, spec.due_on(RUN_DATE), table)
    return (
        melt(table.read(), [USER, SIGNUP], "bigint")
        .groupBy(SIGNUP, "feature")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(value IS NULL) AS null_count"),
            expr("sum(value) AS total"),
        )
    )


def append_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three daily snapshots; schema enforcement rejects the one with a different horizon."""
    logs = Logs.from_folder(spark, data_dir)
    table = Store.scratch(spark).table("event_snapshots")
    for days_back, horizon_weeks in ((2, 8), (1, 52), (0, 8)):
        try:
            runs.append(
                logs,
                T.snapshot_events(horizon_weeks),
                add_days(RUN_DATE, -days_back),
                table,
            )
        except TableSchemaError as error:
            logger.info("%s", error)
    return _select_keys_first(table.read(), USER, SNAPSHOT)


def replace_anchor_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write first-week playback for all signups, then overwrite Q1 2024 with converted trials."""
    logs = Logs.from_folder(spark, data_dir)
    table = Store.scratch(spark).table("first_week")
    table.replace(
        repartition_by_date(early_playback(logs, 7), SIGNUP).withColumn(
            "revision", lit(1)
        ),
        SIGNUP,
    )

    quarter = DateRange.between("2024-01-01", "2024-03-31")
    converted_df = logs.subscriptions.dropna(subset=[TRIAL_START, PAID_START])
    revised_df = early_playback(
        Logs.from_frames(playback=logs.playback, subscriptions=converted_df), 7, quarter
    )
    table.replace(
        repartition_by_date(revised_df, SIGNUP).withColumn("revision", lit(2)),
        SIGNUP,
        list(quarter),
    )
    return _select_keys_first(table.read(), USER, SIGNUP)


def restate_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event snapshot as of its date, then restate it with late-arriving events."""
    events_df = Logs.from_folder(spark, data_dir).app_events
    table = Store.scratch(spark).table("event_windows")
    corrections.store_event_snapshot(events_df, table, RUN_DATE)
    corrections.restate_event_snapshot(events_df, table, RUN_DATE)
    return _select_keys_first(table.read(), USER, SNAPSHOT)


def upsert_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order weekly batches, including one duplicate, into one row per user."""
    playback = Logs.from_folder(spark, data_dir).playback
    table = KeyedTable(Store.scratch(spark), "current_features", [USER])
    for days_back in (14, 0, 7, 0):
        corrections.upsert_latest(
            table, weekly_features(playback, add_days(RUN_DATE, -days_back))
        )
    return table.read()


def advance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the incremental snapshot two days earlier and advance it to the run date."""
    playback = Logs.from_folder(spark, data_dir).playback
    snapshot = IncrementalSnapshot(Store.scratch(spark))
    snapshot.start(playback, add_days(RUN_DATE, -2))
    snapshot.advance(playback, add_days(RUN_DATE, -1))
    snapshot.advance(playback, RUN_DATE)
    return snapshot.read(RUN_DATE)


def snapshot_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly features, then join each paid end date to the latest snapshot as of that date."""
    logs = Logs.from_folder(spark, data_dir)
    history_table = Store.scratch(spark).table("monthly_features")
    history_table.replace(monthly_features(logs).hint("rebalance", SNAPSHOT), SNAPSHOT)
    paid_ends_df = paid_ends(logs.subscriptions).select(USER, PAID_END)
    joined_df = join_as_of(
        paid_ends_df,
        _select_keys_first(history_table.read(), USER, SNAPSHOT),
        PAID_END,
        SNAPSHOT,
    )
    return joined_df.withColumn("age_days", datediff(PAID_END, SNAPSHOT))
