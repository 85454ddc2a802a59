"""Tests for refreshes, backfills, restarts and corrections of stored feature tables."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from habitmill import Logs, SourceSchemaError, TableSchemaError
from habitmill.features.snapshot import snapshot_engagement, snapshot_events
from habitmill.plans import corrections, runs
from habitmill.plans import feature_tables as T
from habitmill.plans.contents import build_run_report
from habitmill.plans.incremental import IncrementalSnapshot
from habitmill.plans.journal import Journal, RunMismatch
from tests.rows import (
    ANA,
    BO,
    TODAY,
    day,
    make_app_event,
    make_log_df,
    make_logs,
    play,
    subscription,
)
from tests.support import assert_same_rows, index_by_key


def make_stub_feature_table(
    name: str, build_calls: list | None = None, fails_on=None
) -> T.FeatureTable:
    """Create a minimal feature table that records build calls and can fail during execution."""

    def build(logs, dates):
        if build_calls is not None:
            build_calls.append((name, list(dates)))
        counts_df = logs.playback.groupBy("user_id", "dt").count()
        if fails_on in dates:
            return counts_df.filter(
                assert_true(col("count") < 0, "made-up failure").isNull()
            )
        return counts_df

    return T.FeatureTable(name, "dt", ("playback",), build, lag_days=1, evolves=False)


def test_daily_tables_have_expected_lag_days():
    assert {
        table.name: (TODAY - table.due_on(TODAY)).days for table in T.DAILY_TABLES
    } == {
        "engagement_first_n_days": 28,
        "events_first_n_days": 28,
        "engagement_first_7_days": 7,
        "events_first_7_days": 7,
        "engagement_last_n_days": 1,
        "events_last_n_days": 1,
        "engagement_snapshot": 0,
        "events_snapshot": 0,
    }


def test_rerun_evolves_schema_clears_empty_partitions_and_preserves_others(
    spark, store
):
    signups = [subscription(0, ANA, paid=(0, 9)), subscription(1, BO, paid=(1, 9))]
    events = [
        make_app_event(1, "app start", ANA),
        make_app_event(2, "app start", ANA),
        make_app_event(1, "app start", BO),
    ]
    logs = make_logs(
        spark, subscriptions=[*signups, subscription(2, paid=(2, 9))], app_events=events
    )
    runs.backfill(logs, store, [T.first_n_events(1)], [day(0), day(1), day(2)])

    corrected_logs = make_logs(spark, subscriptions=signups[:1], app_events=events)
    runs.backfill(corrected_logs, store, [T.first_n_events(2)], [day(0), day(1)])
    rows = index_by_key(store.table("events_first_n_days").read(), "signup_date")
    assert {
        date: (row.day0_app_starts, row.day2_app_starts) for date, row in rows.items()
    } == {
        day(0): (0, 1),
        day(2): (1, None),
    }


def test_snapshot_refresh_rejects_changed_horizon(spark, store):
    logs = make_logs(
        spark, playback=[play(-1)], app_events=[make_app_event(-1, "app start")]
    )
    runs.refresh_snapshot(logs, store, TODAY, horizon_weeks=1)
    with pytest.raises(TableSchemaError, match="last_4w_"):
        runs.refresh_snapshot(logs, store, TODAY, horizon_weeks=4)
    assert store.table("engagement_snapshot").read().count() == 1


def test_invalid_source_schema_fails_before_any_write(spark, store):
    logs = Logs.from_frames(
        playback=make_log_df(spark, "playback", [play(-1)]),
        subscriptions=make_log_df(spark, "subscriptions", []),
        app_events=make_log_df(spark, "app_events", []).drop("client_dt"),
    )
    with pytest.raises(
        SourceSchemaError, match="app_events: column client_dt is missing"
    ):
        runs.refresh_first_n(logs, store, TODAY)
    assert not any(store.table(table.name).exists() for table in T.FIRST_N_TABLES)


def test_restart_skips_completed_tables_and_rebuilds_incomplete_tables(spark, store):
    logs = make_logs(spark, playback=[play(-1), play(-1), play(-1, BO)])
    build_calls = []
    good_table = make_stub_feature_table("good", build_calls)
    with pytest.raises(PySparkException, match="made-up failure"):
        runs.run_daily(
            logs,
            store,
            TODAY,
            [good_table, make_stub_feature_table("stopped", fails_on=day(-1))],
        )
    assert Journal(store, f"daily {TODAY}").finished() == {("good", day(-1))}
    partial_write_df = logs.playback.limit(1).selectExpr(
        "user_id", "dt", "99L AS count"
    )
    store.table("stopped").append(partial_write_df)

    tables = [
        good_table,
        make_stub_feature_table("stopped", build_calls),
        replace(make_stub_feature_table("empty"), lag_days=5),
    ]
    runs.run_daily(logs, store, TODAY, tables)
    assert build_calls == [("good", [day(-1)]), ("stopped", [day(-1)])]
    report = index_by_key(build_run_report(store, tables, TODAY), "table_name")
    assert report["good"][1:] == report["stopped"][1:] == (day(-1), 3, 2, 2, 2, 3.0)
    assert report["empty"][1:] == (day(-5), 3, 0, 0, 0, 0.0)


def test_run_stops_at_max_steps_and_resumes(spark, store):
    logs = make_logs(spark, playback=[play(-1)])
    build_calls = []
    tables = [
        make_stub_feature_table("first", build_calls),
        make_stub_feature_table("second", build_calls),
    ]
    with pytest.raises(runs.RunStopped, match="1 of 2"):
        runs.run_daily(logs, store, TODAY, tables, max_steps=1)
    assert not store.table("second").exists()
    runs.run_daily(logs, store, TODAY, tables, max_steps=1)
    assert [name for name, _ in build_calls] == ["first", "second"]


def test_named_backfill_resumes_from_failed_step(spark, store):
    logs = make_logs(spark, playback=[play(offset) for offset in range(5)])
    build_calls = []
    dates = [day(offset) for offset in range(5)]
    with pytest.raises(PySparkException, match="made-up failure"):
        runs.backfill(
            logs,
            store,
            [make_stub_feature_table("plays", fails_on=day(3))],
            dates,
            "catch-up",
            2,
        )
    runs.backfill(
        logs,
        store,
        [make_stub_feature_table("plays", build_calls)],
        dates,
        "catch-up",
        2,
    )
    assert build_calls == [("plays", dates[2:4]), ("plays", dates[4:])]
    assert sorted(index_by_key(store.table("plays").read(), "dt")) == dates


def test_late_event_merge_is_idempotent(spark, store):
    screen_event = "viewed home screenview"
    rows = [
        make_app_event(-10, screen_event),
        make_app_event(-2, screen_event, late=2),
        make_app_event(-1, "app start", BO),
        make_app_event(-30, "app start", BO, late=None),
        make_app_event(-1, "app start", "MEMBER_prompt"),
    ]
    events_df = make_log_df(spark, "app_events", rows)
    table = store.table("event_windows")
    corrections.store_event_snapshot(events_df, table, day(-5), horizon_weeks=8)
    corrections.store_event_snapshot(events_df, table, TODAY, horizon_weeks=8)
    for _ in range(2):
        corrections.restate_event_snapshot(events_df, table, TODAY, horizon_weeks=8)
        stored_rows = index_by_key(
            table.read(), "snapshot_date", "user_id", "weeks_before_snapshot"
        )
        changes = {
            key[1:]: row.change_kind
            for key, row in stored_rows.items()
            if row.change_kind != "unchanged"
        }
        assert changes == {(ANA, "last_1w"): "inserted", (BO, "last_8w"): "updated"}
        assert stored_rows[TODAY, ANA, "last_4w"].distinct_screens_viewed == 1
        assert stored_rows[TODAY, BO, "last_8w"].app_starts == 2
        assert len(stored_rows) == 3 + 9


def test_incremental_snapshot_matches_full_recompute(spark, store, awkward_folder):
    playback_df = Logs.from_folder(spark, awkward_folder).playback
    snapshot = IncrementalSnapshot(store)
    snapshot.start(playback_df, day(-1))
    with pytest.raises(ValueError, match="no state"):
        snapshot.advance(playback_df, day(1))
    for offset in (0, 1, 0):
        snapshot.advance(playback_df.filter(col("dt") == day(offset - 1)), day(offset))
    for offset in (0, 1):
        assert_same_rows(
            snapshot.read(day(offset)), snapshot_engagement(playback_df, day(offset))
        )


def test_incremental_snapshot_writes_only_changed_state(spark, store):
    history = [
        play(-days_ago, f"MEMBER_{days_ago % 7}", content_id=f"c{days_ago}")
        for days_ago in range(2, 300)
    ]
    repeat_play = play(
        -1,
        "MEMBER_2",
        content_id="c9",
        content_start_time=history[0]["content_start_time"],
    )
    playback_df = make_log_df(spark, "playback", [*history, repeat_play])
    snapshot = IncrementalSnapshot(store)
    snapshot.start(playback_df, day(-1))
    snapshot.advance(playback_df, TODAY)
    is_current_run = col("run_date") == TODAY
    assert snapshot.sightings.read().filter(is_current_run).count() == 4
    changed_rows = index_by_key(
        snapshot.day_totals.read().filter(is_current_run), "user_id", "dt"
    )
    assert set(changed_rows) == {("MEMBER_2", day(offset)) for offset in (-1, -2, -9)}
    assert_same_rows(snapshot.read(TODAY), snapshot_engagement(playback_df, TODAY))


def test_restatement_requires_only_late_events(spark, store, awkward_folder):
    events_df = Logs.from_folder(spark, awkward_folder).app_events
    table = store.table("event_windows")
    corrections.store_event_snapshot(events_df, table, TODAY)
    corrections.restate_event_snapshot(
        events_df.filter(f"(dt < '{TODAY}') IS NOT TRUE"), table, TODAY
    )
    expected_df = snapshot_events(events_df, TODAY)
    assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_named_run_cannot_resume_with_changed_horizon(spark, store):
    logs = make_logs(spark)
    runs.backfill(logs, store, [T.last_n_events(1)], TODAY, "history")
    with pytest.raises(RunMismatch, match="horizon_days=1, not with horizon_days=2"):
        runs.backfill(logs, store, [T.last_n_events(2)], TODAY, "history")
    assert T.snapshot_events().settings != T.snapshot_events(id_prefix="guest").settings
