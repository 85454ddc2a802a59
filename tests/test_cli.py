"""Tests for the CLI, run in the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from habitmill.cli import main, discover_queries
from habitmill.runtime import unique_name
from tests.rows import (
    ANA,
    GUEST,
    TODAY,
    make_arrow_table,
    day,
    make_app_event,
    play,
    subscription,
    write_logs,
)
from tests.support import index_by_key


@pytest.fixture
def folder(tmp_path):
    return write_logs(
        tmp_path,
        playback=[play(-2), play(-1, GUEST)],
        app_events=[make_app_event(-1, "app start")],
        subscriptions=[subscription(-2, paid=(-2, -1))],
    )


def test_backfill_with_custom_horizon_prefix_and_table_name(store, folder):
    main(
        f"backfill snapshot --first {day(-1)} --last {day(1)} --horizon 1 --id-prefix guest "
        f"--engagement-table guests --logs-folder {folder} --target {store.database}".split()
    )
    rows = index_by_key(store.table("guests").read(), "user_id", "snapshot_date")
    assert set(rows) == {(GUEST, day(0)), (GUEST, day(1))}
    assert store.table("events_snapshot").read().count() == 0


def test_append_to_named_tables(spark, store, folder):
    plays_table = f"{store.database}.plays"
    events_table = f"{store.database}.events"
    main(
        f"append last-n --date {day(-1)} --horizon 1 --logs-folder {folder} "
        f"--engagement-table {plays_table} --events-table {events_table}".split()
    )
    assert spark.table(plays_table).first().day1_playback_minutes == 1
    assert spark.table(events_table).first().day0_app_starts == 1


def test_refresh_accepts_custom_target_tables_and_windows(spark, store, folder):
    target_table = f"{unique_name('team')}.plays"
    main(
        f"refresh snapshot --run-date {TODAY} --windows 2 60 --logs-folder {folder} --table-prefix "
        f"my_ --table engagement_snapshot={target_table} --target {store.database}".split()
    )
    plays_row = spark.table(target_table).first()
    events_row = store.table("my_events_snapshot").read().first()
    assert (len(plays_row), plays_row.last_2w_playback_minutes) == (2 + 2 * 23 + 2, 1)
    assert (len(events_row), events_row.last_60w_app_starts) == (2 + 2 * 13, 1)


def test_backfill_first_n_events_by_device_date(store, tmp_path):
    late_event = make_app_event(1, "app start", late=30)
    signup = subscription(0, paid=(0, 9))
    folder = write_logs(tmp_path, app_events=[late_event], subscriptions=[signup])
    main(
        f"backfill first-n --first {TODAY} --last {TODAY} --horizon 1 --by-device-date "
        f"--logs-folder {folder} --target {store.database}".split()
    )
    assert store.table("events_first_n_days").read().first().day1_app_starts == 1


def test_new_catalog_requires_recover_flag_for_existing_deliveries(
    spark, store, folder, capsys
):
    load_command = f"load --only app_events --logs-folder {folder}"
    new_database = unique_name("forgotten")
    main(f"{load_command} --delivery 1 --target {store.database}".split())
    second_load_args = f"{load_command} --delivery 2 --target {new_database} --location {store.location}".split()
    with pytest.raises(SystemExit):
        main(second_load_args)
    assert "--recover" in capsys.readouterr().err
    main([*second_load_args, "--recover"])
    assert set(index_by_key(spark.table(f"{new_database}.app_events"), "delivery")) == {
        1,
        2,
    }


def test_advance_initialises_state_on_first_run(store, folder):
    io_args = f"--logs-folder {folder} --target {store.database}"
    main(f"advance --run-date {day(-1)} --first-run {io_args}".split())
    windows = index_by_key(
        store.table("engagement_windows").read(), "weeks_before_snapshot"
    )
    assert [row.playback_minutes for row in windows.values()] == [1] * 5


def test_restate_prints_change_summary(store, folder, capsys):
    main(
        f"restate --date {TODAY} --logs-folder {folder} --target {store.database}".split()
    )
    assert "|unchanged|5|" in capsys.readouterr().out.replace(" ", "")


def test_stream_processes_available_data_and_terminates(store, tmp_path):
    (tmp_path / "playback").mkdir()
    pq.write_table(
        make_arrow_table("playback", [play(0), play(1)]),
        tmp_path / "playback" / "0.parquet",
    )
    main(f"stream streaks --landing {tmp_path} --target {store.database}".split())
    assert store.table("streaks").read().first().longest_streak == 2


def test_query_writes_its_result(spark, folder, tmp_path):
    main(
        f"query days_since_last_playback --logs-folder {folder} --output {tmp_path}/out".split()
    )
    assert tuple(spark.read.parquet(f"{tmp_path}/out").first()) == (ANA, TODAY, 2)


def test_incomplete_backfill_reports_remaining_steps(store, folder, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            f"backfill last-n --first {day(0)} --last {day(2)} --dates-per-step 2 --max-steps 0 "
            f"--logs-folder {folder} --target {store.database}".split()
        )
    assert exc_info.value.code == 1
    assert "4 of 4 steps to go" in capsys.readouterr().err


def test_queries_lists_every_query_with_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments",
    [
        "daily --run-date tomorrow --logs-folder logs --target features",
        "daily --run-date 2024-01-29 --target features",
        "backfill last-n --first 2024-01-02 --last 2024-01-01 --logs-folder logs --target features",
        "load --delivery 1 --log-table playback --target features",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
