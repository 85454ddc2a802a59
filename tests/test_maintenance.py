"""Tests for incremental rebuilds triggered by deliveries and for user data erasure."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from habitmill import Store, Table
from habitmill.features import last_n
from habitmill.functions.vocabulary import PAID_END, USER
from habitmill.operators.reshape import melt
from habitmill.plans import deliveries, erasure
from habitmill.sources.ingest import REJECTED_TABLE
from tests.rows import (
    BO,
    day,
    make_app_event,
    make_log_df,
    make_logs,
    make_message_event,
    play,
    subscription,
)
from tests.support import assert_same_rows, index_by_key, get_physical_plan


def inject_table_failure(monkeypatch, method_name: str, table_name: str) -> None:
    original_write = getattr(Table, method_name)

    def failing_write(table, *args):
        if table_name in table.name:
            raise RuntimeError("made-up stop")
        original_write(table, *args)

    monkeypatch.setattr(Table, method_name, failing_write)


def test_deliveries_rebuild_only_affected_dates_and_are_idempotent(
    spark, store, monkeypatch
):
    subscriptions = [subscription(-9, paid=(-9, 0)), subscription(-9, BO, paid=(-9, 1))]
    first_batch = [
        make_app_event(-1, "app start"),
        make_app_event(-1, "app start", BO),
        make_app_event(0, "x", None),
    ]
    second_batch = [
        make_app_event(-1, "app start", late=9),
        make_app_event(-3, "app start", BO),
        make_app_event(None, "x"),
    ]

    def deliver_events(delivery_id, events):
        logs = make_logs(spark, app_events=events, subscriptions=subscriptions)
        return deliveries.apply_delivery(logs, delivery_id, store, horizon_days=3)

    table = deliver_events(1, first_batch)
    unaffected_files = {
        file for file in table.read().inputFiles() if str(day(1)) in file
    }
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        inject_table_failure(patch, "replace", "events_last_n_days")
        deliver_events(2, second_batch)
    files = set(deliver_events(2, second_batch).read().inputFiles())
    assert unaffected_files and unaffected_files < files == set(
        deliver_events(2, second_batch).read().inputFiles()
    )

    combined_logs = make_logs(
        spark, app_events=first_batch + second_batch, subscriptions=subscriptions
    )
    expected_df = last_n.events_table(
        combined_logs.app_events, combined_logs.subscriptions, 3
    )
    assert_same_rows(table.read().select(expected_df.columns), expected_df)
    assert dict(deliveries.get_latest_deliveries(store).collect()) == {
        day(0): 2,
        day(1): 1,
    }
    assert store.table(REJECTED_TABLE).read().count() == 2


def test_latest_deliveries_are_broadcast_when_joined_to_features(spark, store):
    subscriptions = [subscription(-9, paid=(-9, 0))]
    logs = make_logs(
        spark, app_events=[make_app_event(-1, "app start")], subscriptions=subscriptions
    )
    table = deliveries.apply_delivery(logs, 1, store, horizon_days=3)
    joined_df = melt(table.read(), [USER, PAID_END]).join(
        deliveries.get_latest_deliveries(store), PAID_END
    )
    assert "BroadcastHashJoin Inner BuildRight" in get_physical_plan(joined_df)


def test_interrupted_erasure_resumes_with_complete_audit_trail(
    spark, store, monkeypatch, tmp_path
):
    erased_rows = [play(0), play(0, " member_ANA "), play(1), play(None)]
    retained_rows = [
        play(0, BO),
        play(0, BO),
        play(0, None),
        play(2, " "),
        play(None, "É"),
        play(3, "\tx"),
    ]
    store.table("plays").append(
        make_log_df(spark, "playback", erased_rows + retained_rows), "dt"
    )
    messages = [
        make_message_event(0, "email_open"),
        make_message_event(0, "email_open", BO),
    ]
    store.table("messages").append(make_log_df(spark, "message_events", messages))
    tables = [
        erasure.PersonalTable("plays", "dt"),
        erasure.PersonalTable("messages", "dt", "external_user_id"),
    ]
    requests_df = spark.sql(
        "SELECT explode(array('member_ana ', 'MEMBER_ANA', '', NULL, 'é', 'x'))"
    )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        inject_table_failure(patch, "replace_all", "messages")
        erasure.erase_users(requests_df, store, tables, 7)
    assert store.table("messages").read().count() == 2
    receipt = index_by_key(
        erasure.erase_users(requests_df, store, tables, 7), "table_name", "row_date"
    )
    assert {key: row[2:] for key, row in receipt.items()} == {
        ("plays", day(0)): (2, 3, 1),
        ("plays", day(1)): (1, 0, 0),
        ("plays", day(2)): (0, 1, 1),
        ("plays", day(3)): (0, 1, 1),
        ("plays", None): (1, 1, 1),
        ("messages", day(0)): (1, 1, 1),
    }
    expected_df = make_log_df(spark, "playback", retained_rows)
    assert_same_rows(
        store.table("plays").read().select(expected_df.columns), expected_df
    )

    active_files = [store.table(table.name).read().inputFiles() for table in tables]
    rerun_receipt_df = erasure.erase_users(requests_df, store, tables, 7)
    assert index_by_key(rerun_receipt_df, "table_name", "row_date") == receipt
    assert active_files == [
        store.table(table.name).read().inputFiles() for table in tables
    ]

    obsolete_files = store.table(erasure.FILES_TABLE).read().collect()
    obsolete_files = {Path(urlsplit(row.path).path) for row in obsolete_files}
    file_contents = {
        file: pq.ParquetFile(file).read() for file in tmp_path.rglob("part-*.parquet")
    }
    files_with_erased_user = {
        file
        for file, rows in file_contents.items()
        if "_ana" in str(rows.to_pylist()).lower()
    }
    assert files_with_erased_user and files_with_erased_user <= obsolete_files
    assert not obsolete_files & {
        Path(urlsplit(file).path)
        for table_files in active_files
        for file in table_files
    }


@pytest.mark.parametrize("broadcast_ids, shuffled", [(1, False), (0, True)])
def test_erasure_shuffles_table_only_above_broadcast_threshold(
    spark, store, monkeypatch, broadcast_ids, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(session, store.database)
    store.table("plays").append(
        make_log_df(session, "playback", [play(0), play(0), play(0, BO)])
    )
    plans = []
    original_replace_all = Table.replace_all

    def capture_plan_and_replace(table, df):
        plans.append(get_physical_plan(df))
        original_replace_all(table, df)

    monkeypatch.setattr(Table, "replace_all", capture_plan_and_replace)
    monkeypatch.setattr(erasure, "BROADCAST_IDS", broadcast_ids)
    requests_df = session.sql("SELECT explode(array('member_ana', 'MEMBER_ANA'))")
    receipt_df = erasure.erase_users(
        requests_df, store, [erasure.PersonalTable("plays", "dt")], 1
    )
    assert receipt_df.collect() == [("plays", day(0), 2, 1, 1)]
    assert ["SortMergeJoin" in plan for plan in plans] == [shuffled]
