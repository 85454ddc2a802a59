"""Tests for schema validation, type casting and ingestion of the source logs."""

import json

import pytest
from pyspark.sql.functions import col, lit, when

from habitmill import Logs, SourceSchemaError
from habitmill.features.rolling import rolling_engagement
from habitmill.sources import ingest
from habitmill.sources.schemas import MESSAGE_EVENTS, PLAYBACK, conform_to_schema
from tests.rows import (
    ANA,
    TODAY,
    day,
    make_app_event,
    make_log_df,
    make_logs,
    make_message_event,
    play,
    subscription,
)
from tests.support import index_by_key, get_physical_plan


def test_schema_error_lists_all_invalid_columns(spark):
    invalid_df = (
        make_log_df(spark, "playback", [])
        .drop("device_id")
        .withColumn("playback_ms", lit("long"))
    )
    with pytest.raises(SourceSchemaError) as exc_info:
        conform_to_schema(invalid_df, PLAYBACK)
    assert str(exc_info.value) == (
        "playback: column device_id is missing; column playback_ms has the unusable type string"
    )


def test_conform_to_schema_renames_casts_and_preserves_extra_columns(spark):
    raw_df = spark.sql(
        "SELECT 7 AS External_User_Id, '2024-01-29' dt, NULL event_name, 1 extra"
    )
    conformed_df = conform_to_schema(raw_df, MESSAGE_EVENTS)
    expected = {"user_id": "7", "dt": TODAY, "event_name": None, "extra": 1}
    assert (
        conformed_df.first().asDict()
        == conform_to_schema(conformed_df, MESSAGE_EVENTS).first().asDict()
        == expected
    )


def test_from_tables_supports_custom_table_and_column_names(spark, store):
    playback_df = make_log_df(spark, "playback", [play(-1)]).withColumnRenamed(
        "user_id", "account"
    )
    store.table("plays").append(playback_df)
    logs = Logs.from_tables(
        spark, {"playback": f"{store.database}.plays"}, {"account": "user_id"}
    )
    assert logs.playback.first().user_id == ANA
    with pytest.raises(SourceSchemaError, match="subscriptions"):
        logs.check(["subscriptions"])


def test_load_sources_writes_valid_rows_and_records_rejection_reasons(spark, store):
    playback_df = make_log_df(
        spark, "playback", [play(-1), play(-1), play(-9, ""), play(-1, None), play(-2)]
    )
    date_string_col = when(col("dt") == day(-2), "yesterday-ish").otherwise(
        col("dt").cast("string")
    )
    logs = Logs.from_frames(
        playback=playback_df.withColumn("dt", date_string_col),
        subscriptions=make_log_df(
            spark, "subscriptions", [subscription(None), subscription(0, None)]
        ),
        app_events=make_log_df(
            spark,
            "app_events",
            [make_app_event(None, "x"), make_app_event(-1, "x", late=None)],
        ),
        message_events=make_log_df(
            spark, "message_events", [make_message_event(-1, "email_open")]
        ),
    )
    for _ in range(2):
        stored_logs = ingest.load_sources(logs, store, delivery=1)
    report = index_by_key(ingest.build_load_report(store), "source", "log_date")
    assert {key: row[2:] for key, row in report.items()} == {
        ("playback", day(-1)): (2, 1, 1),
        ("playback", day(-9)): (1, 0, 1),
        ("playback", None): (0, 1, 0),
        ("subscriptions", None): (1, 0, 1),
        ("subscriptions", day(0)): (0, 1, 0),
        ("app_events", None): (0, 1, 0),
        ("app_events", day(-1)): (1, 0, 1),
        ("message_events", day(-1)): (1, 0, 1),
    }
    rejected = index_by_key(
        store.table(ingest.REJECTED_TABLE).read(), "source", "reason"
    )
    assert (
        json.loads(rejected["playback", "missing_day"].delivered_row)["dt"]
        == "yesterday-ish"
    )
    assert store.table("message_events").read().first().user_id == ANA

    plan = get_physical_plan(rolling_engagement(stored_logs.playback, TODAY, 7))
    partition_filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert partition_filters and all(
        "2024-01-22" in line and "2024-01-28" in line for line in partition_filters
    )


def test_late_rows_are_appended_and_redelivery_is_idempotent(spark, store):
    def load_delivery(delivery, *events, **options):
        logs = make_logs(
            spark, app_events=events, subscriptions=[subscription(delivery)]
        )
        ingest.load_sources(
            logs, store, delivery, ["app_events", "subscriptions"], **options
        )
        return sorted(
            row.event_type for row in store.table("app_events").read().collect()
        )

    load_delivery(
        1,
        make_app_event(0, "a"),
        make_app_event(0, "a"),
        make_app_event(0, "no user", None),
    )
    for _ in range(2):
        stored_events = load_delivery(
            2,
            make_app_event(1, "b"),
            make_app_event(0, "late", late=1),
            make_app_event(None, "no day"),
        )
        assert stored_events == ["a", "a", "b", "late"]
    rejected = index_by_key(
        store.table(ingest.REJECTED_TABLE).read(), "delivery", "reason"
    )
    assert set(rejected) == {(1, "missing_user"), (2, "missing_day")}
    assert store.table("subscriptions").read().count() == 2

    events_after_overwrite = load_delivery(
        3, make_app_event(0, "whole day"), replace=["app_events", "subscriptions"]
    )
    assert events_after_overwrite == ["b", "whole day"]
    assert [row.dt for row in store.table("subscriptions").read().collect()] == [day(3)]
