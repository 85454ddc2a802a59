"""Check session, lifecycle, renewal and account-linking features against hand-computed values."""

from datetime import datetime, timedelta

import pytest

from habitmill.features import lifecycle, linking, sessions, subscriptions
from tests.rows import (
    ANA,
    BO,
    GUEST,
    TODAY,
    day,
    make_log_df,
    make_logs,
    play,
    subscription,
)
from tests.support import index_by_key


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    start = datetime(2024, 1, 27, 23, 20)
    gap = timedelta(minutes=30)
    timestamps = [start, start, start + gap, start + 2 * gap, None]
    timestamps.append(start + 3 * gap + timedelta(microseconds=1))
    playback_df = make_log_df(
        spark, "playback", [play(-1, content_start_time=ts) for ts in timestamps]
    )
    assert sessions.session_features(playback_df, TODAY).first()[2:] == (2, 2.5, 2.5, 4)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_sessionization_uses_wall_clock_time_in_any_time_zone(spark, zone):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.session.timeZone", zone)
    before_dst_changes = [datetime(2024, 3, 10, 1, 50), datetime(2023, 11, 5, 1, 50)]
    timestamps = [
        ts + timedelta(minutes=offset)
        for ts in before_dst_changes
        for offset in (0, 15, 75)
    ]
    playback_df = make_log_df(
        spark_session, "playback", [play(0, content_start_time=ts) for ts in timestamps]
    )
    actual = sessions.listening_sessions(playback_df).orderBy("session").collect()
    assert [row.plays for row in actual] == [2, 1, 2, 1]


def test_counts_shared_titles_for_account_with_thousands_of_titles(spark):
    first_plays = [play(n % 28, content_id=f"c{n}") for n in range(7000)]
    last_plays = [play(100 - n % 28, content_id=f"c{n}") for n in range(5000, 11_000)]
    middle_plays = [play(28, content_id="c10999"), play(72, content_id="c0")]
    logs = make_logs(
        spark,
        playback=first_plays + last_plays + middle_plays,
        subscriptions=[subscription(0, paid=(0, 100))] * 2,
    )
    (row,) = lifecycle.first_vs_last_weeks(logs).collect()
    assert (row.first_titles, row.last_titles, row.shared_titles) == (7000, 6000, 2000)
    assert (row.first_play_days, row.last_play_days, row.minutes_ratio) == (
        28,
        28,
        6 / 7,
    )


def test_renewal_must_start_within_grace_period_and_end_later(spark):
    periods = [(0, 10), (40, 50), (81, 90), (None, 99), (85, None)]
    df = make_log_df(
        spark, "subscriptions", [subscription(0, paid=paid) for paid in periods]
    )
    rows_by_end_date = index_by_key(
        subscriptions.paid_ends(df), "paid_subscription_end_date"
    )
    assert {end_date: row.renewed for end_date, row in rows_by_end_date.items()} == {
        day(10): True,
        day(50): False,
        day(90): False,
        day(99): False,
    }


def test_account_linking_is_transitive_and_ignores_null_or_empty_ids(spark):
    rows = [
        play(-1, GUEST, device_id="phone"),
        play(None, BO, device_id="phone"),
        play(-29, BO, device_id="tablet"),
        play(-28, ANA, device_id="tablet"),
        play(-1, "", device_id="tablet"),
        play(-1, "", device_id="laptop"),
        *(play(0, "loner", device_id=device) for device in ("laptop", "", None)),
        *(play(0, ANA, device_id=device) for device in ("", None)),
    ]
    features_df = linking.linked_account_features(
        make_log_df(spark, "playback", rows), TODAY
    )
    assert {
        user: row[1:] for user, row in index_by_key(features_df, "user_id").items()
    } == {
        **dict.fromkeys((ANA, BO, GUEST), (ANA, 3, 2, 2)),
        "loner": ("loner", 1, 0, 0),
    }
