"""Tests for cumulative windows, streaks and the wide snapshot tables."""

from itertools import pairwise

import pytest

from habitmill import Logs
from habitmill.features import habits, rolling, snapshot
from habitmill.functions.vocabulary import SNAPSHOT_WEEKS
from habitmill.operators.totals import union_by_name
from tests.rows import (
    ANA,
    BO,
    GUEST,
    TODAY,
    day,
    make_app_event,
    make_log_df,
    make_logs,
    make_message_event,
    play,
)
from tests.support import assert_same_rows, index_by_key


def test_windows_cover_whole_weeks_and_exclude_non_members(spark):
    rows = [
        *(play(-days_ago) for days_ago in (0, 7, 8, 28, 29, 364, 365)),
        play(-30, BO),
        play(-1, GUEST),
    ]
    long_df = snapshot.snapshot_engagement(make_log_df(spark, "playback", rows), TODAY)
    minutes = {
        key: row.playback_minutes
        for key, row in index_by_key(long_df, "user_id", snapshot.WINDOW).items()
    }
    assert minutes == {
        (ANA, "last_1w"): 1,
        (ANA, "last_4w"): 3,
        (ANA, "last_8w"): 4,
        (ANA, "last_26w"): 4,
        (ANA, "last_52w"): 5,
        (BO, "last_8w"): 1,
        (BO, "last_26w"): 1,
        (BO, "last_52w"): 1,
    }


def test_excludes_windows_longer_than_horizon(spark):
    playback_df = make_log_df(spark, "playback", [play(-1, GUEST)])
    long_df = snapshot.snapshot_engagement(
        playback_df, TODAY, horizon_weeks=10, id_prefix=None
    )
    assert set(index_by_key(long_df, snapshot.WINDOW)) == {
        "last_1w",
        "last_4w",
        "last_8w",
    }
    assert (
        snapshot.snapshot_distinct_engagement(playback_df, TODAY, 10, None).count() == 0
    )


def test_streak_and_recency_use_365_day_lookback(spark):
    rows = [
        *(play(-days_ago) for days_ago in (0, 1, 2, 62, 63, 64, 65, 364, 365, 366)),
        play(-365, BO),
    ]
    playback_df = make_log_df(spark, "playback", rows)
    actual = index_by_key(habits.play_habits(playback_df, TODAY), "user_id")
    assert {user: row[2:] for user, row in actual.items()} == {
        ANA: (4, 1),
        BO: (1, 365),
    }

    wide_df = snapshot.snapshot_engagement_table(playback_df, TODAY, horizon_weeks=4)
    (row,) = wide_df.collect()
    assert (row.user_id, row.longest_streak_last52weeks, len(row)) == (
        ANA,
        4,
        2 + 2 * 23 + 2,
    )


def test_full_year_of_daily_plays_is_single_streak(spark):
    playback_df = make_log_df(
        spark, "playback", [play(-days_ago) for days_ago in range(400)]
    )
    assert (
        habits.longest_streak(playback_df, TODAY).first().longest_streak_last52weeks
        == 365
    )


def test_events_table_preserves_nulls_and_excludes_users_without_app_events(spark):
    logs = make_logs(
        spark,
        app_events=[make_app_event(-10, "app start")],
        message_events=[
            make_message_event(-2, "email_bounce"),
            make_message_event(-2, "email_open", BO),
        ],
    )
    (row,) = snapshot.snapshot_events_table(
        logs.app_events, logs.message_events, TODAY
    ).collect()
    assert (row.user_id, len(row)) == (ANA, 67)
    assert (row.last_1w_app_starts, row.last_4w_app_starts) == (None, 1)
    assert row.last_1w_emails_opened == 0


def test_multi_date_snapshot_matches_union_of_single_date_snapshots(
    spark, awkward_folder
):
    playback_df = Logs.from_folder(spark, awkward_folder).playback
    dates = [day(0), day(-1), day(-200)]
    actual_df = snapshot.snapshot_engagement_table(playback_df, dates)
    expected_df = union_by_name(
        snapshot.snapshot_engagement_table(playback_df, date) for date in dates
    )
    assert_same_rows(actual_df, expected_df)


def test_one_week_snapshot_matches_seven_day_rolling_window(spark, awkward_folder):
    playback_df = Logs.from_folder(spark, awkward_folder).playback
    snapshot_df = snapshot.snapshot_engagement(
        playback_df, TODAY, horizon_weeks=1, id_prefix=None
    )
    rolling_df = rolling.rolling_engagement(playback_df, TODAY, 7).drop(
        "last7d_content_percentage_consumed"
    )
    assert_same_rows(
        snapshot_df.drop(snapshot.WINDOW).toDF(*rolling_df.columns), rolling_df
    )


def test_event_measures_are_non_decreasing_with_window_size(spark, awkward_folder):
    long_df = snapshot.snapshot_events(
        Logs.from_folder(spark, awkward_folder).app_events, TODAY
    )
    rows = index_by_key(long_df, "user_id", snapshot.WINDOW)
    next_window = dict(pairwise(f"last_{weeks}w" for weeks in SNAPSHOT_WEEKS))
    for (user, window), row in rows.items():
        assert row.distinct_tabs_viewed <= row.distinct_screens_viewed
        next_row = rows[user, next_window.get(window, window)]
        assert all(
            value <= next_value for value, next_value in zip(row[3:], next_row[3:])
        )


def test_rejects_horizon_shorter_than_smallest_window(spark):
    with pytest.raises(ValueError, match="no window"):
        snapshot.snapshot_engagement_table(
            make_log_df(spark, "playback", []), TODAY, horizon_weeks=0
        )
