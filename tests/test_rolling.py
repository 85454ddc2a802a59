"""Tests for measures, rolling windows and favourites on small, hand-verifiable datasets."""

import random

import pytest

from habitmill.features import favourites, rolling
from habitmill.functions import measures as M
from habitmill.functions.vocabulary import DAYPARTS
from tests.rows import (
    ANA,
    BO,
    GUEST,
    MS_PER_MINUTE,
    TODAY,
    day,
    make_app_event,
    make_log_df,
    play,
)
from tests.support import index_by_key


@pytest.fixture(scope="module")
def week(spark):
    rows = [
        *(play(offset, "edges") for offset in (0, -1, -7, -8, None)),
        *(
            play(-1, "hours", hour=hour)
            for hour in (3, 4, 8, 9, 11, 12, 16, 17, 21, 22)
        ),
        play(
            -2,
            "mixed",
            playback_ms=3 * MS_PER_MINUTE,
            content_percentage_consumed=100.0,
        ),
        play(
            -2,
            "mixed",
            content_type="Course",
            content_id="",
            content_percentage_consumed=None,
        ),
        play(
            -3,
            "mixed",
            content_type="wind down",
            playlist_id="p",
            content_start_time=None,
        ),
        play(
            -1,
            "unknown",
            playback_ms=None,
            duration_ms=0,
            content_percentage_consumed=None,
        ),
        play(-1, "instant", duration_ms=0),
        play(-1, None),
    ]
    return index_by_key(
        rolling.rolling_engagement(make_log_df(spark, "playback", rows), TODAY, 7),
        "user_id",
    )


def test_window_includes_horizon_start_and_excludes_snapshot_date(week):
    assert week["edges"].last7d_playback_minutes == 2
    assert week["edges"].snapshot_date == TODAY
    assert None not in week


def test_dayparts_include_boundary_hours(week):
    assert [
        week["hours"][f"last7d_{daypart}_playback_minutes"] for daypart in DAYPARTS
    ] == [2] * 5


def test_categories_match_exactly_and_counts_skip_nulls(week):
    row = week["mixed"]
    assert (row.last7d_playback_minutes, row.last7d_duration_minutes) == (5, 6)
    assert (
        row.last7d_course_playback_minutes,
        row.last7d_winddown_playback_minutes,
    ) == (3, 1)
    assert (row.last7d_distinct_content_types, row.last7d_distinct_content_titles) == (
        3,
        2,
    )
    assert (row.last7d_distinct_playlists, row.last7d_content_starts) == (1, 1)
    assert row.last7d_afternoon_playback_minutes == 4
    assert row.last7d_avg_content_percentage_consumed == 0.75
    assert row.last7d_content_percentage_consumed == pytest.approx(5 / 6)


def test_measures_without_values_are_null(week):
    row = week["unknown"]
    assert (
        row.last7d_playback_minutes is None
        and row.last7d_course_playback_minutes is None
    )
    assert row.last7d_avg_content_percentage_consumed is None
    assert row.last7d_workout_playback_minutes == 0
    assert week["instant"].last7d_content_percentage_consumed is None


def test_event_matching_ignores_case_but_distinct_screens_are_case_sensitive(spark):
    rows = [
        make_app_event(-1, "App Start", late=30),
        make_app_event(-1, "app start"),
        make_app_event(-2, "app start", late=None),
        make_app_event(-3, "app start "),
        make_app_event(-1, "viewed home tab screenview"),
        make_app_event(-2, "viewed home tab screenview"),
        make_app_event(-1, "Viewed Home Tab Screenview"),
        make_app_event(-1, "tab viewed\nplayer screenview"),
        make_app_event(-1, "screenviewed"),
        make_app_event(-1, None, BO),
    ]
    actual = index_by_key(
        rolling.rolling_events(make_log_df(spark, "app_events", rows), TODAY, 28),
        "user_id",
    )
    assert actual[ANA][2:] == (3, 0, 0, 0, 0, 0, 2, 3, 2)
    assert actual[BO][2:] == (0,) * 9


def test_supports_custom_categories_and_measures(spark):
    measures = [
        *M.engagement_measures(content_types=["kids' story"], dayparts={"lunch": [12]}),
        M.row_count("skips", "playback_ms < 10000"),
    ]
    playback_df = make_log_df(
        spark,
        "playback",
        [play(-1, content_type="kids' story"), play(-1, playback_ms=0)],
    )
    row = rolling.rolling_features(playback_df, "dt", "2024-01-29", 3, measures).first()
    assert (
        row.last3d_kidsstory_playback_minutes,
        row.last3d_lunch_playback_minutes,
    ) == (1, 1)
    assert row.last3d_skips == 1


def test_rejects_conflicting_measures_with_same_name(spark):
    conflicting_measures = [
        M.row_count("long", "playback_ms > 1"),
        M.row_count("long", "playback_ms > 2"),
    ]
    with pytest.raises(ValueError, match="long"):
        rolling.rolling_features(
            make_log_df(spark, "playback", []), "dt", TODAY, 7, conflicting_measures
        )


def test_horizon_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        rolling.rolling_engagement(make_log_df(spark, "playback", []), TODAY, 0)


def test_recent_ratio_is_one_for_constant_usage(spark):
    rows = [
        *(play(-days_ago) for days_ago in range(1, 57)),
        play(-30, BO),
        play(-1, GUEST, playback_ms=-5),
    ]
    trend = index_by_key(
        rolling.multi_horizon_trend(make_log_df(spark, "playback", rows), TODAY),
        "user_id",
    )
    assert [trend[user].recent_ratio for user in (ANA, BO, GUEST)] == [1, 0, None]


def test_rolling_history_counts_repeated_title_once_per_window(spark):
    playback_df = make_log_df(
        spark, "playback", [play(0), play(6), play(6, content_id="c2")]
    )
    history = index_by_key(rolling.rolling_history(playback_df, 7), "snapshot_date")
    assert sorted(history) == [day(offset) for offset in range(1, 14)]
    assert [history[day(n)].last7d_distinct_content_titles for n in (6, 7, 8)] == [
        1,
        2,
        2,
    ]
    assert [history[day(n)].last7d_play_days for n in (6, 7, 8)] == [1, 2, 1]


@pytest.mark.parametrize("horizon", [1, 56, 364])
def test_rolling_history_matches_brute_force(spark, horizon):
    rng = random.Random(horizon)
    plays = [
        play(rng.randrange(900), content_id=f"c{rng.randrange(25)}") for _ in range(120)
    ]
    expected = {}
    for date in map(day, range(1300)):
        if window_rows := [
            row for row in plays if 1 <= (date - row["dt"]).days <= horizon
        ]:
            day_count, title_count = (
                len({row[column] for row in window_rows})
                for column in ("dt", "content_id")
            )
            expected[date] = (day_count, day_count, title_count, 1, len(window_rows))
    history_df = rolling.rolling_history(make_log_df(spark, "playback", plays), horizon)
    assert {row.snapshot_date: row[2:] for row in history_df.collect()} == expected


def test_favourites_break_ties_by_value_and_can_be_null(spark):
    # Full-width letters sort before the emoji by code point, but after it in UTF-16.
    rows = [
        play(-1, "tied", content_type="🌙"),
        play(-1, "tied", content_type="ｚｅｎ"),
        play(-1, "tied", content_type=None),
        play(-1, "untyped", content_type=None),
        play(-1, "untyped", content_type=None),
        play(-2, "untyped"),
        play(-1, "brief", content_type="a", playback_ms=None),
        play(-1, "brief", content_type="b", playback_ms=-1),
        play(-1, "varied", content_type="too short", playback_ms=10_000),
        play(-2, "varied", content_type="latest", playback_ms=10_001),
        play(-3, "varied", content_type="longest", playback_ms=9 * MS_PER_MINUTE),
        play(-4, "varied", content_type="usual"),
        play(-4, "varied", content_type="usual"),
    ]
    playback_df = make_log_df(spark, "playback", rows)
    result_df = favourites.favourites(playback_df, TODAY, 28, ["content_type"])
    assert {
        user: row[2:] for user, row in index_by_key(result_df, "user_id").items()
    } == {
        "tied": ("ｚｅｎ",) * 3,
        "untyped": (None,) * 3,
        "brief": (None, "b", None),
        "varied": ("latest", "longest", "usual"),
    }
    latest_by_user = index_by_key(
        favourites.most_recent_value(playback_df, "playback_ms", TODAY, 28), "user_id"
    )
    assert latest_by_user["varied"].most_recent_playback_ms == 10_001
    assert "brief" not in latest_by_user
