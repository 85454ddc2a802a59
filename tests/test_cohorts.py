"""Tests for cohort features anchored on the signup date or the paid subscription end date."""

import pytest

from habitmill import Logs
from habitmill.features import first_n, last_n
from habitmill.features import plain_sql as sql
from habitmill.operators.reshape import melt
from habitmill.plans.plain_sql import cohort_cells
from tests.rows import ANA, day, make_app_event, make_logs, play, subscription
from tests.support import assert_same_rows, index_by_key, run_sql


@pytest.fixture(scope="module")
def first_week(spark):
    logs = make_logs(
        spark,
        subscriptions=[
            subscription(0, "last day only", paid=(0, 30)),
            subscription(0, "short trial", trial=(0, 2)),
            subscription(0, "paid end wins", trial=(0, 7), paid=(0, 1)),
            subscription(0, "no end"),
            subscription(0, "silent", paid=(0, 30)),
            subscription(1, "other cohort", paid=(1, 30)),
            subscription(0, "repeated", paid=(0, 30)),
            subscription(0, "repeated", paid=(0, 30)),
            subscription(0, "amended", trial=(0, 7)),
            subscription(0, "amended", trial=(1, 7)),
        ],
        playback=[
            *(play(offset, "last day only") for offset in (-1, 7, 8)),
            *(
                play(offset, user)
                for offset in (1, 2, 3)
                for user in ("short trial", "paid end wins")
            ),
            *(
                play(1, user)
                for user in ("no end", "other cohort", "repeated", "amended")
            ),
        ],
    )
    return index_by_key(
        first_n.engagement_table(logs.playback, logs.subscriptions, 7, day(0)),
        "user_id",
    )


def test_includes_only_cohort_members_with_playback(first_week):
    expected = {"last day only", "short trial", "paid end wins", "repeated", "amended"}
    assert set(first_week) == expected


def test_weekly_features_exclude_last_day_of_horizon(first_week):
    row = first_week["last day only"]
    assert (row.day7_playback_minutes, row.week1_distinct_weekly_content_titles) == (
        1,
        0,
    )
    assert row.day0_avg_content_percentage_consumed == 0
    assert len(row) == 198


def test_excludes_activity_after_access_ends(first_week):
    def get_daily_starts(user):
        return [first_week[user][f"day{n}_content_starts"] for n in (1, 2, 3)]

    assert get_daily_starts("short trial") == [1, 1, 0]
    assert get_daily_starts("paid end wins") == [1, 0, 0]
    assert first_week["short trial"].week1_distinct_weekly_content_titles == 1


def test_duplicate_subscriptions_double_sums_and_amendments_double_all_metrics(
    first_week,
):
    def get_metrics(user):
        row = first_week[user]
        return (
            row.day1_playback_minutes,
            row.day1_content_starts,
            row.day1_content_percentage_consumed,
            row.week1_distinct_weekly_devices,
        )

    assert get_metrics("repeated") == (2, 1, 0.5, 1)
    assert get_metrics("amended") == (2, 2, 1.0, 2)


@pytest.fixture(scope="module")
def arrivals(spark):
    logs = make_logs(
        spark,
        subscriptions=[subscription(0, paid=(0, 30))],
        app_events=[
            make_app_event(0, "survey start", late=-1),
            make_app_event(0, "app start", late=1),
            make_app_event(1, "app start"),
            make_app_event(-1, "app start", late=2),
            make_app_event(7, "app start", late=1),
            make_app_event(2, "app start", late=None),
        ],
    )
    return logs.app_events, logs.subscriptions


def test_first_n_events_are_bucketed_by_arrival_date(arrivals):
    rows_by_day = index_by_key(first_n.daily_events(*arrivals, 7), "days_from_signup")
    assert set(rows_by_day) == {"day-1", "day1"}
    assert (
        rows_by_day["day1"].app_starts,
        rows_by_day["day1"].active_days_app_start,
    ) == (2, 2)


def test_first_n_events_can_be_bucketed_by_device_date(arrivals):
    rows_by_day = index_by_key(
        first_n.daily_events(*arrivals, 7, by_arrival=False), "days_from_signup"
    )
    assert set(rows_by_day) == {"day0", "day1", "day2", "day7"}


def test_observed_periods_are_pivoted_to_columns(arrivals):
    features_df = first_n.events_table(*arrivals, 7, day(0), observed_periods=True)
    period_labels = list(
        dict.fromkeys(name.split("_")[0] for name in features_df.columns[2:])
    )
    assert period_labels == ["day-1", "day1", "week0", "week1"]
    assert features_df.first()["day-1_survey_starts"] == 1


def test_empty_cohort_schema_depends_on_observed_periods(arrivals, store):
    fixed_df = first_n.events_table(*arrivals, 7, day(5))
    table = store.table("observed")
    table.append(
        first_n.events_table(*arrivals, 7, day(5), observed_periods=True), "signup_date"
    )
    observed_df = table.read()
    assert (fixed_df.count(), len(fixed_df.columns)) == (0, 76)
    assert (observed_df.count(), observed_df.columns) == (0, ["user_id", "signup_date"])


def test_last_n_lookback_includes_activity_before_signup(spark):
    logs = make_logs(
        spark,
        subscriptions=[
            subscription(-3, paid=(-3, 0)),
            subscription(-50, trial=(-50, 0)),
        ],
        playback=[
            play(offset, content_id=f"c{offset}") for offset in (1, 0, -6, -7, -9, -10)
        ],
    )
    weekly_df = last_n.weekly_engagement(logs.playback, logs.subscriptions, 9)
    rows_by_week = index_by_key(weekly_df, "weeks_until_cancel")
    assert {
        week: row.distinct_weekly_content_titles for week, row in rows_by_week.items()
    } == {
        "week1": 2,
        "week2": 2,
    }
    assert rows_by_week["week1"].user_id == ANA


@pytest.mark.parametrize(
    "build, side, kind, horizon",
    [
        (first_n.engagement_table, "first", "engagement", 10),
        (first_n.events_table, "first", "events", 10),
        (last_n.engagement_table, "last", "engagement", 1),
        (last_n.events_table, "last", "events", 17),
    ],
)
def test_all_cohorts_match_reference_sql_with_partial_weeks(
    spark, awkward_folder, build, side, kind, horizon
):
    logs = Logs.from_folder(spark, awkward_folder)
    activity_df = logs.playback if kind == "engagement" else logs.app_events
    wide_df = build(activity_df, logs.subscriptions, horizon)
    long_df = melt(wide_df, wide_df.columns[:2]).withColumnRenamed(
        wide_df.columns[1], "anchor_date"
    )
    reference_sql = cohort_cells(side, kind, horizon, "IS NOT NULL")
    assert_same_rows(long_df, run_sql(reference_sql, awkward_folder))


def test_weekly_engagement_matches_reference_sql_for_long_horizon(
    spark, awkward_folder
):
    logs = Logs.from_folder(spark, awkward_folder)
    reference_sql = sql.before_paid_end(
        "playback", "dt", "week", 200, sql.distinct_count_aggregates("weekly_")
    )
    assert_same_rows(
        last_n.weekly_engagement(logs.playback, logs.subscriptions, 200),
        run_sql(reference_sql, awkward_folder),
    )
