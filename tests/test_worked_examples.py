"""Test reports, quality checks and profiles on synthetic rows against hand-computed values."""

from datetime import date
from math import log, sqrt

import pytest

from habitmill import DateRange, Logs
from habitmill.cli import discover_queries
from habitmill.features import rolling, snapshot
from habitmill.quality.screening import screen_renewal_features
from tests.rows import (
    ANA,
    BO,
    GUEST,
    MS_PER_MINUTE,
    TODAY,
    day,
    make_app_event,
    make_logs,
    make_message_event,
    play,
    subscription,
    write_logs,
)
from tests.support import index_by_key

INACTIVE_USER = "MEMBER_quiet"
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    converted_trial = subscription(-40, trial=(-40, -33), paid=(-33, -1))
    return write_logs(
        tmp_path_factory.mktemp("worked"),
        subscriptions=[
            *[converted_trial] * 2,
            {**converted_trial, "free_trial_start_date": day(-39)},
            subscription(-1, paid=(-1, 364)),
            subscription(-10, BO, trial=(-10, 4)),
            subscription(-30, GUEST, paid=(-30, -21)),
            subscription(None, None),
        ],
        playback=[
            play(-40),
            play(-39, content_id="c2", playback_ms=2 * MS_PER_MINUTE),
            play(-16, playback_ms=3 * MS_PER_MINUTE),
            *[play(-2, content_id="c3", playback_ms=4 * MS_PER_MINUTE)] * 2,
            play(-9, BO),
            play(-100, BO),
            play(-2, None, content_type="other", playback_ms=-5, duration_ms=0),
        ],
        app_events=[
            make_app_event(-39, "App Start"),
            make_app_event(-16, "app start", late=3),
            make_app_event(-16, "x", BO, late=-1),
            make_app_event(-16, "x", GUEST, late=30),
        ],
        message_events=[
            make_message_event(-17, "email_delivery"),
            make_message_event(-16, "email_open"),
            make_message_event(-12, "pushnotification_send", BO),
            make_message_event(-9, "pushnotification_open", BO),
            make_message_event(-3, "email_bounce", INACTIVE_USER),
        ],
    )


def make_dense_series(values: dict[int, int]) -> list[int]:
    return [values.get(position, 0) for position in range(29)]


# Query name -> (expected row count, sample rows as {leading key columns: remaining columns}).
WORKED_EXAMPLES = {
    "daily_subscriber_activity": (
        517,
        {
            (day(-41),): (0, 0, 0, None),
            (day(-39),): (1, 0, 1, 1),
            (day(-21),): (2, 2, 0, 0),
            (day(-9),): (2, 1, 1, 0.5),
            (day(-1),): (2, 1, 0, 0),
        },
    ),
    "active_user_counts": (
        28 + 66,
        {
            (day(-39),): (1, 1, 1, 1, 0),
            (day(-15),): (1, 1, 1, 0, 0),
            (day(-8),): (1, 1, 2, 0, 1),
            (TODAY,): (0, 1, 2, 0, 0),
        },
    ),
    "cohort_retention": (
        14 + 10,
        {
            (DECEMBER, 1): (2, 1, 0.5),
            (DECEMBER, 2): (2, 0, 0),
            (DECEMBER, 4): (2, 1, 0.5),
            (DECEMBER, 14): (1, 0, 0),
            (JANUARY, 1): (1, 1, 1),
        },
    ),
    "cancel_countdown_curve": (
        2 * 57,
        {
            (True, 0): (1, 0, 0),
            (True, 1): (1, 1, 8),
            (True, 15): (1, 1, 3),
            (False, 0): (1, 0, 0),
        },
    ),
    "trial_conversion_by_activity": (
        2,
        {(DECEMBER, 2): (1, 1, 1), (JANUARY, 1): (1, 0, 0)},
    ),
    "paid_survival_curve": (
        2,
        {(False, 10): (2, 1, 0, 0.5), (False, 96): (1, 0, 1, 0.5)},
    ),
    "message_response": (
        2,
        {
            (day(-21), "email", True): (1, 1, 1, 1, 1),
            (day(-14), "push", False): (1, 0, 0, 0, 0),
        },
    ),
    # Of 15 inactive weeks, 3 transition to a week with one play day; the rest stay inactive.
    "activity_state_projection": (
        216,
        {
            (0, 0): (1,),
            (0, 1): (1,),
            (1, 0): (1.8,),
            (1, 1): (0.2,),
            (2, 1): (0.36,),
            (2, 2): (0,),
        },
    ),
    "source_quality_report": (
        17,
        {
            ("playback", "null_user"): (1, 8),
            ("playback", "null_day"): (0, 8),
            ("playback", "repeated_row"): (1, 8),
            ("playback", "unlisted_type"): (1, 8),
            ("playback", "negative_playback"): (1, 8),
            ("playback", "no_duration"): (1, 8),
            ("subscriptions", "null_day"): (1, 7),
            ("subscriptions", "repeated_row"): (1, 7),
            ("subscriptions", "no_end"): (1, 7),
            ("subscriptions", "ends_before_start"): (0, 7),
            ("message_events", "null_user"): (0, 5),
        },
    ),
    "subscription_conflicts": (
        2,
        {
            ("signup", ANA, day(-40)): (3, 2, 9, 3),
            ("paid_end", ANA, day(-1)): (3, 2, 15, 5),
        },
    ),
    "event_lateness": (
        2,
        {
            (day(-39),): (1, 0, 1, 1, 1, 1, 0, 0),
            (day(-16),): (3, 1, 1 / 3, 1 / 3, 2 / 3, 2 / 3, 30, 30),
        },
    ),
    "arrival_day_shift": (2, {(1,): (1, 1, 0, 0, 0), (24,): (1, 0, 0, 1, 0)}),
    "snapshot_coverage": (
        2,
        {(True, True, True, True): (2, 2 / 3), (False, False, False, True): (1, 1 / 3)},
    ),
    "feature_summary": (
        117,
        {
            ("last_4w_playback_minutes",): (2, 0, 0, 1, 11, 6, sqrt(50), 6),
            ("last_1w_playback_minutes",): (2, 1, 0, 8, 8, 8, None, 8),
            ("last_4w_workout_playback_minutes",): (2, 0, 2, 0, 0, 0, 0, 0),
        },
    ),
    # Bin proportions are 3/4 and 1/4 for the one baseline user, 1/2 and 1/2 for today's two users.
    "feature_drift": (
        8 * 3,
        {
            (TODAY, "play_days"): (2, 2, log(3) / 4),
            (day(-84), "playback_minutes"): (1, 2, 0),
        },
    ),
    "feature_correlations": (
        16_471,
        {
            ("days_since_last_playback", "last_4w_playback_minutes"): (2, -1),
            ("last_4w_app_starts", "last_4w_playback_minutes"): (2, 1),
            ("last_1w_playback_minutes", "last_4w_playback_minutes"): (1, None),
            ("last_4w_playback_minutes", "last_4w_survey_starts"): (2, None),
            ("last_1w_app_starts", "last_4w_app_starts"): (0, None),
        },
    ),
    "rolling_user_profile": (
        4,
        {
            (ANA, TODAY): (2, 11, 1, 1, 0, 2, "paid"),
            (BO, TODAY): (1, 1, 0, 0, 1, 9, "trial"),
            (GUEST, TODAY): (0, 0, 0, 0, 0, None, "none"),
        },
    ),
    "snapshot_weekly_buckets": (
        5,
        {
            (ANA, TODAY, 6): (1, 2, 0, 1, 2, 3, 2),
            (ANA, TODAY, 3): (1, 1, 0, 1, 1, 3, 0),
            (ANA, TODAY, 1): (1, 1, 0, 1, 1, 8, 1),
            (BO, TODAY, 15): (1, 1, 0, 1, 1, 1, 1),
        },
    ),
    "dense_first_n_sequences": (
        4,
        {
            (ANA, day(-40), day(-1)): (
                make_dense_series(
                    {0: MS_PER_MINUTE, 1: 2 * MS_PER_MINUTE, 24: 3 * MS_PER_MINUTE}
                ),
                make_dense_series({1: 1, 24: 1}),
            ),
            (GUEST, day(-30), day(-21)): (make_dense_series({}), make_dense_series({})),
        },
    ),
    "point_in_time_features": (
        3,
        {
            (ANA, day(-1), day(-15)): (1, 3, 1, 1, 3, 6, 2, 1, 3, 6, 2, 1),
            (GUEST, day(-21), day(-35)): (0,) * 12,
        },
    ),
    "last_n_weekly_messages": (
        2,
        {
            (ANA, day(-40), day(-33), day(-33), day(-1), "week3"): (2, 2, 0, 0, 0, 0),
            (ANA, day(-39), day(-33), day(-33), day(-1), "week3"): (1, 1, 0, 0, 0, 0),
        },
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_hand_computed_values(spark, folder, name):
    row_count, expected = WORKED_EXAMPLES[name]
    rows = discover_queries()[name](spark, folder).collect()
    key_length = len(min(expected))
    actual = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows) == len(actual) == row_count
    for key, values in expected.items():
        assert list(actual[key]) == [pytest.approx(value) for value in values], key


def test_feature_screening_with_one_renewed_and_one_churned_user(spark, folder):
    screening_df = screen_renewal_features(
        Logs.from_folder(spark, folder), DateRange(JANUARY, TODAY)
    )
    rows = index_by_key(screening_df, "table_name", "feature")
    assert len(rows) == 1929
    # Three subscription rows share this paid end date, so join fan-out triples the eight minutes.
    assert rows["engagement_last_n_days", "day1_playback_minutes"][2:] == (
        1,
        1,
        1,
        24,
        0,
        1,
    )
    assert rows["events_last_n_days", "day0_app_starts"][2:] == (1, 1, 0, 0, 0, 0.5)


def test_each_content_type_has_its_own_column(spark):
    columns = {
        "wakeup": ("wakeup", 1),
        "course": ("course", 2),
        "sleepcast": ("sleepcast", 3),
        "meditation": ("meditation", 4),
        "winddown": ("wind down", 5),
        "sleepmusic": ("sleep music", 6),
        "mindfulactivity": ("mindful activity", 7),
        "soundscape": ("soundscape", 8),
        "workout": ("workout", 9),
        "focusmusic": ("focus music", 10),
    }
    plays = [
        play(-1, content_type=content_type, playback_ms=minutes * MS_PER_MINUTE)
        for content_type, minutes in columns.values()
    ]
    row = rolling.rolling_engagement(
        make_logs(spark, playback=plays).playback, TODAY, 7
    ).first()
    for column, (_, minutes) in columns.items():
        assert row[f"last7d_{column}_playback_minutes"] == minutes


def test_each_event_type_has_its_own_column(spark):
    columns = {
        "app_starts": ("app start", 1),
        "email_opens": ("email opens", 2),
        "email_clicks": ("email clicks", 3),
        "button_clickthroughs": ("button clickthrough", 4),
        "subscription_amended": ("subscription amended", 5),
        "survey_starts": ("survey start", 6),
    }
    events = [
        make_app_event(-1, event_type)
        for event_type, count in columns.values()
        for _ in range(count)
    ]
    row = rolling.rolling_events(
        make_logs(spark, app_events=events).app_events, TODAY, 7
    ).first()
    for column, (_, count) in columns.items():
        assert row[f"last7d_{column}"] == count


def test_each_message_name_has_its_own_column(spark):
    columns = {
        "emails_received": ("email_delivery", 1),
        "emails_opened": ("email_open", 2),
        "emails_clicked": ("email_click", 3),
        "emails_unsubscribed": ("email_unsubscribe", 4),
        "pushnotifications_received": ("pushnotification_send", 5),
        "pushnotifications_opened": ("pushnotification_open", 6),
    }
    rows = [
        make_message_event(-1, name)
        for name, count in columns.values()
        for _ in range(count)
    ]
    messages_df = make_logs(spark, message_events=rows).message_events
    row = snapshot.snapshot_messages(messages_df, TODAY).first()
    for column, (_, count) in columns.items():
        assert row[column] == count
