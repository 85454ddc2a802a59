"""Synthetic log rows for tests. All users and activity are fictional."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from habitmill import Logs
from habitmill.functions.vocabulary import (
    APP_EVENT_TYPES,
    CONTENT_TYPES,
    MESSAGE_EVENT_NAMES,
)
from habitmill.sources.schemas import LOG_SCHEMAS

TODAY = date(2024, 1, 29)
ANA = "MEMBER_ana"
BO = "member_bo"
GUEST = "guest_7"
MS_PER_MINUTE = 60_000


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days after ``TODAY``."""
    return None if offset is None else TODAY + timedelta(days=offset)


def play(
    offset: int | None, user: str | None = ANA, hour: int = 12, **overrides
) -> dict:
    start_time = datetime.combine(day(offset or 0), time(hour))
    return {
        "user_id": user,
        "dt": day(offset),
        "content_start_time": start_time,
        "content_type": "course",
        "content_id": "c1",
        "playlist_id": None,
        "device_id": f"phone of {user}",
        "playback_ms": MS_PER_MINUTE,
        "duration_ms": 2 * MS_PER_MINUTE,
        "content_percentage_consumed": 50.0,
        **overrides,
    }


def make_app_event(
    offset: int | None,
    event_type: str | None,
    user: str | None = ANA,
    late: int | None = 0,
) -> dict:
    arrival_date = None if late is None else day((offset or 0) + late)
    return {
        "user_id": user,
        "client_dt": day(offset),
        "dt": arrival_date,
        "event_type": event_type,
    }


def make_message_event(
    offset: int | None, event_type: str, user: str | None = ANA
) -> dict:
    return {
        "external_user_id": user,
        "dt": day(offset),
        "event_name": f"users_messages_{event_type}",
    }


def subscription(
    signup_offset: int | None,
    user: str | None = ANA,
    trial=(None, None),
    paid=(None, None),
) -> dict:
    return {
        "user_id": user,
        "dt": day(signup_offset),
        "free_trial_start_date": day(trial[0]),
        "free_trial_end_date": day(trial[1]),
        "paid_subscription_start_date": day(paid[0]),
        "paid_subscription_end_date": day(paid[1]),
    }


def make_arrow_table(log_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(LOG_SCHEMAS[log_name].struct)
    )


def make_log_df(spark: SparkSession, log_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the log's source schema."""
    return spark.createDataFrame(
        make_arrow_table(log_name, rows), LOG_SCHEMAS[log_name].struct
    )


def make_logs(spark: SparkSession, **rows: Sequence[dict]) -> Logs:
    """Build ``Logs`` from rows keyed by log name. Omitted logs are empty."""
    return Logs(lambda log_name: make_log_df(spark, log_name, rows.get(log_name, [])))


def write_logs(folder: Path, **rows: Sequence[dict]) -> str:
    for log_name in LOG_SCHEMAS:
        pq.write_table(
            make_arrow_table(log_name, rows.get(log_name, [])),
            folder / f"{log_name}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate dense, deliberately dirty logs for a small set of users.

    The data is skewed: one user accounts for about a third of every table. Dates cluster at window
    boundaries, subscriptions include overlaps and duplicates, a few dates are extreme outliers,
    and any value can be null.
    """
    rng = random.Random(seed)
    other_users = [
        BO,
        GUEST,
        "",
        " MEMBER_x",
        "Member-é",
        *(f"MEMBER_{n}" for n in range(9)),
    ]
    boundary_offsets = [
        0,
        -1,
        -7,
        -8,
        -14,
        -21,
        -28,
        -29,
        -56,
        -57,
        -91,
        -182,
        -183,
        -364,
        -365,
        -366,
    ]
    event_types = [
        *APP_EVENT_TYPES.values(),
        "App Start",
        "app start ",
        "app start failed",
        "",
        "screenviewed",
        "viewedscreenview",
        "viewed home tab screenview",
        "Viewed Home Tab Screenview",
        "tab viewed screenview",
        "viewed screenview tab",
        "viewed help\ncentre screenview",
        "reviewed 睡眠 table screenviews",
    ]

    def random_user() -> str:
        return ANA if rng.random() < 1 / 3 else rng.choice(other_users)

    def random_offset() -> int:
        choices = [
            rng.randint(-70, 10),
            rng.choice(boundary_offsets),
            rng.randint(-454, 62),
            -19752,
            4400,
        ]
        return rng.choices(choices, [70, 10, 19.6, 0.2, 0.2])[0]

    def random_play() -> dict:
        user = random_user()
        return play(
            random_offset(),
            user,
            hour=rng.randrange(24),
            content_type=rng.choice(
                [*CONTENT_TYPES, "Course", "course ", "", "睡眠", "🌙"]
            ),
            content_id=f"c{int(rng.paretovariate(0.6))}",
            playlist_id=rng.choice([None, "", "p1", "p2", "p" * 300]),
            device_id=rng.choice(["", f"phone of {user}", f"tablet {len(user) // 2}"]),
            playback_ms=rng.choice(
                [0, 10_000, 10_001, -4_000, 2**32, rng.randrange(10**6)]
            ),
            duration_ms=rng.choice([0, MS_PER_MINUTE, rng.randrange(10**6)]),
            content_percentage_consumed=rng.randrange(1001) / 10,
        )

    def random_subscription() -> dict:
        signup = rng.choice([-28, -7, random_offset(), random_offset()])
        trial_end = signup + rng.choice([-1, 0, 3, 7, 14])
        paid_end = rng.choice(
            [-1, trial_end - 2, trial_end + 10, trial_end + 30, signup + 20]
        )
        paid = rng.choice([(None, None), (trial_end, paid_end), (trial_end, paid_end)])
        return subscription(
            signup, random_user(), (signup + rng.randrange(2), trial_end), paid
        )

    def random_message_event() -> dict:
        event_name = rng.choice(
            [*MESSAGE_EVENT_NAMES.values(), "USERS_MESSAGES_EMAIL_OPEN", "other"]
        )
        return {
            **make_message_event(random_offset(), "", random_user()),
            "event_name": event_name,
        }

    def random_app_event() -> dict:
        delay_days = rng.choice([0, 0, 0, 1, -1, -2, -9, 7, 8, 40])
        return make_app_event(
            random_offset(), rng.choice(event_types), random_user(), delay_days
        )

    def generate_dirty_rows(row_factory, count: int) -> list[dict]:
        rows = [
            {
                name: None if rng.random() < 0.05 else value
                for name, value in row_factory().items()
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    return {
        "playback": generate_dirty_rows(random_play, 1500),
        "subscriptions": [
            *generate_dirty_rows(random_subscription, 90),
            subscription(-300, "MEMBER_1", paid=(-300, 27_000)),
        ],
        "app_events": generate_dirty_rows(random_app_event, 2000),
        "message_events": generate_dirty_rows(random_message_event, 900),
    }


def write_edge_case_logs(folder: Path, seed: int = 7) -> str:
    return write_logs(folder, **generate_edge_case_rows(seed))
