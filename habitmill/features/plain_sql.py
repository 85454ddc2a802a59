"""What each feature query computes, stated the plain and slow way in DuckDB's SQL.

The tests compare the queries with these statements. The logs are views under their own names.
"""

from __future__ import annotations

from collections.abc import Mapping

from habitmill.functions.vocabulary import (
    APP_EVENT_TYPES,
    CONTENT_TYPES,
    DAYPARTS,
    MESSAGE_EVENT_NAMES,
    SUBSCRIPTION_DATES,
)

Aggregates = Mapping[str, str]

TODAY = "DATE '2024-01-29'"
IS_MEMBER = "user_id ILIKE 'member%'"
ACCESS_END = "coalesce(paid_subscription_end_date, free_trial_end_date)"
MESSAGES = "(SELECT external_user_id AS user_id, dt, event_name FROM message_events)"
MINUTES = "sum(playback_ms) / 60000"
MINUTES_OR_ZERO = "coalesce(sum(playback_ms), 0) / 60000"
SIGNUPS = f"""(
    SELECT user_id, dt AS signup_date, max({ACCESS_END}) AS access_end
    FROM subscriptions WHERE user_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
)"""
PAID_ENDS = """(
    SELECT DISTINCT user_id, paid_subscription_end_date FROM subscriptions
    WHERE user_id IS NOT NULL AND paid_subscription_end_date IS NOT NULL
)"""


def format_aggregates(aggregates: Aggregates, prefix: str = "") -> str:
    return ", ".join(f"{sql} AS {prefix}{name}" for name, sql in aggregates.items())


def distinct_count_aggregates(grain: str) -> Aggregates:
    counted = {
        "content_types": "content_type",
        "content_titles": "content_id",
        "playlists": "playlist_id",
        "devices": "device_id",
    }
    return {
        f"distinct_{grain}{name}": f"count(DISTINCT {c})" for name, c in counted.items()
    }


def engagement(grain: str) -> Aggregates:
    slices = {
        kind.replace(" ", ""): f"content_type = '{kind}'" for kind in CONTENT_TYPES
    }
    slices |= {
        part: f"hour(content_start_time) IN {hours}" for part, hours in DAYPARTS.items()
    }
    return {
        **distinct_count_aggregates(grain),
        "content_starts": "count(DISTINCT content_start_time)",
        "playback_minutes": MINUTES,
        "duration_minutes": "sum(duration_ms) / 60000",
        "avg_content_percentage_consumed": "avg(content_percentage_consumed) / 100",
        "content_percentage_consumed": "sum(playback_ms) / nullif(sum(duration_ms), 0)",
        **{
            f"{name}_playback_minutes": f"sum(if({rule}, playback_ms, 0)) / 60000"
            for name, rule in slices.items()
        },
    }


def exclude_aggregates(aggregates: Aggregates, *names: str) -> Aggregates:
    return {name: sql for name, sql in aggregates.items() if name not in names}


SCREENS = {
    "distinct_screens_viewed": "count(DISTINCT event_type) "
    "FILTER (event_type ILIKE '%viewed%screenview%')",
    "distinct_tabs_viewed": "count(DISTINCT event_type) "
    "FILTER (event_type ILIKE '%viewed%tab%screenview%')",
}
EVENTS = {
    **{
        name: f"count(*) FILTER (lower(event_type) = '{t}')"
        for name, t in APP_EVENT_TYPES.items()
    },
    "active_days_app_start": "count(DISTINCT client_dt) FILTER (lower(event_type) = 'app start')",
    **SCREENS,
}
MESSAGE_COUNTS = {
    name: f"count(*) FILTER (event_name = '{event}')"
    for name, event in MESSAGE_EVENT_NAMES.items()
}
WINDOW_ENGAGEMENT = exclude_aggregates(
    engagement("daily_"), "content_percentage_consumed"
)
WINDOW_EVENTS = exclude_aggregates(EVENTS, "email_opens", "email_clicks")
USAGE = {
    "play_days": "count(DISTINCT dt)",
    "distinct_content_titles": "count(DISTINCT content_id)",
    "playback_minutes": MINUTES_OR_ZERO,
}


def recent_rows_sql(log: str, days: int, day: str = "dt") -> str:
    return f"(FROM {log} WHERE user_id IS NOT NULL AND {TODAY} - {day} BETWEEN 1 AND {days})"


def window_aggregates_sql(
    log: str,
    day: str,
    aggregates: Aggregates,
    today: str = TODAY,
    weeks: str = "1, 4, 8, 26, 52",
) -> str:
    return f"""
        SELECT user_id, {today} AS snapshot_date, format('last_{{}}w', w) AS weeks_before_snapshot,
            {format_aggregates(aggregates)}
        FROM {log} JOIN unnest([{weeks}]) AS lengths(w) ON {today} - {day} BETWEEN 1 AND 7 * w
        WHERE {IS_MEMBER} GROUP BY user_id, w"""


def habits(today: str = TODAY) -> str:
    return f"""
        SELECT user_id, {today} AS snapshot_date, max(days) AS longest_streak_last52weeks,
            CAST({today} - max(last_day) AS INT) AS days_since_last_playback
        FROM (
            SELECT user_id, count(DISTINCT dt) AS days, max(dt) AS last_day
            FROM (
                SELECT *, dt - CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY dt) AS INT) run
                FROM playback WHERE {IS_MEMBER} AND {today} - dt BETWEEN 1 AND 365
            ) GROUP BY user_id, run
        ) GROUP BY user_id"""


def _period(unit: str, distance: str) -> str:
    number = distance if unit == "day" else f"CAST(floor(({distance}) / 7) AS INT) + 1"
    return f"concat('{unit}', {number})"


def after_signup(
    log: str, day: str, unit: str, horizon: int, aggregates: Aggregates
) -> str:
    return f"""
        SELECT user_id, signup_date, {", ".join(SUBSCRIPTION_DATES)},
            {_period(unit, "dt - signup_date")} AS {unit}s_from_signup, {format_aggregates(aggregates)}
        FROM (SELECT * RENAME (dt AS signup_date) FROM subscriptions) JOIN {log} USING (user_id)
        WHERE {day} - signup_date BETWEEN 0 AND {horizon} AND {day} <= {ACCESS_END}
            AND dt - signup_date <= {horizon}
        GROUP BY ALL"""


def before_paid_end(
    log: str, day: str, unit: str, horizon: int, aggregates: Aggregates
) -> str:
    distance = f"paid_subscription_end_date - {day}"
    return f"""
        SELECT user_id, {", ".join(SUBSCRIPTION_DATES)},
            {_period(unit, distance)} AS {unit}s_until_cancel, {format_aggregates(aggregates)}
        FROM (SELECT * EXCLUDE (dt) FROM subscriptions) JOIN {log} USING (user_id)
        WHERE {distance} BETWEEN 0 AND {horizon}
        GROUP BY ALL"""


# For each kind of favourite, the plays that take part and what is maximised.
RANKINGS = {
    "most_recent": ("playback_ms > 10000", "max(dt)"),
    "most_playback": ("true", "sum(playback_ms)"),
    "most_freq": ("playback_ms > 10000", "count(*)"),
}


def favourite_value_sql(plays: str, ranking: str, column: str) -> str:
    eligible, score = RANKINGS[ranking]
    return f"""(
        SELECT user_id, {column} AS {ranking}_{column} FROM {plays} WHERE {eligible}
        GROUP BY user_id, {column}
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY {score} DESC NULLS LAST, {column} NULLS LAST
        ) = 1
    )"""


def _add_snapshot_date(rows: str) -> str:
    return f"SELECT user_id, {TODAY} AS snapshot_date, * EXCLUDE (user_id) FROM {rows}"


ROLLING_ENGAGEMENT = f"""
    SELECT user_id, {TODAY} AS snapshot_date, {format_aggregates(engagement(""), "last7d_")}
    FROM {recent_rows_sql("playback", 7)} GROUP BY user_id"""

ROLLING_EVENTS = f"""
    SELECT user_id, {TODAY} AS snapshot_date, {format_aggregates(EVENTS, "last28d_")}
    FROM {recent_rows_sql("app_events", 28, "client_dt")} GROUP BY user_id"""

MOST_RECENT_VALUE = _add_snapshot_date(
    favourite_value_sql(recent_rows_sql("playback", 28), "most_recent", "content_type")
)
MOST_PLAYED_VALUE = _add_snapshot_date(
    favourite_value_sql(
        recent_rows_sql("playback", 28), "most_playback", "content_type"
    )
)
MOST_FREQUENT_VALUE = _add_snapshot_date(
    favourite_value_sql(recent_rows_sql("playback", 28), "most_freq", "content_type")
)

FAVOURITE_PROFILE = _add_snapshot_date(
    f"(FROM (SELECT DISTINCT user_id FROM {recent_rows_sql('playback', 364)}) "
    + " ".join(
        f"LEFT JOIN {favourite_value_sql(recent_rows_sql('playback', 364), ranking, column)} USING (user_id)"
        for column in ("content_type", "content_id", "playlist_id", "device_id")
        for ranking in RANKINGS
    )
    + ")"
)

SNAPSHOT_ENGAGEMENT = window_aggregates_sql("playback", "dt", WINDOW_ENGAGEMENT)
SNAPSHOT_DISTINCT_ENGAGEMENT = window_aggregates_sql(
    "playback", "dt", distinct_count_aggregates("weekly_"), weeks="52"
)
SNAPSHOT_EVENTS = window_aggregates_sql("app_events", "client_dt", WINDOW_EVENTS)
SNAPSHOT_DISTINCT_EVENTS = window_aggregates_sql(
    "app_events", "client_dt", SCREENS, weeks="52"
)
SNAPSHOT_MESSAGES = window_aggregates_sql(MESSAGES, "dt", MESSAGE_COUNTS)
LONGEST_STREAK = f"SELECT * EXCLUDE (days_since_last_playback) FROM ({habits()})"
DAYS_SINCE_LAST_PLAYBACK = (
    f"SELECT * EXCLUDE (longest_streak_last52weeks) FROM ({habits()})"
)

FIRST_N_DAILY_ENGAGEMENT = after_signup(
    "playback", "dt", "day", 28, engagement("daily_")
)
FIRST_N_WEEKLY_ENGAGEMENT = after_signup(
    "playback", "dt", "week", 27, distinct_count_aggregates("weekly_")
)
FIRST_N_DAILY_EVENTS = after_signup("app_events", "client_dt", "day", 28, EVENTS)
FIRST_N_WEEKLY_EVENTS = after_signup("app_events", "client_dt", "week", 27, SCREENS)
LAST_N_DAILY_ENGAGEMENT = before_paid_end(
    "playback", "dt", "day", 56, engagement("daily_")
)
LAST_N_WEEKLY_ENGAGEMENT = before_paid_end(
    "playback", "dt", "week", 55, distinct_count_aggregates("weekly_")
)
LAST_N_DAILY_EVENTS = before_paid_end("app_events", "client_dt", "day", 56, EVENTS)
LAST_N_WEEKLY_EVENTS = before_paid_end("app_events", "client_dt", "week", 55, SCREENS)
LAST_N_WEEKLY_MESSAGES = before_paid_end(MESSAGES, "dt", "week", 55, MESSAGE_COUNTS)

_USAGE_BY_HORIZON = ", ".join(
    f"""count(DISTINCT dt) FILTER (age <= {days}) AS last{days}d_play_days,
    count(DISTINCT content_id) FILTER (age <= {days}) AS last{days}d_distinct_content_titles,
    coalesce(sum(playback_ms) FILTER (age <= {days}), 0) / 60000 AS last{days}d_playback_minutes"""
    for days in (7, 28, 56)
)
MULTI_HORIZON_TREND = f"""
    SELECT *, if(
        last56d_playback_minutes > 0, last7d_playback_minutes / (last56d_playback_minutes / 8), NULL
    ) AS recent_ratio
    FROM (
        SELECT user_id, {TODAY} AS snapshot_date, {_USAGE_BY_HORIZON}
        FROM (SELECT *, {TODAY} - dt AS age FROM {recent_rows_sql("playback", 56)}) GROUP BY user_id
    )"""

ROLLING_FEATURE_HISTORY = f"""
    SELECT user_id, dt + CAST(age AS INT) AS snapshot_date,
        count(DISTINCT dt) AS last7d_play_days,
        count(DISTINCT content_start_time) AS last7d_content_starts,
        count(DISTINCT content_id) AS last7d_distinct_content_titles,
        count(DISTINCT device_id) AS last7d_distinct_devices,
        {MINUTES} AS last7d_playback_minutes
    FROM (SELECT *, unnest(range(1, 8)) AS age FROM playback)
    WHERE user_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL"""

ROLLING_SESSIONS = f"""
    WITH starts AS (
        SELECT *, content_start_time - lag(content_start_time) OVER timeline AS pause
        FROM {recent_rows_sql("playback", 28)} WHERE content_start_time IS NOT NULL
        WINDOW timeline AS (PARTITION BY user_id ORDER BY content_start_time)
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
            PARTITION BY user_id ORDER BY content_start_time
        ) AS number
        FROM starts
    )
    SELECT user_id, {TODAY} AS snapshot_date, count(*) AS sessions, avg(plays) AS plays_per_session,
        avg(minutes) AS minutes_per_session, max(minutes) AS longest_session_minutes
    FROM (
        SELECT user_id, count(*) AS plays, {MINUTES_OR_ZERO} AS minutes
        FROM numbered GROUP BY user_id, number
    ) GROUP BY user_id"""

ROLLING_USER_PROFILE = f"""
    WITH activity AS (
        SELECT user_id, dt AS play_day, playback_ms FROM {recent_rows_sql("playback", 28)}
        UNION ALL BY NAME SELECT user_id, event_type FROM {recent_rows_sql("app_events", 28, "client_dt")}
        UNION ALL BY NAME SELECT user_id, event_name FROM {recent_rows_sql(MESSAGES, 28)}
    )
    SELECT user_id, {TODAY} AS snapshot_date, count(DISTINCT play_day) AS play_days,
        {MINUTES_OR_ZERO} AS playback_minutes, {EVENTS["app_starts"]} AS app_starts,
        {MESSAGE_COUNTS["emails_opened"]} AS emails_opened,
        {MESSAGE_COUNTS["pushnotifications_opened"]} AS pushnotifications_opened,
        CAST({TODAY} - max(play_day) AS INT) AS days_since_last_playback,
        CASE
            WHEN user_id IN (
                SELECT user_id FROM subscriptions
                WHERE {TODAY} BETWEEN paid_subscription_start_date AND paid_subscription_end_date
            ) THEN 'paid'
            WHEN user_id IN (
                SELECT user_id FROM subscriptions
                WHERE {TODAY} BETWEEN free_trial_start_date AND free_trial_end_date
            ) THEN 'trial'
            ELSE 'none'
        END AS access_state
    FROM activity GROUP BY user_id"""

SNAPSHOT_WEEKLY_BUCKETS = f"""
    SELECT user_id, {TODAY} AS snapshot_date, week_number, {format_aggregates(distinct_count_aggregates("weekly_"))},
        count(DISTINCT dt) AS play_days, {MINUTES} AS playback_minutes,
        count(DISTINCT content_id) FILTER (dt = discovered) AS new_titles
    FROM (
        SELECT *, CAST(({TODAY} - dt + 6) // 7 AS INT) AS week_number,
            min(dt) OVER (PARTITION BY user_id, content_id) AS discovered
        FROM {recent_rows_sql("playback", 364)} WHERE {IS_MEMBER}
    ) GROUP BY user_id, week_number"""

STREAK_HISTORY = f"""
    SELECT user_id, CAST(row_number() OVER timeline AS INT) AS streak_number, start_date, end_date,
        CAST(end_date - start_date + 1 AS INT) AS streak_days,
        CAST(start_date - lag(end_date) OVER timeline - 1 AS INT) AS gap_days, playback_minutes
    FROM (
        SELECT user_id, min(dt) AS start_date, max(dt) AS end_date,
            {MINUTES_OR_ZERO} AS playback_minutes
        FROM (
            SELECT *, dt - CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY dt) AS INT) AS run
            FROM playback WHERE user_id IS NOT NULL AND dt IS NOT NULL
        ) GROUP BY user_id, run
    ) WINDOW timeline AS (PARTITION BY user_id ORDER BY start_date)"""

SUBSCRIPTION_SPELLS = f"""
    WITH usable AS (
        SELECT *, {ACCESS_END} AS last_day FROM subscriptions
        WHERE user_id IS NOT NULL AND dt <= {ACCESS_END}
    ), openings AS (
        SELECT DISTINCT user_id, dt AS start_date FROM usable AS own
        WHERE NOT EXISTS (
            FROM usable WHERE user_id = own.user_id AND dt < own.dt AND last_day + 1 >= own.dt
        )
    ), spells AS (
        SELECT usable.user_id, start_date, max(last_day) AS end_date, count(*) AS subscription_rows,
            count(paid_subscription_start_date) > 0 AS ever_paid
        FROM usable ASOF JOIN openings ON usable.user_id = openings.user_id AND dt >= start_date
        GROUP BY ALL
    )
    SELECT user_id, CAST(row_number() OVER timeline AS INT) AS spell_number, * EXCLUDE (user_id),
        CAST(start_date - lag(end_date) OVER timeline - 1 AS INT) AS gap_days
    FROM spells WINDOW timeline AS (PARTITION BY user_id ORDER BY start_date)"""

DENSE_FIRST_N_SEQUENCES = f"""
    WITH days AS (
        SELECT *, signup_date + CAST(unnest(range(29)) AS INT) AS day FROM {SIGNUPS}
    ), filled AS (
        SELECT *,
            (SELECT CAST(coalesce(sum(playback_ms), 0) AS BIGINT) FROM playback
             WHERE user_id = days.user_id AND dt = day AND dt <= access_end) AS ms,
            (SELECT {EVENTS["app_starts"]} FROM app_events
             WHERE user_id = days.user_id AND client_dt = day AND client_dt <= access_end) AS starts
        FROM days
    )
    SELECT user_id, signup_date, access_end, list(ms ORDER BY day) AS daily_playback_ms,
        list(starts ORDER BY day) AS daily_app_starts
    FROM filled GROUP BY ALL"""

_POINT_IN_TIME_COLUMNS = ", ".join(
    f"""(SELECT {aggregate} FROM {log}
        WHERE user_id = ends.user_id AND ends.snapshot_date - {day} BETWEEN 1 AND {7 * weeks}
    ) AS last_{weeks}w_{name}"""
    for weeks in (1, 4, 8)
    for name, aggregate, log, day in (
        ("play_days", "count(DISTINCT dt)", "playback", "dt"),
        ("playback_minutes", MINUTES_OR_ZERO, "playback", "dt"),
        ("app_starts", EVENTS["app_starts"], "app_events", "client_dt"),
        ("emails_opened", MESSAGE_COUNTS["emails_opened"], MESSAGES, "dt"),
    )
)
POINT_IN_TIME_FEATURES = f"""
    SELECT *, {_POINT_IN_TIME_COLUMNS}
    FROM (SELECT *, paid_subscription_end_date - 14 AS snapshot_date FROM {PAID_ENDS}) AS ends"""

_BOTH_SIDES = ", ".join(
    f"""count(DISTINCT dt) FILTER (is_{side}) AS {side}_play_days,
    count(DISTINCT content_id) FILTER (is_{side}) AS {side}_titles,
    coalesce(sum(playback_ms) FILTER (is_{side}), 0) / 60000 AS {side}_minutes"""
    for side in ("first", "last")
)
FIRST_VS_LAST_WEEKS = f"""
    WITH periods AS (
        SELECT DISTINCT user_id, dt AS signup_date, paid_subscription_end_date FROM subscriptions
        WHERE user_id IS NOT NULL AND dt <= paid_subscription_end_date
    ), plays AS (
        SELECT periods.*, dt, content_id, playback_ms, dt - signup_date < 28 AS is_first,
            paid_subscription_end_date - dt < 28 AS is_last
        FROM periods LEFT JOIN playback ON periods.user_id = playback.user_id
            AND dt BETWEEN signup_date AND paid_subscription_end_date
    )
    SELECT * EXCLUDE (either), first_titles + last_titles - either AS shared_titles,
        if(first_minutes > 0, last_minutes / first_minutes, NULL) AS minutes_ratio
    FROM (
        SELECT user_id, signup_date, paid_subscription_end_date, {_BOTH_SIDES},
            count(DISTINCT content_id) FILTER (is_first OR is_last) AS either
        FROM plays GROUP BY ALL
    )"""

LINKED_ACCOUNT_FEATURES = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT user_id, device_id FROM playback WHERE user_id <> '' AND device_id <> ''
    ), links AS (
        SELECT DISTINCT one.user_id, other.user_id AS neighbour
        FROM uses AS one JOIN uses AS other USING (device_id)
    ), reached(user_id, origin) AS (
        SELECT user_id, user_id FROM playback WHERE user_id <> ''
        UNION SELECT neighbour, origin FROM reached JOIN links USING (user_id)
        WHERE origin < neighbour
    ), grouped AS (
        SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL
    )
    FROM grouped JOIN (
        SELECT group_id, count(DISTINCT user_id) AS group_users,
            count(DISTINCT user_id) FILTER ({IS_MEMBER}) AS group_members,
            coalesce(sum(playback_ms) FILTER ({TODAY} - dt BETWEEN 1 AND 28), 0) / 60000
                AS group_playback_minutes
        FROM grouped JOIN playback USING (user_id) GROUP BY ALL
    ) USING (group_id)"""

# The exact figures that the estimating queries are held against.
EXACT_SNAPSHOT_DISTINCTS = window_aggregates_sql(
    "playback",
    "dt",
    {
        "approx_content_titles": "count(DISTINCT content_id)",
        "approx_playlists": "count(DISTINCT playlist_id)",
        "approx_devices": "count(DISTINCT device_id)",
        "approx_content_starts": "count(DISTINCT content_start_time)",
    },
)

EXACT_ACTIVE_USERS = """
    SELECT dt + CAST(age AS INT) AS snapshot_date, content_type,
        count(DISTINCT user_id) FILTER (age <= 7) AS approx_users_7d,
        count(DISTINCT user_id) AS approx_users_28d
    FROM (SELECT *, unnest(range(1, 29)) AS age FROM playback)
    WHERE user_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL"""

EXACT_WINDOW_USAGE = window_aggregates_sql("playback", "dt", USAGE)
