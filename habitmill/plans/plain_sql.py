"""Unoptimised DuckDB reference SQL for the expected output of each table job."""

from __future__ import annotations

from habitmill.features import plain_sql as features
from habitmill.features.plain_sql import MESSAGES, MINUTES, PAID_ENDS, TODAY, Aggregates

# Cohort table kind -> (source log, date column, daily aggregates, weekly aggregates).
_KINDS = {
    "engagement": (
        "playback",
        "dt",
        features.engagement("daily_"),
        features.distinct_count_aggregates("weekly_"),
    ),
    "events": ("app_events", "client_dt", features.EVENTS, features.SCREENS),
}

# First-N or last-N -> (long-format query builder, anchor column, label column suffix).
_SIDES = {
    "first": (features.after_signup, "signup_date", "from_signup"),
    "last": (features.before_paid_end, "paid_subscription_end_date", "until_cancel"),
}


def _unpivot_cells(
    long_sql: str, anchor: str, label: str, aggregates: Aggregates
) -> str:
    values = ", ".join(f"CAST({name} AS DOUBLE)" for name in aggregates)
    return f"""
        SELECT user_id, {anchor} AS anchor_date,
            concat_ws('_', {label}, unnest({list(aggregates)})) AS feature,
            unnest([{values}]) AS value
        FROM ({long_sql})"""


def cohort_cells(
    side: str,
    kind: str,
    horizon: int,
    anchor_filter: str,
    observed: bool = False,
    rows: str = "",
) -> str:
    """Return SQL for an unpivoted cohort table, limited to dates matching ``anchor_filter``."""
    source, date_column, daily_aggs, weekly_aggs = _KINDS[kind]
    source = rows or source
    build_long_sql, anchor, suffix = _SIDES[side]
    daily_sql = _unpivot_cells(
        build_long_sql(source, date_column, "day", horizon, daily_aggs),
        anchor,
        f"days_{suffix}",
        daily_aggs,
    )
    weekly_sql = _unpivot_cells(
        build_long_sql(source, date_column, "week", horizon - 1, weekly_aggs),
        anchor,
        f"weeks_{suffix}",
        weekly_aggs,
    )
    all_features_sql = f"""
        SELECT concat('day', n, '_', unnest({list(daily_aggs)})) AS feature
        FROM range({horizon + 1}) AS days(n)
        UNION SELECT concat('week', n // 7 + 1, '_', unnest({list(weekly_aggs)}))
        FROM range({horizon}) AS days(n)"""
    return f"""(
        WITH found AS (FROM ({daily_sql} UNION ALL {weekly_sql}) WHERE anchor_date {anchor_filter}),
        names AS ({"SELECT DISTINCT feature FROM found" if observed else all_features_sql}),
        grid AS (
            SELECT *, unnest((SELECT list(feature) FROM names)) AS feature
            FROM (SELECT DISTINCT user_id, anchor_date FROM found)
        )
        SELECT user_id, anchor_date, feature, coalesce(sum(value), 0) AS value
        FROM grid LEFT JOIN found USING (user_id, anchor_date, feature) GROUP BY ALL
    )"""


def _window_cells(
    population_sql: str, aggregates_by_query: dict[str, Aggregates], weeks: str
) -> str:
    cells_sql = " UNION ALL ".join(
        _unpivot_cells(long_sql, "snapshot_date", "weeks_before_snapshot", aggregates)
        for long_sql, aggregates in aggregates_by_query.items()
    )
    names = [name for aggregates in aggregates_by_query.values() for name in aggregates]
    return f"""
        FROM (
            SELECT user_id, anchor_date, concat('last_', w, 'w_', unnest({names})) AS feature
            FROM (
                SELECT DISTINCT user_id, snapshot_date AS anchor_date, unnest([{weeks}]) AS w
                FROM ({population_sql})
            )
        ) LEFT JOIN ({cells_sql}) USING (user_id, anchor_date, feature)"""


def engagement_snapshot_cells(
    snapshot_date: str = TODAY, weeks: str = "1, 4, 8, 26, 52"
) -> str:
    long_sql = features.window_aggregates_sql(
        "playback", "dt", features.WINDOW_ENGAGEMENT, snapshot_date, weeks
    )
    habit_columns = dict.fromkeys(
        ["longest_streak_last52weeks", "days_since_last_playback"], ""
    )
    return f"""(
        {_window_cells(long_sql, {long_sql: features.WINDOW_ENGAGEMENT}, weeks)}
        UNION ALL {_unpivot_cells(features.habits(snapshot_date), "snapshot_date", "NULL", habit_columns)}
        WHERE user_id IN (SELECT user_id FROM ({long_sql}))
    )"""


def event_snapshot_cells(
    snapshot_date: str = TODAY, weeks: str = "1, 4, 8, 26, 52"
) -> str:
    events_sql = features.window_aggregates_sql(
        "app_events", "client_dt", features.WINDOW_EVENTS, snapshot_date, weeks
    )
    messages_sql = features.window_aggregates_sql(
        MESSAGES, "dt", features.MESSAGE_COUNTS, snapshot_date, weeks
    )
    aggregates_by_query = {
        events_sql: features.WINDOW_EVENTS,
        messages_sql: features.MESSAGE_COUNTS,
    }
    return f"({_window_cells(events_sql, aggregates_by_query, weeks)})"


def _select_table_cells(cells_sql: str, anchor: str, value_type: str) -> str:
    return f"""
        SELECT user_id, anchor_date AS {anchor}, feature, CAST(value AS {value_type}) AS value
        FROM {cells_sql}"""


def _union_table_cells(sql_by_table: dict[str, str], predicate: str = "true") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, * FROM {cells_sql} WHERE {predicate}"
        for name, cells_sql in sql_by_table.items()
    )


_FIRST_N = {
    f"{kind}_first_{label}_days": cohort_cells(
        "first", kind, horizon, f"= {TODAY} - {horizon}"
    )
    for label, horizon in (("n", 28), ("7", 7))
    for kind in _KINDS
}
_LAST_N = {
    f"{k}_last_n_days": cohort_cells("last", k, 56, f"= {TODAY} - 1") for k in _KINDS
}


def _snapshot_cells(snapshot_date: str) -> dict[str, str]:
    return {
        "engagement_snapshot": engagement_snapshot_cells(snapshot_date),
        "events_snapshot": event_snapshot_cells(snapshot_date),
    }


FIRST_N_ENGAGEMENT_TABLE = _select_table_cells(
    _FIRST_N["engagement_first_n_days"], "signup_date", "DOUBLE"
)
FIRST_N_EVENTS_TABLE = _select_table_cells(
    _FIRST_N["events_first_n_days"], "signup_date", "BIGINT"
)
_EVENTS_BY_DEVICE_DATE = "(SELECT * REPLACE (client_dt AS dt) FROM app_events)"
_DEVICE_CELLS = cohort_cells(
    "first", "events", 28, "IS NOT NULL", rows=_EVENTS_BY_DEVICE_DATE
)
FIRST_N_EVENTS_BY_DEVICE_DATE = _select_table_cells(
    f"(FROM {_DEVICE_CELLS} WHERE value <> 0)", "signup_date", "BIGINT"
)
LAST_N_ENGAGEMENT_TABLE = _select_table_cells(
    cohort_cells("last", "engagement", 28, f"= {TODAY} - 1"),
    "paid_subscription_end_date",
    "DOUBLE",
)
LAST_N_EVENTS_TABLE = _select_table_cells(
    cohort_cells("last", "events", 28, f"= {TODAY} - 1"),
    "paid_subscription_end_date",
    "BIGINT",
)
SNAPSHOT_ENGAGEMENT_TABLE = _select_table_cells(
    engagement_snapshot_cells(), "snapshot_date", "DOUBLE"
)
SNAPSHOT_EVENTS_TABLE = _select_table_cells(
    event_snapshot_cells(), "snapshot_date", "BIGINT"
)
OBSERVED_PERIOD_TABLE = _select_table_cells(
    cohort_cells("first", "events", 7, f"= {TODAY} - 7", observed=True),
    "signup_date",
    "BIGINT",
)

REFRESH_FIRST_N = _union_table_cells(_FIRST_N)
REFRESH_LAST_N = _union_table_cells(_LAST_N)
REFRESH_SNAPSHOT = _union_table_cells(_snapshot_cells(TODAY))

BACKFILL_FIRST_N = _union_table_cells(
    {
        f"{k}_first_n_days": cohort_cells("first", k, 28, f"<= {TODAY} - 28")
        for k in _KINDS
    },
    "value <> 0",
)
_IN_2023 = "BETWEEN '2023-01-01' AND '2023-12-31'"
BACKFILL_LAST_N = _union_table_cells(
    {f"{k}_last_n_days": cohort_cells("last", k, 56, _IN_2023) for k in _KINDS},
    "value <> 0",
)
BACKFILL_SNAPSHOT = " UNION ALL ".join(
    _union_table_cells(_snapshot_cells(f"({TODAY} - {days_back})"), "value <> 0")
    for days_back in range(4)
)

# Daily table name -> (lag in days behind the run date, column count).
_DAILY_TABLES = {
    "engagement_first_n_days": (28, 714),
    "events_first_n_days": (28, 271),
    "engagement_first_7_days": (7, 198),
    "events_first_7_days": (7, 76),
    "engagement_last_n_days": (1, 1402),
    "events_last_n_days": (1, 531),
    "engagement_snapshot": (0, 119),
    "events_snapshot": (0, 67),
}
DAILY_RUN_RESTART = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {TODAY} - {_DAILY_TABLES[name][0]} AS anchor_date,
        {_DAILY_TABLES[name][1]} AS column_count, count(DISTINCT user_id) AS row_count,
        count(DISTINCT user_id) AS user_count, count(*) FILTER (value <> 0) AS nonzero_cells,
        coalesce(sum(value), 0) AS cell_total
    FROM {cells_sql}"""
    for name, cells_sql in (_FIRST_N | _LAST_N | _snapshot_cells(TODAY)).items()
)

APPEND_EVOLVING = f"""
    WITH batches AS (
        SELECT unnest([1, 3]) AS batch, * FROM {_FIRST_N["events_first_7_days"]}
        UNION ALL SELECT 2, * FROM {_FIRST_N["events_first_n_days"]}
    ), names AS (
        SELECT concat('day', n, '_', unnest({list(features.EVENTS)})) AS feature FROM range(29) d(n)
        UNION SELECT concat('week', n, '_', unnest({list(features.SCREENS)})) FROM range(1, 5) w(n)
    ), grid AS (
        SELECT *, unnest((SELECT list(feature) FROM names)) AS feature
        FROM (SELECT DISTINCT batch, user_id, anchor_date FROM batches)
    )
    SELECT anchor_date AS signup_date, feature, count(*) AS row_count,
        count(*) - count(value) AS null_count, CAST(sum(value) AS BIGINT) AS total
    FROM grid LEFT JOIN batches USING (batch, user_id, anchor_date, feature) GROUP BY ALL"""

_EIGHT_WEEK_COLUMNS = ", ".join(
    f"CAST(max(value) FILTER (feature = 'last_{w}w_{name}') AS BIGINT) AS last_{w}w_{name}"
    for aggregates in (features.WINDOW_EVENTS, features.MESSAGE_COUNTS)
    for w in (1, 4, 8)
    for name in aggregates
)
APPEND_STRICT = f"""
    SELECT user_id, anchor_date AS snapshot_date, {_EIGHT_WEEK_COLUMNS}
    FROM (
        {event_snapshot_cells(f"({TODAY} - 2)", "1, 4, 8")}
        UNION ALL {event_snapshot_cells(TODAY, "1, 4, 8")}
    ) GROUP BY ALL"""

LOAD_SOURCES = f"""
    SELECT source, log_date, count(*) FILTER (kept) AS kept_rows,
        count(*) FILTER (NOT kept) AS rejected_rows,
        count(DISTINCT user_id) FILTER (kept) AS user_count
    FROM (
        SELECT *, user_id IS NOT NULL AND (log_date IS NOT NULL OR source = 'subscriptions') AS kept
        FROM (
            SELECT 'playback' AS source, dt AS log_date, user_id FROM playback
            UNION ALL SELECT 'subscriptions', dt, user_id FROM subscriptions
            UNION ALL SELECT 'app_events', client_dt, user_id FROM app_events
            UNION ALL SELECT 'message_events', dt, user_id FROM {MESSAGES}
        )
    ) GROUP BY ALL"""

REPLACE_ANCHOR_DATES = f"""
    SELECT user_id, signup_date, count(DISTINCT dt) AS play_days, {MINUTES} AS playback_minutes,
        revision
    FROM (
        SELECT DISTINCT user_id, dt AS signup_date,
            if(dt BETWEEN '2024-01-01' AND '2024-03-31', 2, 1) AS revision
        FROM subscriptions
        WHERE revision = 1
            OR (free_trial_start_date IS NOT NULL AND paid_subscription_start_date IS NOT NULL)
    ) JOIN playback USING (user_id)
    WHERE dt - signup_date BETWEEN 0 AND 7 GROUP BY ALL"""

_ON_TIME_EVENT_FEATURES = features.window_aggregates_sql(
    f"(FROM app_events WHERE dt < {TODAY})", "client_dt", features.WINDOW_EVENTS
)
RESTATE_LATE_EVENTS = f"""
    SELECT corrected.*, CASE
        WHEN original.user_id IS NULL THEN 'inserted'
        WHEN original = corrected THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
    FROM ({features.SNAPSHOT_EVENTS}) AS corrected LEFT JOIN ({_ON_TIME_EVENT_FEATURES}) AS original
        ON original.user_id = corrected.user_id
        AND original.weeks_before_snapshot = corrected.weeks_before_snapshot"""

UPSERT_CURRENT_FEATURES = f"""
    SELECT user_id, snapshot_date, count(DISTINCT content_start_time) AS content_starts,
        count(DISTINCT content_id) AS distinct_content_titles, {MINUTES} AS playback_minutes
    FROM (SELECT *, {TODAY} - unnest([0, 7, 14]) AS snapshot_date FROM playback)
    WHERE user_id IS NOT NULL AND snapshot_date - dt BETWEEN 1 AND 7
    GROUP BY user_id, snapshot_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id)"""

ADVANCE_SNAPSHOT = features.SNAPSHOT_ENGAGEMENT

SNAPSHOT_AS_OF_LOOKUP = f"""
    SELECT ends.*, snapshot_date, play_days, playback_minutes,
        CAST(paid_subscription_end_date - snapshot_date AS INT) AS age_days
    FROM {PAID_ENDS} AS ends ASOF LEFT JOIN (
        SELECT user_id, last_day(dt) + 1 AS snapshot_date, count(DISTINCT dt) AS play_days,
            {MINUTES} AS playback_minutes
        FROM playback WHERE dt IS NOT NULL GROUP BY ALL
    ) AS history
        ON ends.user_id = history.user_id AND paid_subscription_end_date >= snapshot_date"""
