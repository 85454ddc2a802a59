"""Unoptimised reference implementations of the data quality checks in DuckDB SQL."""

from habitmill.features.plain_sql import (
    ACCESS_END,
    IS_MEMBER,
    MESSAGES,
    SIGNUPS,
    TODAY,
    USAGE,
    WINDOW_ENGAGEMENT,
    recent_rows_sql,
)
from habitmill.functions.vocabulary import CONTENT_TYPES, SUBSCRIPTION_DATES
from habitmill.plans.plain_sql import (
    cohort_cells,
    engagement_snapshot_cells,
    event_snapshot_cells,
)
from habitmill.reports.plain_sql import ENDINGS

_RULES = [
    ("playback", "null_user", "user_id IS NULL"),
    ("playback", "null_day", "dt IS NULL"),
    ("playback", "unlisted_type", f"(content_type IN {CONTENT_TYPES}) IS NOT TRUE"),
    ("playback", "negative_playback", "playback_ms < 0"),
    ("playback", "no_duration", "(duration_ms > 0) IS NOT TRUE"),
    ("subscriptions", "null_user", "user_id IS NULL"),
    ("subscriptions", "null_day", "dt IS NULL"),
    ("subscriptions", "no_end", f"{ACCESS_END} IS NULL"),
    (
        "subscriptions",
        "ends_before_start",
        "paid_subscription_start_date > paid_subscription_end_date",
    ),
    ("app_events", "null_user", "user_id IS NULL"),
    ("app_events", "null_day", "dt - client_dt IS NULL"),
    ("message_events", "null_user", "external_user_id IS NULL"),
    ("message_events", "null_day", "dt IS NULL"),
]
SOURCE_QUALITY_REPORT = " UNION ALL ".join(
    [
        f"""SELECT '{source}' AS source, '{rule}' AS rule_name,
            count(*) FILTER ({condition}) AS flagged_rows, count(*) AS total_rows FROM {source}"""
        for source, rule, condition in _RULES
    ]
    + [
        f"""SELECT '{source}', 'repeated_row',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})), count(*) FROM {source}"""
        for source in ("playback", "subscriptions", "app_events", "message_events")
    ]
)

SUBSCRIPTION_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS anchor_kind, own.user_id, {anchor} AS anchor_date,
        count(DISTINCT subscription_row) AS subscription_rows,
        count(DISTINCT ({", ".join(SUBSCRIPTION_DATES)})) AS variants,
        count(play) AS counted_plays, count(DISTINCT play) AS actual_plays
    FROM (SELECT *, row_number() OVER () AS subscription_row FROM subscriptions) AS own
    LEFT JOIN (SELECT user_id, dt AS day, row_number() OVER () AS play FROM playback) AS plays
        ON own.user_id = plays.user_id AND {join_condition}
    WHERE own.user_id IS NOT NULL AND {anchor} IS NOT NULL
    GROUP BY own.user_id, {anchor} HAVING subscription_rows > 1"""
    for kind, anchor, join_condition in (
        ("signup", "dt", f"day BETWEEN dt AND dt + 28 AND day <= {ACCESS_END}"),
        (
            "paid_end",
            "paid_subscription_end_date",
            "day BETWEEN paid_subscription_end_date - 56 AND paid_subscription_end_date",
        ),
    )
)

_SHARES = ", ".join(
    f"avg(CAST(delay <= {n} AS INT)) AS share_by_day{n}" for n in (0, 1, 7, 28)
)
EVENT_LATENESS = f"""
    SELECT client_dt, count(*) AS event_count, count(*) FILTER (delay < 0) AS early_events,
        {_SHARES}, list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days,
        max(delay) AS max_delay_days
    FROM (SELECT client_dt, CAST(dt - client_dt AS INT) AS delay FROM app_events)
    WHERE delay IS NOT NULL GROUP BY client_dt"""

ARRIVAL_DAY_SHIFT = f"""
    SELECT happened AS days_from_signup, count(*) AS event_count,
        count(*) FILTER (arrived = happened) AS same_day,
        count(*) FILTER (arrived < happened) AS moved_earlier,
        count(*) FILTER (arrived BETWEEN happened + 1 AND 28) AS moved_later,
        event_count - same_day - moved_earlier - moved_later AS left_out
    FROM (
        SELECT CAST(client_dt - signup_date AS INT) AS happened, dt - signup_date AS arrived
        FROM {SIGNUPS} JOIN app_events USING (user_id) WHERE client_dt <= access_end
    ) WHERE happened BETWEEN 0 AND 28 GROUP BY happened"""

SNAPSHOT_COVERAGE = f"""
    WITH sightings AS (
        SELECT user_id, 'access' AS seen_in FROM subscriptions
        WHERE {TODAY} BETWEEN dt AND {ACCESS_END}
        UNION SELECT user_id, 'playback' FROM {recent_rows_sql("playback", 364)}
        UNION SELECT user_id, 'app' FROM {recent_rows_sql("app_events", 364, "client_dt")}
        UNION SELECT user_id, 'messages' FROM {recent_rows_sql(MESSAGES, 364)}
    ), members AS (
        SELECT bool_or(seen_in = 'access') AS has_access,
            bool_or(seen_in = 'playback') AS has_playback,
            bool_or(seen_in = 'app') AS has_app_events,
            bool_or(seen_in = 'messages') AS has_messages
        FROM sightings WHERE {IS_MEMBER} GROUP BY user_id
    )
    SELECT *, user_count / sum(user_count) OVER () AS user_share
    FROM (SELECT *, count(*) AS user_count FROM members GROUP BY ALL)"""

FEATURE_SUMMARY = f"""
    SELECT feature, count(user_id) AS user_count, count(user_id) - count(value) AS null_count,
        count(*) FILTER (value = 0) AS zero_count, min(value) AS min_value, max(value) AS max_value,
        avg(value) AS mean_value, stddev_samp(value) AS stddev_value, median(value) AS median_value
    FROM (
        SELECT concat('last_', w, 'w_', unnest({list(WINDOW_ENGAGEMENT)})) AS feature
        FROM unnest([1, 4, 8, 26, 52]) AS lengths(w)
        UNION SELECT unnest(['longest_streak_last52weeks', 'days_since_last_playback'])
    ) LEFT JOIN {engagement_snapshot_cells()} USING (feature)
    GROUP BY feature"""

FEATURE_DRIFT = f"""
    WITH cells AS (
        SELECT back, unnest({list(USAGE)}) AS feature,
            unnest([{", ".join(USAGE.values())}]) AS value
        FROM (SELECT *, CAST(unnest(range(14)) AS INT) AS back FROM playback)
        WHERE user_id IS NOT NULL AND {TODAY} - 7 * back - dt BETWEEN 1 AND 28
        GROUP BY back, user_id
    ), edges AS (
        SELECT feature, list_distinct(
            [ordered[CAST(ceil(k * len(ordered) / 10) AS INT)] FOR k IN range(1, 10)]
        ) AS edges
        FROM (
            SELECT feature, list(value ORDER BY value) AS ordered FROM cells WHERE back = 13
            GROUP BY feature
        )
    ), shares AS (
        SELECT back, feature, bins, bin, count(*) AS user_count,
            (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 0.5 * bins) AS share
        FROM (
            SELECT back, feature, len([edge FOR edge IN edges IF edge < value]) AS own_bin,
                CAST(len(edges) + 1 AS INT) AS bins, unnest(range(len(edges) + 1)) AS bin
            FROM cells JOIN edges USING (feature)
        ) GROUP BY back, feature, bins, bin
    )
    SELECT {TODAY} - 7 * back AS snapshot_date, feature, user_count, bins,
        sum((share - baseline) * ln(share / baseline)) AS psi
    FROM shares
    JOIN (SELECT feature, bin, share AS baseline FROM shares WHERE back = 13) USING (feature, bin)
    WHERE back < 13 GROUP BY ALL"""

# This query and RENEWAL_FEATURE_SCREENING only return features from non-empty tables.
FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED (
        FROM {engagement_snapshot_cells()} UNION ALL FROM {event_snapshot_cells()}
    ), names AS (SELECT DISTINCT feature FROM cells), measured AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS users,
            if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
                corr(a.value, b.value), NULL) AS r
        FROM cells AS a JOIN cells AS b USING (user_id)
        WHERE a.feature < b.feature AND isfinite(a.value) AND isfinite(b.value) GROUP BY ALL
    )
    SELECT feature_a, feature_b, coalesce(users, 0) AS user_count,
        if(abs(r) < 1e-9, 0, r) AS correlation
    FROM names AS a(feature_a) JOIN names AS b(feature_b) ON feature_a < feature_b
    LEFT JOIN measured USING (feature_a, feature_b)"""

_IN_2023 = "BETWEEN '2023-01-01' AND '2023-12-31'"
_LAST_N_CELLS = " UNION ALL ".join(
    f"SELECT '{kind}_last_n_days' AS table_name, * FROM {cohort_cells('last', kind, 56, _IN_2023)}"
    for kind in ("engagement", "events")
)
RENEWAL_FEATURE_SCREENING = f"""
    WITH cells AS MATERIALIZED ({_LAST_N_CELLS}), grid AS MATERIALIZED (
        SELECT table_name, feature, renewed, if(isfinite(value), round(value, 6), 0) AS cell
        FROM (
            SELECT user_id, paid_subscription_end_date AS anchor_date, renewed, table_name, feature
            FROM {ENDINGS}, (SELECT DISTINCT table_name, feature FROM cells)
            WHERE paid_subscription_end_date {_IN_2023}
        ) LEFT JOIN cells USING (table_name, feature, user_id, anchor_date)
    )
    FROM (
        SELECT table_name, feature, count(*) FILTER (renewed) AS renewed_endings,
            count(*) FILTER (NOT renewed) AS lapsed_endings,
            count(*) FILTER (cell <> 0) AS nonzero_endings,
            avg(cell) FILTER (renewed) AS mean_renewed,
            avg(cell) FILTER (NOT renewed) AS mean_lapsed
        FROM grid GROUP BY ALL
    ) LEFT JOIN (
        SELECT table_name, feature, avg((sign(stays.cell - leaves.cell) + 1) / 2) AS auc
        FROM grid AS stays JOIN grid AS leaves USING (table_name, feature)
        WHERE stays.renewed AND NOT leaves.renewed GROUP BY ALL
    ) USING (table_name, feature)"""
