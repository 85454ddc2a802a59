"""DuckDB reference queries for each model's scoring population and ground-truth labels.

The scores themselves have no SQL equivalent; the tests measure their held-out accuracy.
"""

from habitmill.features.plain_sql import (
    MINUTES_OR_ZERO,
    SIGNUPS,
    TODAY,
    recent_rows_sql,
)
from habitmill.functions.vocabulary import CONTENT_TYPES
from habitmill.reports.plain_sql import ENDINGS, TRIALS

_PAID_DAYS = "paid_subscription_start_date AND paid_subscription_end_date"
_SCORING_DATE_FILTER = "BETWEEN '2024-01-01' AND '2024-02-29'"

CHURN_LABELS = f"""
    SELECT user_id, {TODAY} AS snapshot_date,
        count(*) FILTER ({TODAY} + 56 BETWEEN {_PAID_DAYS}) = 0 AS churned
    FROM subscriptions WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING bool_or({TODAY} BETWEEN {_PAID_DAYS})"""

CONVERSION_LABELS = f"FROM {TRIALS} WHERE signup_date {_SCORING_DATE_FILTER}"

RENEWAL_LABELS = (
    f"FROM {ENDINGS} WHERE paid_subscription_end_date {_SCORING_DATE_FILTER}"
)

MINUTES_AHEAD = f"""
    SELECT user_id, {TODAY} AS snapshot_date, (
        SELECT greatest({MINUTES_OR_ZERO}, 0) FROM playback
        WHERE user_id = active.user_id AND dt - {TODAY} BETWEEN 0 AND 27
    ) AS actual_minutes
    FROM (SELECT DISTINCT user_id FROM {recent_rows_sql("playback", 28)}) AS active"""

_SHARES = ", ".join(
    f"coalesce(sum(playback_ms) FILTER (content_type = '{content_type}'), 0) / sum(playback_ms) "
    f"AS {content_type.replace(' ', '')}_share"
    for content_type in CONTENT_TYPES
)
LISTENING_SHARES = f"""
    SELECT user_id, {_SHARES} FROM {recent_rows_sql("playback", 364)}
    WHERE playback_ms > 0 AND content_type IN {CONTENT_TYPES} GROUP BY user_id"""

_CURVE = ", ".join(
    f"ln(1 + greatest(sum(playback_ms) FILTER (dt = signup_date + {day}), 0) / 60000)"
    for day in range(29)
)
PLAYBACK_CURVES = f"""
    SELECT user_id, signup_date, [{_CURVE}] AS curve
    FROM {SIGNUPS} JOIN playback USING (user_id)
    WHERE dt - signup_date BETWEEN 0 AND 28 GROUP BY user_id, signup_date"""
