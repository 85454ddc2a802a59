"""Unoptimised DuckDB SQL reference implementations of the reports."""

from habitmill.features.plain_sql import ACCESS_END, MESSAGES, PAID_ENDS, TODAY

ENDINGS = f"""(
    SELECT *, EXISTS (
        FROM subscriptions
        WHERE user_id = own.user_id AND paid_subscription_end_date > own.paid_subscription_end_date
            AND paid_subscription_start_date <= own.paid_subscription_end_date + 30
    ) AS renewed
    FROM {PAID_ENDS} AS own
)"""

TRIALS = """(
    SELECT user_id, dt AS signup_date, count(paid_subscription_start_date) > 0 AS converted
    FROM subscriptions WHERE user_id IS NOT NULL AND free_trial_start_date IS NOT NULL GROUP BY ALL
)"""

DAILY_SUBSCRIBER_ACTIVITY = f"""
    SELECT *, active_subscribers / nullif(subscribers, 0) AS active_share
    FROM (
        SELECT calendar_date,
            (SELECT count(DISTINCT user_id) FROM subscriptions
             WHERE calendar_date BETWEEN dt AND {ACCESS_END}) AS subscribers,
            (SELECT count(DISTINCT user_id) FROM subscriptions
             WHERE calendar_date BETWEEN paid_subscription_start_date AND paid_subscription_end_date
            ) AS paying_users,
            (SELECT count(DISTINCT user_id) FROM subscriptions JOIN playback USING (user_id)
             WHERE playback.dt = calendar_date
                AND playback.dt BETWEEN subscriptions.dt AND {ACCESS_END}) AS active_subscribers
        FROM (
            SELECT CAST(day AS DATE) AS calendar_date
            FROM generate_series(DATE '2022-11-01', DATE '2024-03-31', INTERVAL 1 DAY) AS days(day)
        )
    )"""

ACTIVE_USER_COUNTS = """
    WITH days AS (
        SELECT DISTINCT user_id, dt, min(dt) OVER (PARTITION BY user_id) AS first_day
        FROM playback WHERE user_id IS NOT NULL AND dt IS NOT NULL
    ), users AS (
        SELECT user_id, first_day, dt + CAST(age AS INT) AS snapshot_date, min(age) AS latest,
            max(age) AS oldest
        FROM (SELECT *, unnest(range(1, 30)) AS age FROM days) GROUP BY ALL
    )
    SELECT snapshot_date, count(*) FILTER (latest = 1) AS active_1d,
        count(*) FILTER (latest <= 7) AS active_7d, count(*) AS active_28d,
        count(*) FILTER (first_day = snapshot_date - 1) AS new_users,
        count(*) FILTER (oldest = 1 AND first_day < snapshot_date - 1) AS returned_users
    FROM users WHERE latest <= 28 GROUP BY ALL"""

ACTIVITY_STATE_PROJECTION = f"""
    WITH RECURSIVE active AS (
        SELECT user_id, (364 - ({TODAY} - dt)) // 7 AS week, count(DISTINCT dt) AS state
        FROM playback WHERE user_id IS NOT NULL AND {TODAY} - dt BETWEEN 1 AND 364 GROUP BY ALL
    ), weeks AS (
        SELECT user_id, week, coalesce(state, 0) AS state
        FROM (SELECT user_id, unnest(range(min(week), 52)) AS week FROM active GROUP BY user_id)
        LEFT JOIN active USING (user_id, week)
    ), moves AS (
        SELECT state, lead(state) OVER (PARTITION BY user_id ORDER BY week) AS target
        FROM weeks QUALIFY target IS NOT NULL
    ), chances AS (
        SELECT state, target, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
        FROM moves GROUP BY state, target
        UNION ALL SELECT n, n, if(n IN (SELECT state FROM moves), 0, 1) FROM range(8) AS states(n)
    ), path(weeks_ahead, state, users) AS (
        SELECT 0, n, CAST((SELECT count(*) FROM weeks WHERE week = 51 AND state = n) AS DOUBLE)
        FROM range(8) AS states(n)
        UNION ALL SELECT weeks_ahead + 1, target, sum(users * chance)
        FROM path JOIN chances USING (state) WHERE weeks_ahead < 26 GROUP BY ALL
    )
    SELECT weeks_ahead, CAST(state AS INT) AS play_days, users AS expected_users FROM path"""

COHORT_RETENTION = """
    SELECT CAST(date_trunc('month', signup) AS DATE) AS cohort_month, week_number,
        count(*) AS observed_users, count(*) FILTER (played) AS active_users,
        avg(CAST(played AS INT)) AS retention
    FROM (
        SELECT *, EXISTS (
            FROM playback
            WHERE user_id = weeks.user_id AND floor((dt - signup) / 7) + 1 = week_number
        ) AS played
        FROM (
            SELECT user_id, min(dt) AS signup, CAST(unnest(range(1, 53)) AS INT) AS week_number
            FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id
        ) AS weeks
        WHERE signup + 7 * week_number - 7 >= '2022-11-01'
            AND signup + 7 * week_number - 1 <= '2024-03-31'
    ) GROUP BY ALL"""

CANCEL_COUNTDOWN_CURVE = f"""
    SELECT renewed, days_until_cancel, count(*) AS endings, count(dt) AS active_endings,
        avg(coalesce(ms, 0)) / 60000 AS mean_playback_minutes
    FROM (
        SELECT *, CAST(unnest(range(57)) AS INT) AS days_until_cancel FROM {ENDINGS}
        WHERE paid_subscription_end_date BETWEEN '2022-12-27' AND '2024-03-01'
    ) AS countdown
    LEFT JOIN (SELECT user_id, dt, sum(playback_ms) AS ms FROM playback GROUP BY ALL) AS days
        ON days.user_id = countdown.user_id AND dt = paid_subscription_end_date - days_until_cancel
    GROUP BY ALL"""

TRIAL_CONVERSION_BY_ACTIVITY = f"""
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, play_days,
        count(*) AS trials, count(*) FILTER (converted) AS conversions,
        avg(CAST(converted AS INT)) AS conversion_rate
    FROM (
        SELECT *, (
            SELECT CAST(count(DISTINCT dt) AS INT) FROM playback
            WHERE user_id = own.user_id AND dt - signup_date BETWEEN 0 AND 6
        ) AS play_days
        FROM {TRIALS} AS own WHERE signup_date BETWEEN '2022-11-01' AND '2024-02-29'
    ) GROUP BY ALL"""

PAID_SURVIVAL_CURVE = """
    WITH periods AS (
        SELECT user_id, paid_subscription_start_date AS first_day,
            paid_subscription_end_date AS last_day
        FROM subscriptions WHERE user_id IS NOT NULL AND first_day <= last_day
    ), first_spells AS (
        SELECT user_id, min(first_day) AS began, min(last_day) FILTER (lapses) AS lapsed
        FROM (
            SELECT *, NOT EXISTS (
                FROM periods
                WHERE user_id = own.user_id AND own.last_day + 1 BETWEEN first_day AND last_day
            ) AS lapses
            FROM periods AS own
        ) GROUP BY user_id HAVING began BETWEEN '2022-11-01' AND '2024-03-24'
    ), users AS (
        SELECT lapsed < '2024-03-31' AS has_ended,
            CAST(least(lapsed, DATE '2024-03-31') - began + 1 AS INT) AS paid_days,
            EXISTS (
                FROM playback WHERE user_id = first_spells.user_id AND dt - began BETWEEN 0 AND 6
            ) AS played_first_week
        FROM first_spells
    ), lengths AS (
        SELECT played_first_week, paid_days, (
                SELECT count(*) FROM users
                WHERE played_first_week = own.played_first_week AND paid_days >= own.paid_days
            ) AS at_risk,
            count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
        FROM users AS own GROUP BY played_first_week, paid_days
    )
    SELECT *, product(1 - ended / at_risk) OVER (
        PARTITION BY played_first_week ORDER BY paid_days
    ) AS survival
    FROM lengths"""

MESSAGE_RESPONSE = f"""
    WITH channels(channel, sent, opening) AS (VALUES
        ('email', 'users_messages_email_delivery', 'users_messages_email_open'),
        ('push', 'users_messages_pushnotification_send', 'users_messages_pushnotification_open')
    ), contacts AS (
        SELECT DISTINCT user_id AS recipient, dt AS day, channel, opening
        FROM {MESSAGES} JOIN channels ON event_name = sent
        WHERE user_id IS NOT NULL AND dt IS NOT NULL
    ), responses AS (
        SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, channel,
            EXISTS (FROM playback WHERE user_id = recipient AND day - dt BETWEEN 1 AND 28)
                AS was_active,
            EXISTS (FROM playback WHERE user_id = recipient AND dt - day BETWEEN 0 AND 2)
                AS did_play,
            EXISTS (
                FROM {MESSAGES}
                WHERE user_id = recipient AND event_name = opening AND dt - day BETWEEN 0 AND 2
            ) AS did_open
        FROM contacts
    )
    SELECT week_start, channel, was_active, count(*) AS contacts,
        count(*) FILTER (did_open) AS opened, count(*) FILTER (did_play) AS played,
        avg(CAST(did_open AS INT)) AS open_rate, avg(CAST(did_play AS INT)) AS play_rate
    FROM responses GROUP BY ALL"""
