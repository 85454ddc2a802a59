"""Column names, categories and thresholds shared by the logs and feature tables."""

USER = "user_id"

# Case-insensitive user ID prefix for registered accounts.
MEMBER_PREFIX = "MEMBER"

MS_PER_MINUTE = 60_000

# A play must exceed this duration to count as a signal of user preference.
LONG_PLAY_MS = 10_000

# Lengths, in weeks, of the cumulative snapshot windows.
SNAPSHOT_WEEKS = (1, 4, 8, 26, 52)

# Content types with a dedicated feature column, as they appear in the playback log.
CONTENT_TYPES = (
    "wakeup",
    "course",
    "sleepcast",
    "meditation",
    "wind down",
    "sleep music",
    "mindful activity",
    "soundscape",
    "workout",
    "focus music",
)

# Wall-clock hours in each daypart.
DAYPARTS = {
    "latenight": (22, 23, 0, 1, 2, 3),
    "earlymorning": (4, 5, 6, 7, 8),
    "latemorning": (9, 10, 11),
    "afternoon": (12, 13, 14, 15, 16),
    "evening": (17, 18, 19, 20, 21),
}

# Maps each app event count column to its lowercase event type.
APP_EVENT_TYPES = {
    "app_starts": "app start",
    "email_opens": "email opens",
    "email_clicks": "email clicks",
    "button_clickthroughs": "button clickthrough",
    "subscription_amended": "subscription amended",
    "survey_starts": "survey start",
}

# Substrings that identify a screen or tab view when they appear in this order in the event type.
SCREEN_WORDS = ("viewed", "screenview")
TAB_WORDS = ("viewed", "tab", "screenview")

# Maps each message event count column to its exact event name.
MESSAGE_EVENT_NAMES = {
    "emails_received": "users_messages_email_delivery",
    "emails_opened": "users_messages_email_open",
    "emails_clicked": "users_messages_email_click",
    "emails_unsubscribed": "users_messages_email_unsubscribe",
    "pushnotifications_received": "users_messages_pushnotification_send",
    "pushnotifications_opened": "users_messages_pushnotification_open",
}

# Column names for subscription dates and feature table anchor dates.
SIGNUP = "signup_date"
TRIAL_START = "free_trial_start_date"
TRIAL_END = "free_trial_end_date"
PAID_START = "paid_subscription_start_date"
PAID_END = "paid_subscription_end_date"
SUBSCRIPTION_DATES = (TRIAL_START, TRIAL_END, PAID_START, PAID_END)
SNAPSHOT = "snapshot_date"
