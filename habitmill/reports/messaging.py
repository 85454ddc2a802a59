"""Response rates for emails and push notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
)

from habitmill.features import signals as S
from habitmill.functions.vocabulary import USER
from habitmill.sources.logs import Logs

# The (received, opened) signals for each channel.
CHANNELS = {
    "email": (S.message_signal("emails_received"), S.message_signal("emails_opened")),
    "push": (
        S.message_signal("pushnotifications_received"),
        S.message_signal("pushnotifications_opened"),
    ),
}


def message_response(
    logs: Logs, response_days: int = 2, lookback_days: int = 28
) -> DataFrame:
    """Count contacts followed by an open, and by a play, per week and channel.

    A contact is a distinct (user, day, channel), regardless of how many messages were sent. A
    response must occur on the same day or within ``response_days``. ``was_active`` indicates
    whether the user played in the preceding ``lookback_days``. Uses a single window pass over each
    user's days, with no joins.
    """
    user_window = Window.partitionBy(USER).orderBy("day_number")

    def has_signal(signal: S.Signal, start_offset: int, end_offset: int) -> Column:
        return (
            count(signal.name).over(user_window.rangeBetween(start_offset, end_offset))
            > 0
        )

    signals = [S.PLAY_DAYS, *(signal for pair in CHANNELS.values() for signal in pair)]
    channel_structs = (
        struct(
            lit(channel).alias("channel"),
            col(received.name).isNotNull().alias("contacted"),
            has_signal(opened, 0, response_days).alias("opened"),
        )
        for channel, (received, opened) in CHANNELS.items()
    )
    return (
        S.aggregate_daily_signals(logs, signals)
        .withColumn("day_number", unix_date(S.DAY))
        .select(
            trunc(S.DAY, "week").alias("week_start"),
            has_signal(S.PLAY_DAYS, -lookback_days, -1).alias("was_active"),
            has_signal(S.PLAY_DAYS, 0, response_days).alias("played"),
            array(*channel_structs).alias("channels"),
        )
        .select("*", inline("channels"))
        .filter("contacted")
        .groupBy("week_start", "channel", "was_active")
        .agg(
            count("*").alias("contacts"),
            count_if("opened").alias("opened"),
            count_if("played").alias("played"),
        )
        .selectExpr(
            "*", "opened / contacts AS open_rate", "played / contacts AS play_rate"
        )
    )
