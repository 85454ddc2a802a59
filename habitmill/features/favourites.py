"""Each user's favourite value of a playback column, ranked by recency, play time or play count.

Null is treated as a regular value and can rank first. Ties are broken by the smallest value, nulls
last, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, grouping, lit, when

from habitmill.functions.columns import has_user, is_long_play
from habitmill.functions.dates import DateLike, DateRange, as_date
from habitmill.functions.expressions import quoted
from habitmill.functions.vocabulary import SNAPSHOT, USER

PROFILE_COLUMNS = ("content_type", "content_id", "playlist_id", "device_id")


@dataclass(frozen=True)
class Ranking:
    """A ranking rule that selects the ``eligible`` value with the highest ``score``."""

    prefix: str
    score: str
    eligible: str = "true"

    def winner(self, column: str, condition: str = "true") -> Column:
        """Return an aggregate that picks the top ``column`` value from ``ranking_aggregates`` rows."""
        value = quoted(column)
        sort_key = f"struct({self.score} IS NULL, -{self.score}, {value} IS NULL, {value} AS value)"
        top_value = f"min(if({condition} AND {self.eligible}, {sort_key}, NULL)).value"
        return expr(top_value).alias(self.prefix + column)


MOST_RECENT = Ranking("most_recent_", "unix_date(last_long_play)", "long_plays > 0")
MOST_PLAYED = Ranking("most_playback_", "total_ms")
MOST_FREQUENT = Ranking("most_freq_", "long_plays", "long_plays > 0")
RANKINGS = (MOST_RECENT, MOST_PLAYED, MOST_FREQUENT)


def ranking_aggregates() -> list[Column]:
    """Return the playback aggregates used for ranking, to be computed per user and value."""
    return [
        F.sum("playback_ms").alias("total_ms"),
        count_if(is_long_play()).alias("long_plays"),
        F.max(when(is_long_play(), col("dt"))).alias("last_long_play"),
    ]


def favourites(
    playback: DataFrame,
    snapshot_date: DateLike,
    horizon_days: int,
    columns: Sequence[str] = PROFILE_COLUMNS,
    rankings: Sequence[Ranking] = RANKINGS,
) -> DataFrame:
    """Return one row of favourites per user with plays 1 to H days before the snapshot date.

    There is one output column per ranking and input column. All columns are scored in one scan,
    and top values are selected with map-side partial aggregation, so no user's plays or values
    are ever sorted in a single task.
    """
    recent_plays = playback.filter(
        has_user() & DateRange.before(snapshot_date, horizon_days).covers("dt")
    )
    scores = recent_plays.groupingSets(
        [[USER, column] for column in columns], USER, *columns
    ).agg(
        *ranking_aggregates(),
        *(
            (grouping(column) == 0).alias(f"scores_{i}")
            for i, column in enumerate(columns)
        ),
    )
    top_values = (
        ranking.winner(column, f"scores_{i}")
        for i, column in enumerate(columns)
        for ranking in rankings
    )
    return scores.groupBy(USER).agg(
        lit(as_date(snapshot_date)).alias(SNAPSHOT), *top_values
    )


def most_recent_value(
    playback: DataFrame, column: str, snapshot_date: DateLike, horizon_days: int
) -> DataFrame:
    """Compute ``most_recent_<column>``: the value on the latest day with a long play."""
    long_plays = playback.filter(is_long_play())
    return favourites(long_plays, snapshot_date, horizon_days, [column], [MOST_RECENT])


def most_played_value(
    playback: DataFrame, column: str, snapshot_date: DateLike, horizon_days: int
) -> DataFrame:
    """Compute ``most_playback_<column>``: the value with the most play time, short plays included."""
    return favourites(playback, snapshot_date, horizon_days, [column], [MOST_PLAYED])


def most_frequent_value(
    playback: DataFrame, column: str, snapshot_date: DateLike, horizon_days: int
) -> DataFrame:
    """Compute ``most_freq_<column>``: the value with the most long plays."""
    long_plays = playback.filter(is_long_play())
    return favourites(
        long_plays, snapshot_date, horizon_days, [column], [MOST_FREQUENT]
    )
