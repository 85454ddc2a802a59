"""Project user activity with a Markov chain whose state is the number of play days per week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
    zip_with,
)

from habitmill.functions.columns import has_user
from habitmill.functions.dates import DAYS_PER_WEEK, DateLike, DateRange
from habitmill.functions.expressions import literal
from habitmill.operators import calendars

STATES = range(DAYS_PER_WEEK + 1)


def weekly_transitions(
    playback: DataFrame, snapshot_date: DateLike, weeks: int = 52
) -> DataFrame:
    """Count week-to-week transitions from ``state`` play days to ``next_state`` play days.

    Each user is tracked from their first active week. The last week has a null ``next_state``.
    """
    date_range = DateRange.before(snapshot_date, DAYS_PER_WEEK * weeks)
    first_active_week = (
        f"int((instr({calendars.CALENDAR}, '1') - 1) div {DAYS_PER_WEEK})"
    )

    def count_play_days(week: str) -> Column:
        first_day = f"{literal(date_range.first)} + {DAYS_PER_WEEK} * ({week})"
        return calendars.count_active_days(
            calendars.slice_calendar(date_range, first_day, DAYS_PER_WEEK)
        )

    return (
        calendars.build_activity_calendars(
            playback.filter(has_user()), "dt", date_range
        )
        .selectExpr("*", f"explode(sequence({first_active_week}, {weeks - 1})) AS week")
        .groupBy(
            count_play_days("week").alias("state"),
            when(col("week") < weeks - 1, count_play_days("week + 1")).alias(
                "next_state"
            ),
        )
        .count()
    )


def activity_state_projection(
    playback: DataFrame,
    snapshot_date: DateLike,
    weeks_back: int = 52,
    weeks_ahead: int = 26,
) -> DataFrame:
    """Project the expected user count per state, from the last week to ``weeks_ahead`` weeks later.

    With only eight states, the whole chain fits in a single row and is iterated within that row.
    """

    def build_count_sql(condition: str) -> str:
        return f"double(coalesce(sum(if({condition}, count, 0)), 0))"

    def build_transition_row_sql(state: int) -> str:
        counts = (
            build_count_sql(f"state = {state} AND next_state = {target}")
            for target in STATES
        )
        return f"array({', '.join(counts)})"

    last_week_counts = (
        build_count_sql(f"state = {state} AND next_state IS NULL") for state in STATES
    )
    chain_df = weekly_transitions(playback, snapshot_date, weeks_back).selectExpr(
        f"array({', '.join(last_week_counts)}) AS users",
        f"array({', '.join(map(build_transition_row_sql, STATES))}) AS moves",
    )
    weekly_counts = aggregate(
        array_repeat(transform("moves", _transition_probabilities), weeks_ahead),
        array("users").cast("array<array<double>>"),
        lambda acc, matrix: array_append(
            acc, _advance_one_week(element_at(acc, -1), matrix)
        ),
    )
    return chain_df.select(
        posexplode(weekly_counts).alias("weeks_ahead", "users")
    ).select("weeks_ahead", posexplode("users").alias("play_days", "expected_users"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _transition_probabilities(moves: Column, state: Column) -> Column:
    """Normalise a state's transition counts. A state with no observed transitions is absorbing."""
    return transform(
        moves,
        lambda count, target: coalesce(
            try_divide(count, _array_sum(moves)), (target == state).cast("double")
        ),
    )


def _advance_one_week(user_counts: Column, matrix: Column) -> Column:
    """Multiply the per-state user counts by the transition matrix."""
    return transform(
        user_counts,
        lambda _, target: _array_sum(
            zip_with(user_counts, matrix, lambda n, row: n * row[target])
        ),
    )
