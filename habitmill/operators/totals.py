"""Exact per-group measures, using multi-stage aggregation to tolerate hot keys.

With several ``count(DISTINCT ...)`` expressions in one aggregate, Spark replicates every row once
per count, and each copy carries buffers for all the sums. This module aggregates sums and distinct
values in separate, narrow branches and combines them once both are reduced to small counters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from habitmill.functions.expressions import quoted
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import USER
from habitmill.operators import skew

ROUTE = "route"


def _merge_definitions(definitions: Iterable[tuple[str, str]]) -> dict[str, str]:
    merged: dict[str, str] = {}
    for name, sql in definitions:
        if merged.setdefault(name, sql) != sql:
            raise ValueError(f"two measures define the total {name} differently")
    return merged


def sum_definitions(measures: Measures) -> dict[str, str]:
    """Map each sum required by ``measures`` to the SQL for a row's contribution."""
    return _merge_definitions(
        item for measure in measures for item in measure.sums.items()
    )


def distinct_definitions(measures: Measures) -> dict[str, str]:
    """Map each distinct count required by ``measures`` to the SQL for the value to count."""
    return _merge_definitions(
        item for measure in measures for item in measure.values.items()
    )


def sum_aggregates(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def count_aggregates(columns: Iterable[str]) -> list[Column]:
    """Return a count aggregate for each column. Values must already be deduplicated."""
    return [expr(f"count({name}) AS {name}") for name in columns]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def project_contributions(
    df: DataFrame, keep_cols: Sequence[str], measures: Measures
) -> DataFrame:
    """Project log rows to ``keep_cols`` plus the input to each sum and distinct count."""
    definitions = sum_definitions(measures) | distinct_definitions(measures)
    return df.selectExpr(
        *keep_cols, *(f"{sql} AS {name}" for name, sql in definitions.items())
    )


def _distinct_count_groups(measures: Measures) -> list[list[str]]:
    """Return the distinct-count columns of each measure family. A family shares one grouping."""
    families = defaultdict(dict)
    for measure in measures:
        if measure.values:
            families[measure.family or measure.name].update(measure.values)
    return [list(distinct_defs) for distinct_defs in families.values()]


def group_by_distinct_values(
    contributions: DataFrame, keys: Sequence[str], measures: Measures
) -> GroupedData:
    """Group by ``keys`` with one grouping set per family, leaving other families' columns null."""
    families = _distinct_count_groups(measures)
    columns = [*keys, *distinct_definitions(measures)]
    if len(families) == 1:
        return contributions.groupBy(*columns)
    return contributions.groupingSets(
        [[*keys, *value_cols] for value_cols in families], *columns
    )


def split_contributions(
    contributions: DataFrame, keep_cols: Sequence[str], measures: Measures
) -> DataFrame:
    """Explode each contribution into one row for its sums and one for each family's value.

    This lets sums and distinct counts share a single scan when ``contributions`` is expensive to
    recompute. The row with the sums has ``route`` 0.
    """
    families = dict(enumerate(_distinct_count_groups(measures), start=1))
    route_by_col = dict.fromkeys(sum_definitions(measures), 0)
    route_by_col |= {name: route for route, names in families.items() for name in names}
    not_null_conditions = (
        f"{name} IS NOT NULL" for name in distinct_definitions(measures)
    )
    return (
        contributions.selectExpr(
            "*", f"explode(sequence(0, {len(families)})) AS {ROUTE}"
        )
        .selectExpr(
            *keep_cols,
            ROUTE,
            *(
                f"if({ROUTE} = {route}, {c}, NULL) AS {c}"
                for c, route in route_by_col.items()
            ),
        )
        .filter(" OR ".join([f"{ROUTE} = 0", *not_null_conditions]))
    )


def aggregate_per_user_value(
    contributions: DataFrame,
    column: str,
    agg_func: skew.Merge,
    measures: Measures,
    tasks: int | None,
) -> list[DataFrame]:
    """Aggregate ``column`` per user and value, returning DataFrames with disjoint sets of users.

    A row whose values are all null only indicates that its user has contributions.

    Args:
        tasks: If set, non-skewed users are repartitioned by user into this many partitions and
            aggregated there. Only hot users are shuffled by value; detecting them triggers a job.
    """
    agg_expr = agg_func(col(column)).alias(column)
    if not tasks or len(_distinct_count_groups(measures)) == 1:
        return [group_by_distinct_values(contributions, [USER], measures).agg(agg_expr)]
    dfs = []
    if hot_users := skew.busy_users(contributions):
        is_hot_user = col(USER).isin(hot_users)
        dfs.append(
            group_by_distinct_values(
                contributions.filter(is_hot_user), [USER], measures
            ).agg(agg_expr)
        )
        contributions = contributions.filter(~is_hot_user | col(USER).isNull())
    exploded_df = split_contributions(
        skew.spread(contributions, tasks, USER), [USER, column], measures
    )
    return [
        *dfs,
        exploded_df.groupBy(USER, *distinct_definitions(measures)).agg(agg_expr),
    ]


def partial_aggregate(
    contributions: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Pre-aggregate each key to one row of sums and one row per distinct value."""
    return compact_contributions(
        split_contributions(contributions, keys, measures), keys, measures
    )


def aggregate_single_pass(
    contributions: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute the same result as ``total`` with a single scan of ``contributions``."""
    grouped = partial_aggregate(contributions, keys, measures).groupBy(*keys)
    return grouped.agg(
        *sum_aggregates(sum_definitions(measures)),
        *count_aggregates(distinct_definitions(measures)),
    )


def compact_contributions(
    contributions: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge contributions with identical ``keys`` and values, without affecting any measure."""
    columns = [*keys, *distinct_definitions(measures)]
    sum_defs = sum_definitions(measures)
    return (
        contributions.groupBy(*columns).agg(*sum_aggregates(sum_defs))
        if sum_defs
        else contributions.select(columns).distinct()
    )


def merge_partial_totals(
    partial_totals: DataFrame, keys: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Sum partial totals per key. Each distinct value must be counted in only one row per key."""
    return partial_totals.groupBy(*keys).agg(
        *sum_aggregates([*sum_definitions(measures), *distinct_definitions(measures)])
    )


def total(
    contributions: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate contributions into one row of totals per key."""
    sum_defs = sum_definitions(measures)
    distinct_defs = distinct_definitions(measures)
    if not distinct_defs:
        return merge_partial_totals(contributions, keys, measures)
    if len(_distinct_count_groups(measures)) == 1:
        return (
            compact_contributions(contributions, keys, measures)
            .groupBy(*keys)
            .agg(*sum_aggregates(sum_defs), *count_aggregates(distinct_defs))
        )
    indicators = (f"if({name} IS NULL, 0, 1) AS {name}" for name in distinct_defs)
    partial_dfs = [
        group_by_distinct_values(contributions, keys, measures)
        .count()
        .selectExpr(*keys, *indicators)
    ]
    if sum_defs:
        partial_dfs.append(contributions.select(*keys, *sum_defs))
    return merge_partial_totals(union_by_name(partial_dfs), keys, measures)


def scale_totals(
    totals_df: DataFrame, multiplier: str, measures: Measures
) -> DataFrame:
    """Scale the sums as if each log row occurred ``multiplier`` times, leaving distinct counts."""
    sum_defs = sum_definitions(measures)
    columns = map(quoted, totals_df.columns)
    return totals_df.selectExpr(
        *(f"{c} * {multiplier} AS {c}" if c in sum_defs else c for c in columns)
    )


def finalise_measures(
    totals_df: DataFrame, keep_cols: Sequence[str], measures: Measures
) -> DataFrame:
    """Apply each measure's formula to the totals. ``keep_cols`` accepts SQL expressions."""
    return totals_df.selectExpr(
        *keep_cols, *(f"{m.formula} AS {quoted(m.name)}" for m in measures)
    )


def summarise(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Aggregate log rows into one row of ``measures`` per combination of ``keys``."""
    return finalise_measures(
        total(project_contributions(df, keys, measures), keys, measures), keys, measures
    )
