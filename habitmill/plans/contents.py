"""Inspection of stored feature tables with different columns through a common schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from habitmill.functions.dates import DateLike
from habitmill.functions.expressions import literal
from habitmill.functions.vocabulary import USER
from habitmill.operators.reshape import cell_array, feature_names, melt
from habitmill.operators.totals import union_by_name
from habitmill.plans.feature_tables import FeatureTable
from habitmill.sinks.tables import Store


def read_stored_cells(store: Store, tables: Sequence[FeatureTable]) -> DataFrame:
    """Unpivot stored tables into rows of table name, user, anchor date, ``feature`` and ``value``."""
    return union_by_name(
        melt(store.table(table.name).read(), [USER, table.anchor]).selectExpr(
            f"{literal(table.name)} AS table_name",
            USER,
            f"{table.anchor} AS anchor_date",
            "feature",
            "value",
        )
        for table in tables
    )


def build_run_report(
    store: Store, tables: Sequence[FeatureTable], run_date: DateLike
) -> DataFrame:
    """Return one row of statistics per table for the anchor date due, even if it has no data."""
    dfs = []
    for table in tables:
        due_date = literal(table.due_on(run_date))
        stored_df = (
            store.table(table.name).read().filter(f"{table.anchor} = {due_date}")
        )
        metadata_exprs = [
            f"{literal(table.name)} AS table_name",
            f"{due_date} AS anchor_date",
            f"{len(stored_df.columns)} AS column_count",
        ]
        cells = cell_array(feature_names(stored_df, [USER, table.anchor])).alias(
            "cells"
        )
        user_stats = stored_df.select(USER, cells).selectExpr(
            *metadata_exprs,
            USER,
            "size(filter(cells, cell -> cell != 0)) AS nonzero",
            "aggregate(cells, 0D, (total, cell) -> total + coalesce(cell, 0D)) AS total",
        )
        dfs += [
            user_stats,
            store.spark.range(1, numPartitions=1).selectExpr(*metadata_exprs),
        ]
    return (
        union_by_name(dfs)
        .groupBy("table_name", "anchor_date", "column_count")
        .agg(
            expr("count(nonzero) AS row_count"),
            expr(f"count(DISTINCT {USER}) AS user_count"),
            expr("coalesce(sum(nonzero), 0) AS nonzero_cells"),
            expr("coalesce(sum(total), 0) AS cell_total"),
        )
    )
