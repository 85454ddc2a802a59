"""Ingest raw log deliveries into the tables that the feature jobs read."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_json, when

from habitmill.functions.vocabulary import USER
from habitmill.operators.reshape import create_literal_df
from habitmill.operators.totals import union_by_name
from habitmill.runtime import run_in_parallel
from habitmill.sinks.tables import Store, Table, parse_partition_values
from habitmill.sources.logs import Logs
from habitmill.sources.schemas import (
    LOG_SCHEMAS,
    SUBSCRIPTIONS,
    LogSchema,
    conform_to_schema,
)

REJECTED_TABLE = "rejected_rows"
LOADED_TABLE = "loaded_deliveries"
DELIVERY = "delivery"


def rejection_reason(log_schema: LogSchema) -> Column:
    """Return the reason a row is unusable for any feature, or null if it is valid.

    A subscription without a signup date is kept, since its paid end date still anchors features.
    """
    reason = when(col(USER).isNull(), "missing_user")
    if log_schema is SUBSCRIPTIONS:
        return reason
    return reason.when(col(log_schema.day_column).isNull(), "missing_day")


def load_sources(
    logs: Logs,
    store: Store,
    delivery: int,
    names: Collection[str] = tuple(LOG_SCHEMAS),
    replace: Collection[str] = (),
) -> Logs:
    """Load a delivery's valid rows into the log tables and its invalid rows into ``rejected_rows``.

    All schemas are validated before any write. Activity logs are partitioned by the date column
    that features filter on and then by delivery, so late-arriving rows overwrite nothing.
    Loading is idempotent: a completed delivery is skipped, and an interrupted one is finished.
    Rejected rows are stored as JSON with their raw values.

    Args:
        delivery: A unique ID for this delivery of these logs.
        names: The logs included in the delivery.
        replace: Logs delivered as full snapshots of each date, or of the whole table for
            subscriptions. The corresponding partitions from other deliveries are dropped.

    Returns the stored logs.
    """
    logs.check(names)
    loaded_table = store.table(LOADED_TABLE)
    completed_loads = (
        loaded_table.read().filter(col(DELIVERY) == delivery).collect()
        if loaded_table.exists()
        else []
    )
    pending_schemas = [
        LOG_SCHEMAS[name]
        for name in names
        if name not in {row.source for row in completed_loads}
    ]
    if pending_schemas:
        writes = [
            partial(_write_valid_rows, logs, log_schema, store, delivery, replace)
            for log_schema in pending_schemas
        ]
        writes.append(
            partial(_write_rejected_rows, logs, pending_schemas, store, delivery)
        )
        run_in_parallel(store.spark, lambda write: write(), writes)
        load_records = [
            {"source": log_schema.name, DELIVERY: delivery}
            for log_schema in pending_schemas
        ]
        loaded_table.append(create_literal_df(store.spark, load_records))
    return read_stored_logs(store)


def read_stored_logs(store: Store) -> Logs:
    """Read the logs that ``load_sources`` wrote to ``store``, including the ``delivery`` column."""
    return Logs(lambda name: store.table(name).read())


def build_load_report(store: Store) -> DataFrame:
    """Count stored valid rows, rejected rows and distinct users per source and date."""
    valid_dfs = (
        store.table(name)
        .read()
        .select(
            lit(name).alias("source"),
            col(log_schema.day_column).alias("log_date"),
            USER,
        )
        for name, log_schema in LOG_SCHEMAS.items()
        if store.table(name).exists()
    )
    rejected_df = (
        store.table(REJECTED_TABLE).read().select("source", "log_date", "reason")
    )
    return (
        union_by_name([*valid_dfs, rejected_df])
        .groupBy("source", "log_date")
        .agg(
            count(USER).alias("kept_rows"),
            count("reason").alias("rejected_rows"),
            count_distinct(USER).alias("user_count"),
        )
    )


def _write_valid_rows(
    logs: Logs,
    log_schema: LogSchema,
    store: Store,
    delivery: int,
    replace: Collection[str],
) -> None:
    table = store.table(log_schema.name)
    date_columns = [] if log_schema is SUBSCRIPTIONS else [log_schema.day_column]
    valid_df = logs[log_schema.name].filter(rejection_reason(log_schema).isNull())
    # Rebalance by date to avoid small files. Adaptive query execution splits skewed partitions.
    rebalanced_df = valid_df.hint("rebalance", *date_columns).withColumn(
        DELIVERY, lit(delivery)
    )
    table.replace(rebalanced_df, [*date_columns, DELIVERY])
    if log_schema.name in replace:
        _drop_superseded_deliveries(table, log_schema, delivery)


def _drop_superseded_deliveries(
    table: Table, log_schema: LogSchema, delivery: int
) -> None:
    """Drop other deliveries' partitions for the dates present in ``delivery``."""
    delivery_partitions = table.partitions(**{DELIVERY: delivery})
    date_by_partition = {
        name: parse_partition_values(name).get(log_schema.day_column)
        for name in table.partitions()
    }
    covered_dates = {date_by_partition[name] for name in delivery_partitions}
    table.retire(
        name
        for name, day in date_by_partition.items()
        if day in covered_dates and name not in delivery_partitions
    )


def _write_rejected_rows(
    logs: Logs, log_schemas: Collection[LogSchema], store: Store, delivery: int
) -> None:
    rejected_df = union_by_name(
        _select_rejected_rows(logs.delivered(log_schema.name), log_schema)
        for log_schema in log_schemas
    )
    output_df = rejected_df.withColumn(DELIVERY, lit(delivery))
    store.table(REJECTED_TABLE).replace(output_df, ["source", DELIVERY])


def _select_rejected_rows(raw_df: DataFrame, log_schema: LogSchema) -> DataFrame:
    df = conform_to_schema(
        raw_df.withColumn("delivered_row", to_json(struct("*"))), log_schema
    )
    return df.filter(rejection_reason(log_schema).isNotNull()).select(
        lit(log_schema.name).alias("source"),
        col(log_schema.day_column).alias("log_date"),
        rejection_reason(log_schema).alias("reason"),
        "delivered_row",
    )
