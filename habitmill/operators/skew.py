"""Partition sizing and data skew mitigation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from habitmill.functions.vocabulary import USER
from habitmill.sinks.folders import get_file_size

SHARDS = 1024
# A compressed log expands about 50x in a hash table with one entry per value per row.
INPUT_BYTES_PER_TASK = 4 << 20
MAX_TASKS = 16_384
# The spans of this many subscriptions roughly fill Spark's default 10 MB broadcast threshold.
MAX_BROADCAST_ROWS = 30_000
BUSY_USER_ROWS = 50_000
_MAX_BUSY_USERS = 1000
_SHARE_COUNTED = 0.02
_FILES_MEASURED = 64

Merge = Callable[[Column], Column]


def task_count(spark: SparkSession, estimate: float) -> int | None:
    """Round a task estimate up, capped at ``MAX_TASKS``; return ``None`` if one per core suffices."""
    return (
        min(ceil(estimate), MAX_TASKS)
        if estimate > spark.sparkContext.defaultParallelism
        else None
    )


def estimate_tasks(rows: DataFrame, *joined_dfs: DataFrame) -> int | None:
    """Estimate the ``task_count`` for a log and its ``joined_dfs`` from sampled input file sizes."""
    spark = rows.sparkSession
    files = sorted({file for df in (rows, *joined_dfs) for file in df.inputFiles()})
    sampled_files = files[:: len(files) // _FILES_MEASURED + 1]
    estimated_bytes = sum(
        get_file_size(spark, unquote(file)) * len(files) / len(sampled_files)
        for file in sampled_files
    )
    return task_count(spark, estimated_bytes / INPUT_BYTES_PER_TASK)


def estimate_join_tasks(log_df: DataFrame, table: DataFrame) -> int | None:
    """Estimate the task count for joining ``log_df`` to ``table``; ``None`` if either is small.

    Spark decides whether to broadcast the table from its compressed file size, but the hash table
    can be 30x larger. If the log is large, this therefore triggers a job to count the table's rows.
    """
    tasks = estimate_tasks(log_df, table)
    return tasks if tasks and table.count() > MAX_BROADCAST_ROWS else None


def spread(rows: DataFrame, tasks: int | None, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys``, so that groupings that include them need no further shuffle.

    Adaptive query execution sizes partitions by their compressed input and ignores downstream
    expansion. Pass ``tasks`` to override it with an explicit partition count.
    """
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def busy_users(rows: DataFrame) -> list[str]:
    """Return the hot users that would skew a partition, estimated from a sample. Triggers a job."""
    sample_counts = (
        rows.select(USER).dropna().sample(_SHARE_COUNTED, seed=0).groupBy(USER).count()
    )
    hot_users = sample_counts.filter(col("count") > BUSY_USER_ROWS * _SHARE_COUNTED)
    return [user for user, _ in hot_users.orderBy(desc("count")).take(_MAX_BUSY_USERS)]


def with_group_totals(
    rows: DataFrame, key: str, salt_col: str, totals: Mapping[str, tuple[Merge, Column]]
) -> DataFrame:
    """Add columns with aggregates over all rows that share the same non-null ``key``.

    A window over the key would send an entire group to one task. Instead, each group is salted
    into shards by ``salt_col``, and the window only processes the shard subtotals.

    Args:
        totals: Maps each new column to an aggregate function and its input column. The function
            must be able to merge its own partial results, like ``F.sum`` or ``F.min``.
    """
    salted_df = rows.withColumn("shard", pmod(xxhash64(salt_col), lit(SHARDS)))
    subtotals = salted_df.groupBy(key, "shard").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    group_window = Window.partitionBy(key)
    group_totals = subtotals.withColumns(
        {
            name: agg_func(col(name)).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted_df.join(group_totals, [key, "shard"]).drop("shard")


def repartition_by_date(rows: DataFrame, day: str) -> DataFrame:
    """Arrange per-user rows for a write that is partitioned by ``day``.

    Tasks get equal ranges of date and user: a small date makes one file, and the date of a large
    campaign is shared among many tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return rows.repartitionByRange(tasks, day, USER)
