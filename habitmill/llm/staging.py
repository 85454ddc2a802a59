"""Helpers for materializing intermediate results and sizing shuffles and broadcasts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from habitmill.runtime import scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_THRESHOLD_BYTES = 10 << 20


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each write's shuffle files as soon as the write completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage and read it back, truncating its lineage.

    Losing an executor then requires recomputing at most the current step, and executor disks hold
    only that step's shuffle files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, size_bytes: int, threshold_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the threshold; otherwise allow a shuffle."""
    return broadcast(df) if size_bytes <= threshold_bytes else df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def required_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))
