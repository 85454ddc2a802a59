"""Spark runtime helpers for shared storage, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, on storage shared by all executors.

    Clusters configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="habitmill-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/habitmill/{unique_name(label)}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back.

    The result has no lineage, survives executor loss, and gives the optimiser size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Partitions on a lost executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
