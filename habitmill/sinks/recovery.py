"""Re-register a store's tables in sessions without a persistent catalog.

Jobs never run recovery automatically: a folder alone can't distinguish a lost catalog entry from
an intentionally dropped table. Recovery is not needed with a metastore.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from habitmill.operators.totals import union_by_name
from habitmill.sinks.folders import entries, list_partition_folders
from habitmill.sinks.tables import Store, Table, parse_partition_values, list_revisions


def find_unregistered_tables(store: Store) -> list[Table]:
    """Return the tables that have a folder in the store but are missing from the catalog."""
    database_store = Store(store.spark, store.database)
    names = (
        name for name in entries(store.spark, store.location) if name.isidentifier()
    )
    tables = (database_store.table(name) for name in names if not name.startswith("_"))
    return [table for table in tables if not table.exists()]


def recover_tables(store: Store) -> Store:
    """Register each unregistered table that has data, as of its last successful write."""
    for table in find_unregistered_tables(store):
        nonempty_folders = list(
            takewhile(
                lambda path: entries(store.spark, path), table.candidate_folders()
            )
        )
        if nonempty_folders:
            _register_table(table, nonempty_folders[-1])
    return store


def _register_table(table: Table, folder: str) -> None:
    spark = table.spark
    revision_paths = (f"{folder}/{name}" for name in list_revisions(spark, folder))
    roots = [
        folder,
        *(root for root in revision_paths if "_SUCCESS" in entries(spark, root)),
    ]
    latest_roots = {
        partition: root
        for root in roots
        for partition in _discover_partitions(spark, root)
    }
    partitions_by_root: dict[str, list[str]] = {} if latest_roots else {roots[-1]: []}
    for partition, root in latest_roots.items():
        partitions_by_root.setdefault(root, []).append(partition)

    dfs = [
        df
        for root, names in partitions_by_root.items()
        if (df := _read_partitions(spark, root, names))
    ]
    if dfs:
        partition_columns = (
            list(parse_partition_values(min(latest_roots))) if latest_roots else []
        )
        table.create(
            union_by_name(dfs).schema,
            partition_columns,
            folder if latest_roots else roots[-1],
        )
        for root, partitions in partitions_by_root.items():
            table.point_at(root, partitions, stored=set())


def _discover_partitions(spark: SparkSession, root: str) -> list[str]:
    partitions, depth = [], 1
    while child_partitions := list_partition_folders(spark, root, depth):
        partitions, depth = child_partitions, depth + 1
    return partitions


def _read_partitions(
    spark: SparkSession, root: str, partitions: list[str]
) -> DataFrame | None:
    """Read the partitions, inferring partition column types. Return None if there are no files."""
    folders = [f"{root}/{partition}" for partition in partitions] or [root]
    try:
        return spark.read.options(mergeSchema=True, basePath=root).parquet(*folders)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
