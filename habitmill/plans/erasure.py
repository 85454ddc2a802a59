"""Apply right-to-erasure requests to stored tables and produce an audit receipt."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, translate, trim

from habitmill.functions.vocabulary import USER
from habitmill.operators.totals import union_by_name
from habitmill.runtime import cached, run_in_parallel, materialise
from habitmill.sinks.tables import Store, Table, parse_partition_values

ERASURE = "erasure"
PLANS_TABLE = "erasure_plans"
RECEIPTS_TABLE = "erasure_receipts"
FILES_TABLE = "files_to_remove"
BROADCAST_IDS = 500_000
_KEYS = ["table_name", "row_date"]
_REQUEST = "_requested_id"


@dataclass(frozen=True)
class PersonalTable:
    """A stored table with personal data, and the names of its date and user ID columns."""

    name: str
    day_column: str
    user_column: str = USER


def erase_users(
    requests: DataFrame, store: Store, tables: Sequence[PersonalTable], erasure: int
) -> DataFrame:
    """Delete all rows for the user IDs in the single-column ``requests`` and return the receipt.

    ID matching ignores ASCII case and surrounding spaces; blank IDs match nothing. Only partitions
    with matching rows are rewritten. No files are physically deleted: ``files_to_remove`` lists the
    files the tables no longer reference, and the erasure is complete once those are removed.

    Matching rows are counted before any table is modified. An interrupted run leaves every table
    readable, and rerunning with the same ``erasure`` ID finishes the work with the same receipt:
    ``erased_rows``, ``kept_rows`` and ``kept_users`` per table and date, with no user IDs.
    """
    ids = requests.select(_normalise_user_id(*requests.columns).alias(_REQUEST))
    with cached(ids.filter(col(_REQUEST) != "").distinct()) as ids:
        # Decide up front: Spark would only switch to a broadcast after starting full-table shuffles.
        should_broadcast = ids.count() <= BROADCAST_IDS
        return _erase(
            broadcast(ids) if should_broadcast else ids, store, tables, erasure
        )


def _erase(
    ids: DataFrame, store: Store, tables: Sequence[PersonalTable], erasure: int
) -> DataFrame:
    plans_table = store.table(PLANS_TABLE)
    receipts_table = store.table(RECEIPTS_TABLE)

    def write_partition(table: Table, df: DataFrame) -> None:
        table.replace(df.withColumn(ERASURE, lit(erasure)), ERASURE, [erasure])

    def read_partition(table: Table) -> DataFrame:
        return table.read().filter(col(ERASURE) == erasure).drop(ERASURE)

    if not plans_table.partitions(**{ERASURE: erasure}):
        joined_df = _read_stored_ids(store, tables).join(
            ids, _normalise_user_id(USER) == col(_REQUEST), "left"
        )
        write_partition(
            plans_table,
            joined_df.groupBy(*_KEYS).agg(count(_REQUEST).alias("erased_rows")),
        )

    run_in_parallel(
        store.spark,
        lambda t: _delete_user_rows(store.table(t.name), t.user_column, ids),
        tables,
    )

    files = [
        (table.name, path)
        for table in tables
        for path in store.table(table.name).superseded_files(writer_idle=True)
    ]
    files_df = store.spark.createDataFrame(files, "table_name string, path string")
    write_partition(store.table(FILES_TABLE), files_df)
    counts_df = (
        union_by_name(
            [
                read_partition(plans_table),
                _read_stored_ids(store, tables).groupBy(*_KEYS, USER).count(),
            ]
        )
        .groupBy(*_KEYS)
        .agg(
            expr("coalesce(sum(erased_rows), 0) AS erased_rows"),
            expr("coalesce(sum(count), 0) AS kept_rows"),
            expr(f"count({USER}) AS kept_users"),
        )
    )
    write_partition(receipts_table, counts_df)
    return read_partition(receipts_table)


def _normalise_user_id(user_column: str) -> Column:
    return translate(trim(user_column), ascii_uppercase, ascii_lowercase)


def _read_stored_ids(store: Store, tables: Sequence[PersonalTable]) -> DataFrame:
    """Return the table name, date and user ID of every stored row."""
    dfs = (
        store.table(table.name)
        .read()
        .select(
            lit(table.name), col(table.day_column).try_cast("date"), table.user_column
        )
        .toDF(*_KEYS, USER)
        for table in tables
    )
    return union_by_name(dfs)


def _delete_user_rows(table: Table, user_column: str, ids: DataFrame) -> None:
    df = table.read()
    partition_columns = table.partition_columns()
    user_match = _normalise_user_id(user_column) == col(_REQUEST)
    if not partition_columns:
        if not df.join(ids, user_match, "left_semi").isEmpty():
            table.replace_all(df.join(ids, user_match, "left_anti"))
        return

    # The aggregate has at most one row per partition.
    by_partition = df.join(ids, user_match, "left").groupBy(*partition_columns)
    counts_df = by_partition.agg(
        count(_REQUEST).alias("_erased"), count("*").alias("_rows")
    )
    affected_df = materialise(counts_df.filter("_erased > 0"), "affected_partitions")
    if affected_df.isEmpty():
        return
    partition_match = reduce(
        and_, (df[name].eqNullSafe(affected_df[name]) for name in partition_columns)
    )
    retained_df = df.join(affected_df, partition_match, "left_semi").join(
        ids, user_match, "left_anti"
    )
    table.replace(retained_df.hint("rebalance", *partition_columns), partition_columns)

    string_columns = (col(name).cast("string") for name in partition_columns)
    empty_partitions = set(
        map(
            tuple,
            affected_df.filter("_erased = _rows").select(*string_columns).collect(),
        )
    )
    table.retire(
        p
        for p in table.partitions()
        if tuple(parse_partition_values(p).values()) in empty_partitions
    )
