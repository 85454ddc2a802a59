"""Merge-on-read upserts on Parquet, whose cost scales with the change set rather than the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from habitmill.functions.expressions import is_in, quoted
from habitmill.sinks.tables import Store, Table, parse_partition_values

BATCH = "batch_id"
MAX_OPEN_BATCHES = 64


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH, lit(batch_id).cast("int"))


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each upsert atomically adds one partition to ``<name>_changes``. For each key, the row with the
    highest batch ID is current. The view ``<name>`` exposes only the current rows and hides the
    writer's internal columns, which are prefixed with an underscore. Batches are compacted into
    ``<name>_compacted`` every ``MAX_OPEN_BATCHES`` upserts, which bounds the number of batches a
    read or write has to scan. Concurrent writers are not supported.

    Args:
        sorted_by: A non-null, low-cardinality key column, such as a date. Files are sorted by this
            column to enable data skipping on lookups.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], sorted_by: str | None = None
    ):
        self.spark = store.spark
        self.name = store.table(name).name
        self.keys = list(keys)
        self.sorted_by = sorted_by
        self._changes = store.table(f"{name}_changes")
        self._compacted = store.table(f"{name}_compacted")

    def exists(self) -> bool:
        return self._changes.exists()

    def latest_batch(self) -> int:
        """Return the ID of the latest non-empty batch, or -1 if there is none."""
        return max(_partitions_by_batch_id(self._changes), default=-1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        if not self.exists():
            raise LookupError(f"nothing has been written to {self.name} yet")
        return self.spark.sql(self._shown_rows())

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df``, including internal columns.

        Args:
            keys_df: The values to look up. Its columns must be a subset of the key columns.
            before: Read only batches with a lower ID, so that a replay sees the same state.
        """
        return self.newest(self.versions(keys_df, before))

    def versions(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``lookup``, but return every stored version of each key with its ``batch_id``."""
        predicate = "true" if before is None else f"{BATCH} < {before}"
        if self.sorted_by in keys_df.columns:
            values = [
                value
                for (value,) in keys_df.select(self.sorted_by).distinct().collect()
            ]
            predicate += f" AND {is_in(quoted(self.sorted_by), values)}"
        versions_df = self.spark.sql(self._stored_rows(predicate))
        if keys_df.columns == [self.sorted_by]:
            return versions_df
        return versions_df.join(keys_df, keys_df.columns, "left_semi")

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate ``versions_df`` by key, keeping the row with the highest batch ID."""
        window = Window.partitionBy(*map(quoted, self.keys)).orderBy(desc(BATCH))
        ranked_df = versions_df.withColumn("recency_rank", row_number().over(window))
        return ranked_df.filter("recency_rank = 1").drop(BATCH, "recency_rank")

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a batch. They are available only until it is compacted."""
        return self._changes.read().filter(col(BATCH) == batch_id).drop(BATCH)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update the rows of ``changes_df``, which must have at most one row per key.

        Args:
            batch_id: Defaults to the next ID. Streaming queries pass their own, so that a batch
                replayed after a failure overwrites the earlier attempt.
        """
        open_batches = _partitions_by_batch_id(self._changes)
        latest_id = max(open_batches, default=-1)
        if batch_id is None:
            batch_id = latest_id + 1
        elif batch_id < latest_id:
            raise ValueError(
                f"{self.name} is at batch {latest_id} and can't go back to {batch_id}; "
                "a stream that starts afresh needs a new table"
            )
        elif batch_id > 0 and not self.exists():
            raise ValueError(
                f"{self.name} is not in the catalog, but its stream is at batch {batch_id}; "
                "recover the table, or start the stream in a new store"
            )
        if self.sorted_by:
            changes_df = changes_df.sortWithinPartitions(self.sorted_by)
        self._changes.replace(with_batch_id(changes_df, batch_id), BATCH, [batch_id])
        if len(open_batches) >= MAX_OPEN_BATCHES:
            self.compact()
        elif not self.spark.catalog.tableExists(self.name):
            self._declare_view()

    def compact(self) -> None:
        """Compact earlier batches into one and drop their partitions from the catalog.

        This rewrites every key. The latest batch is excluded because it may still be replayed.
        """
        cutoff_id = self.latest_batch() - 1
        if cutoff_id > max(_partitions_by_batch_id(self._compacted), default=-1):
            snapshot_df = self.spark.sql(
                self._current_rows(among=f"{BATCH} <= {cutoff_id}")
            )
            if self.sorted_by:
                rebalanced_df = snapshot_df.hint("rebalance", self.sorted_by)
                snapshot_df = rebalanced_df.sortWithinPartitions(self.sorted_by)
            self._compacted.replace(
                with_batch_id(snapshot_df, cutoff_id), BATCH, [cutoff_id]
            )
            self._declare_view()
        for table, max_id in (
            (self._changes, cutoff_id),
            (self._compacted, cutoff_id - 1),
        ):
            table.retire(
                name
                for batch_id, name in _partitions_by_batch_id(table).items()
                if batch_id <= max_id
            )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by replay or compaction, for a retention job to expire."""
        return [
            *self._changes.superseded_folders(),
            *self._compacted.superseded_folders(),
        ]

    def _declare_view(self) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {self._shown_rows()}")

    def _shown_rows(self) -> str:
        columns = self.spark.table(self._changes.name).drop(BATCH).columns
        public_columns = ", ".join(
            quoted(name) for name in columns if not name.startswith("_")
        )
        return f"SELECT {public_columns} FROM ({self._current_rows()})"

    def _stored_rows(self, among: str) -> str:
        """Build SQL for all versions matching ``among``. It remains valid after a compaction."""
        if not self._compacted.exists():
            self._compacted.create(self.spark.table(self._changes.name).schema, BATCH)
        base_id = max(_partitions_by_batch_id(self._compacted), default=-1)
        return f"""
            SELECT * FROM {self._changes.name} WHERE {BATCH} > {base_id} AND {among}
            UNION ALL SELECT * FROM {self._compacted.name} WHERE {BATCH} >= {base_id} AND {among}"""

    def _current_rows(self, among: str = "true") -> str:
        """Build SQL that selects the latest row for each key."""
        versions_sql = self._stored_rows(among)
        window_sql = (
            f"PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY {BATCH} DESC"
        )
        return f"""
            SELECT * EXCEPT ({BATCH}, recency_rank)
            FROM (SELECT *, row_number() OVER ({window_sql}) AS recency_rank FROM ({versions_sql}))
            WHERE recency_rank = 1"""


def _partitions_by_batch_id(table: Table) -> dict[int, str]:
    return {
        int(parse_partition_values(name)[BATCH]): name for name in table.partitions()
    }
