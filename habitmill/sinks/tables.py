"""Catalog tables with append and partition overwrite operations.

Overwrites never delete files. New rows are written to a new *revision* directory, and the catalog
location is updated once the write completes. A failed write therefore leaves the table unchanged,
and a job that is reading the old rows can finish, even if it has to retry tasks.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import count
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from habitmill.functions.expressions import literal, is_in, quoted
from habitmill.runtime import materialise, scratch_path, unique_name
from habitmill.sinks.folders import entries, make_folder, list_partition_folders

REVISION_PREFIX = "revision-"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Self-describing formats, which allow files with old and new schemas to be mixed.
REPLACEABLE_FORMATS = ("parquet", "orc")

Columns = str | Sequence[str] | None


class TableSchemaError(ValueError):
    """Raised when a batch is incompatible with the target table. The table is left unchanged."""


class Table:
    """A table in the session catalog, created on first write if it does not exist.

    Concurrent writers are not supported.

    Args:
        name: The database-qualified table name.
        home: The default location for a new table. If it still contains files from a dropped
            table, a sibling directory with a numeric suffix is used instead.
    """

    def __init__(self, spark: SparkSession, name: str, home: str):
        self.spark = spark
        self.name = name
        self.home = home

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        if self.exists():
            self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def beside(self, suffix: str) -> Table:
        """Return the table in the same database with ``suffix`` appended to this table's name."""
        name = (
            f"{self.name[:-1]}{suffix}`"
            if self.name.endswith("`")
            else self.name + suffix
        )
        return Table(self.spark, name, self.home + suffix)

    @property
    def folder(self) -> str:
        """The root directory of the table's data files and revisions."""
        return re.sub(rf"/{REVISION_PREFIX}[^/]*$", "", self._described()["location"])

    def partition_columns(self) -> list[str]:
        return self._described().get("partition_columns", [])

    def partitions(self, **filters: date | int | str) -> set[str]:
        """Return the Hive-style names of matching partitions (empty if the table is missing)."""
        if not self.exists():
            return set()
        spec = (
            _format_partition_spec(
                (name, str(value)) for name, value in filters.items()
            )
            if filters
            else ""
        )
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name} {spec}")
        return {name for (name,) in partitions_df.collect()}

    def create(
        self, schema: StructType, partition_by: Columns, folder: str | None = None
    ) -> None:
        """Create a Parquet table, by default an empty one at an unused location."""
        folder = folder or self._new_folder()
        columns = _to_column_list(partition_by)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, columns))})" if columns else ""
        )
        make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({_to_ddl(schema)}) USING parquet {partition_clause} "
            f"LOCATION {literal(folder)}"
        )

    def append(
        self, df: DataFrame, partition_by: Columns = None, evolve: bool = False
    ) -> None:
        """Append ``df``, matching columns by name. Not idempotent: a rerun duplicates the rows.

        Args:
            partition_by: The partition columns, used only if the table has to be created.
            evolve: Whether to allow schema evolution: new columns are added to the table, and
                columns missing from the batch are filled with null. Otherwise columns must match.

        Raises:
            TableSchemaError: if the columns differ without ``evolve``, or a column's type differs.
        """
        if not self.exists():
            self.create(df.schema, partition_by)
        if new_fields := self._new_columns(df.schema, evolve):
            # Materialise the batch first, so that a failed job does not alter the table schema.
            df = materialise(df, "wider_batch")
            self._add_columns(new_fields)
        batch_fields = _fields_by_name(df.schema)
        table_schema = self.spark.table(self.name).schema
        select_exprs = (
            quoted(f.name) if f.name.lower() in batch_fields else _typed_null_sql(f)
            for f in table_schema
        )
        df.selectExpr(*select_exprs).write.insertInto(self.name)

    def replace(
        self,
        df: DataFrame,
        partition_by: Columns,
        values: Sequence[date | int] | None = None,
        evolve: bool = False,
    ) -> None:
        """Overwrite selected partitions idempotently, leaving all others unchanged.

        Args:
            values: The partition values to overwrite; requires a single partition column. Listed
                partitions with no rows in ``df`` are emptied, and rows for unlisted partitions
                are ignored. Defaults to the partitions present in ``df``.
            evolve: See ``append``.

        Raises:
            TableSchemaError: as for ``append``, or if the table is partitioned differently, is
                bucketed, or is neither Parquet nor ORC.
        """
        columns = _to_column_list(partition_by)
        if values is not None:
            [column] = columns
            df = df.filter(is_in(quoted(column), values))
        revision = self._write_revision(df, columns, evolve)
        # A stream overwrites one partition per batch, so avoid listing every partition.
        is_single_partition = values is not None and len(values) == 1
        existing_partitions = (
            self.partitions(**{column: values[0]})
            if is_single_partition
            else self.partitions()
        )
        for partition in existing_partitions.intersection(
            f"{columns[0]}={value}" for value in values or ()
        ):
            make_folder(self.spark, f"{revision}/{partition}")
        self.point_at(
            revision,
            list_partition_folders(self.spark, revision, len(columns)),
            existing_partitions,
        )

    def replace_all(self, df: DataFrame, evolve: bool = False) -> None:
        """Overwrite an unpartitioned table."""
        revision = self._write_revision(df, [], evolve)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {literal(revision)}")

    def replace_dates(
        self,
        df: DataFrame,
        date_column: str,
        dates: Sequence[date],
        evolve: bool = False,
    ) -> None:
        """Overwrite the partitions for ``dates``, or rewrite the table if it is unpartitioned."""
        if not self.exists() or self.partition_columns():
            self.replace(df, date_column, dates, evolve)
            return
        self._new_columns(df.schema, evolve)
        date_filter = is_in(quoted(date_column), dates)
        retained_df = self.read().filter(f"({date_filter}) IS NOT TRUE")
        self.replace_all(
            retained_df.unionByName(df.filter(date_filter), allowMissingColumns=True),
            evolve,
        )

    def point_at(self, root: str, partitions: Iterable[str], stored: set[str]) -> None:
        """Set partition locations to directories under ``root``, adding any not in ``stored``."""
        add_clauses = []
        for partition in partitions:
            location_clause = f"LOCATION {literal(f'{root}/{partition}')}"
            if partition in stored:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {_partition_spec_from_name(partition)} SET {location_clause}"
                )
            else:
                add_clauses.append(
                    f"{_partition_spec_from_name(partition)} {location_clause}"
                )
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")

    def retire(self, partitions: Iterable[str]) -> None:
        """Drop partitions from the table without deleting their data files."""
        if not (partitions := set(partitions)):
            return
        if self._described()["type"] != "EXTERNAL":
            # Dropping a managed partition deletes its directory, so point it at an empty one first.
            empty_root = scratch_path(self.spark, "retired")
            for partition in partitions:
                make_folder(self.spark, f"{empty_root}/{partition}")
            self.point_at(empty_root, partitions, stored=partitions)
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP {', '.join(map(_partition_spec_from_name, partitions))}"
        )

    def superseded_files(self, writer_idle: bool = False) -> list[str]:
        """List the files under the table's root directory that it no longer references.

        The latest revision may be awaiting commit, so it is excluded unless ``writer_idle`` is set.
        """
        if not self.exists():
            return []
        folder = self.folder
        pending_revisions = (
            [] if writer_idle else list_revisions(self.spark, folder)[-1:]
        )
        files_df = self.spark.read.format("binaryFile").load(
            folder, recursiveFileLookup=True
        )
        active_paths = {urlsplit(file).path for file in self.read().inputFiles()}
        return sorted(
            unquote(file)
            for file in files_df.inputFiles()
            if urlsplit(file).path not in active_paths
            and not any(name in file for name in pending_revisions)
        )

    def superseded_folders(self) -> list[str]:
        """List fully superseded directories for a retention job to expire."""
        if not (files := self.superseded_files()):
            return []
        folder = self.folder
        relative_paths = (
            urlsplit(file).path.removeprefix(urlsplit(folder).path) for file in files
        )
        return sorted(
            {folder + path.rpartition("/")[0] for path in relative_paths} - {folder}
        )

    def candidate_folders(self) -> Iterator[str]:
        """Yield candidate table locations in order: ``home``, ``home-2``, ``home-3`` and so on."""
        return (
            self.home if number == 1 else f"{self.home}-{number}" for number in count(1)
        )

    def _new_folder(self) -> str:
        return next(
            path for path in self.candidate_folders() if not entries(self.spark, path)
        )

    def _described(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _write_revision(
        self, df: DataFrame, partition_by: list[str], evolve: bool
    ) -> str:
        """Write a revision and return its path. Create or evolve the table only after the write."""
        exists = self.exists()
        file_format = self._replaceable_format(partition_by) if exists else "parquet"
        new_fields = self._new_columns(df.schema, evolve) if exists else []
        folder = self.folder if exists else self._new_folder()
        revision = f"{folder}/{unique_name(f'{REVISION_PREFIX}{time.time_ns()}')}"
        df.write.format(file_format).partitionBy(*partition_by).save(revision)
        if not exists:
            self.create(df.schema, partition_by, folder if partition_by else revision)
        elif new_fields:
            self._add_columns(new_fields)
        return revision

    def _replaceable_format(self, partition_by: list[str]) -> str:
        metadata = self._described()
        partition_columns = metadata.get("partition_columns", [])
        file_format = metadata.get("provider", "")
        if partition_columns != partition_by:
            raise TableSchemaError(
                f"{self.name} is partitioned by {partition_columns}, not by {partition_by}"
            )
        if file_format.lower() not in REPLACEABLE_FORMATS or metadata.get(
            "num_buckets"
        ):
            raise TableSchemaError(
                f"{self.name} has to be Parquet or ORC, without buckets"
            )
        return file_format

    def _new_columns(self, schema: StructType, evolve: bool) -> list[StructField]:
        """Validate a batch schema against the table and return the fields to add."""
        batch_fields = _fields_by_name(schema)
        table_fields = _fields_by_name(self.spark.table(self.name).schema)
        new_fields = [
            field for name, field in batch_fields.items() if name not in table_fields
        ]
        missing_fields = [
            field for name, field in table_fields.items() if name not in batch_fields
        ]
        errors = [
            f"{field.name} is {_sql_type(batch_fields[name])} instead of {_sql_type(field)}"
            for name, field in table_fields.items()
            if name in batch_fields
            and _sql_type(batch_fields[name]) != _sql_type(field)
        ]
        if not evolve:
            errors += [f"{field.name} is not in the table" for field in new_fields]
            errors += [f"{field.name} is missing" for field in missing_fields]
        if errors:
            raise TableSchemaError(
                f"the batch does not fit {self.name}: " + "; ".join(errors)
            )
        return new_fields

    def _add_columns(self, fields: Sequence[StructField]) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_to_ddl(fields)})")


class Store:
    """A database of output tables, created if it does not exist.

    Args:
        location: The database location. Defaults to a directory in the catalog's warehouse.
        prefix: Prepended to every table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.database = database
        self.prefix = prefix
        location_clause = f"LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")
        self.location = spark.catalog.getDatabase(database).locationUri

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch directory."""
        location = scratch_path(spark, "scratch")
        return cls(spark, location.rpartition("/")[2], location)

    def table(self, name: str) -> Table:
        """Return a table in this store, or resolve ``name`` as is if it is database-qualified."""
        if "." in name:
            return resolve_table(self.spark, name)
        name = (self.prefix + name).lower()
        return Table(self.spark, f"{self.database}.{quoted(name)}", self.path(name))

    def path(self, name: str) -> str:
        """Return a path under the store location for a table, checkpoint or model."""
        return f"{self.location}/{name}"


def resolve_table(spark: SparkSession, name: str) -> Table:
    """Resolve a table name, using the current database if it is unqualified."""
    database, _, table = name.rpartition(".")
    return Store(spark, database or spark.catalog.currentDatabase()).table(table)


def list_revisions(spark: SparkSession, folder: str) -> list[str]:
    """List a table's revision names, oldest first."""
    return [name for name in entries(spark, folder) if name.startswith(REVISION_PREFIX)]


def parse_partition_values(partition: str) -> dict[str, str | None]:
    """Parse a Hive-style partition name into a mapping of column to value."""
    pairs = (map(unquote, segment.split("=")) for segment in partition.split("/"))
    return {name: None if value == NULL_PARTITION else value for name, value in pairs}


def _partition_spec_from_name(partition: str) -> str:
    return _format_partition_spec(parse_partition_values(partition).items())


def _format_partition_spec(values: Iterable[tuple[str, str | None]]) -> str:
    pairs = (
        f"{quoted(name)} = {'NULL' if v is None else literal(v)}" for name, v in values
    )
    return f"PARTITION ({', '.join(pairs)})"


def _to_column_list(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns or ())


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}


def _sql_type(field: StructField) -> str:
    return field.dataType.simpleString()


def _typed_null_sql(field: StructField) -> str:
    return f"CAST(NULL AS {_sql_type(field)}) AS {quoted(field.name)}"


def _to_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(f"{quoted(field.name)} {_sql_type(field)}" for field in fields)
