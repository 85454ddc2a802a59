"""A common interface for reading the four logs from files, tables or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from habitmill.sources.schemas import LOG_SCHEMAS, SourceSchemaError, conform_to_schema


class Logs:
    """A job's input logs. Each is loaded and validated on first access.

    Args:
        read_log: Returns the raw DataFrame for a log name.
        renames: Maps source column names to schema column names.
    """

    def __init__(
        self,
        read_log: Callable[[str], DataFrame],
        renames: Mapping[str, str] | None = None,
    ):
        self._open_log = read_log
        self._renames = dict(renames or {})
        self._checked: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, renames: Mapping[str, str] | None = None
    ) -> Logs:
        """Read logs from Parquet files or directories named ``<folder>/<log>.parquet``."""
        return cls(lambda name: spark.read.parquet(f"{folder}/{name}.parquet"), renames)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        tables: str | Mapping[str, str],
        renames: Mapping[str, str] | None = None,
    ) -> Logs:
        """Read logs from a database with tables named after them, or a log-to-table mapping."""
        if isinstance(tables, str):
            tables = {name: f"{tables}.{name}" for name in LOG_SCHEMAS}
        return cls(lambda name: spark.table(_get_source(tables, name)), renames)

    @classmethod
    def from_frames(cls, **dfs: DataFrame) -> Logs:
        """Wrap existing DataFrames, keyed by log name."""
        return cls(lambda name: _get_source(dfs, name))

    def delivered(self, name: str) -> DataFrame:
        """Return a raw log with columns renamed, before validation or casting."""
        df = self._open_log(name)
        return df.withColumnsRenamed(self._renames) if self._renames else df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._checked:
            self._checked[name] = conform_to_schema(
                self.delivered(name), LOG_SCHEMAS[name]
            )
        return self._checked[name]

    def check(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load and validate the named logs up front, so that a job fails before any write."""
        return {name: self[name] for name in names}

    @property
    def playback(self) -> DataFrame:
        return self["playback"]

    @property
    def subscriptions(self) -> DataFrame:
        return self["subscriptions"]

    @property
    def app_events(self) -> DataFrame:
        return self["app_events"]

    @property
    def message_events(self) -> DataFrame:
        return self["message_events"]


def _get_source(sources: Mapping[str, str | DataFrame], name: str) -> str | DataFrame:
    if name not in sources:
        raise SourceSchemaError(
            f"{name}: this log is needed, but no source was given for it"
        )
    return sources[name]
