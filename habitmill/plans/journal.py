"""Track which tables and dates a run has completed, so that it can be resumed."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql.functions import col, current_timestamp, explode, lit

from habitmill.sinks.tables import Store

JOURNAL_TABLE = "finished_steps"


class RunMismatch(ValueError):
    """Raised when a run is resumed with different parameters than it started with."""


class Journal:
    """Tracks the completed steps of one run in the store's ``finished_steps`` table.

    A step is recorded only after its write has been committed, so an interrupted step is treated
    as incomplete.

    Args:
        settings: This run's serialised build parameters, keyed by table name.
    """

    def __init__(
        self, store: Store, run_id: str, settings: Mapping[str, str] | None = None
    ):
        self.run_id = run_id
        self._settings = dict(settings or {})
        self._table = store.table(JOURNAL_TABLE)
        self._one_writer = threading.Lock()

    def finished(self) -> set[tuple[str, date]]:
        """Return the (table name, anchor date) pairs that this run has already completed.

        Raises:
            RunMismatch: If a completed step was built with different settings.
        """
        if not self._table.exists():
            return set()
        steps = self._table.read().filter(col("run_id") == self.run_id).collect()
        for step in steps:
            if (
                requested_settings := self._settings.get(step.table_name, step.settings)
            ) != step.settings:
                raise RunMismatch(
                    f"the run '{self.run_id}' built {step.table_name} with {step.settings}, "
                    f"not with {requested_settings}"
                )
        return {(step.table_name, step.anchor_date) for step in steps}

    def record(self, table_name: str, dates: Sequence[date]) -> None:
        steps_df = self._table.spark.range(1, numPartitions=1).select(
            lit(self.run_id).alias("run_id"),
            lit(table_name).alias("table_name"),
            lit(self._settings.get(table_name, "")).alias("settings"),
            explode(lit(list(dates))).alias("anchor_date"),
            current_timestamp().alias("finished_at"),
        )
        with self._one_writer:
            self._table.append(steps_df)
