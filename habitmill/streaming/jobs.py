"""Streaming jobs that keep the tables in a store up to date.

Offsets and state are checkpointed under the store location. Writes are idempotent by batch ID:
a batch replayed after a restart overwrites its own output, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from habitmill.features.subscriptions import first_days
from habitmill.functions.dates import require_at_least
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import SIGNUP, USER
from habitmill.operators import totals
from habitmill.operators.skew import spread, task_count
from habitmill.runtime import cached, materialise
from habitmill.sinks.keyed import BATCH, KeyedTable, with_batch_id
from habitmill.sinks.tables import Store
from habitmill.streaming import features

SET_ASIDE_TABLE = "events_set_aside"
USER_GROUP = "_user_group"
USER_GROUPS = 4096
SMALL_BATCH_ROWS = 100_000
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class StreamingTable:
    """A sink table and the streaming queries that write to it."""

    table: KeyedTable
    queries: Sequence[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = list(self.queries)
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamJobs:
    """Starts the streaming jobs that write to ``store``.

    Attributes:
        interval: The processing-time trigger interval, such as "5 minutes". If unset, a job
            processes all available data and then stops, to be restarted later.
    """

    store: Store
    interval: str | None = None

    def daily_engagement(self, playback: DataFrame) -> StreamingTable:
        """Aggregate playback per user and date."""
        plays = playback.dropna(subset=[USER, "dt"])
        return self._count_days(
            "daily_engagement", plays, "dt", features.DAILY_ENGAGEMENT
        )

    def daily_events(self, app_events: DataFrame) -> StreamingTable:
        """Aggregate app events per user and date, writing rejected ones to ``events_set_aside``."""
        rejected_table = self.store.table(SET_ASIDE_TABLE)

        def write_rejected_events(rows: DataFrame, batch_id: int) -> None:
            rejected_table.replace(with_batch_id(rows, batch_id), BATCH, [batch_id])

        valid_df = features.filter_timely_events(app_events)
        streaming_table = self._count_days(
            "daily_events", valid_df, "client_dt", features.DAILY_EVENTS
        )
        rejected_query = self._start(
            SET_ASIDE_TABLE,
            features.events_set_aside(app_events),
            write_rejected_events,
        )
        return StreamingTable(
            streaming_table.table, [*streaming_table.queries, rejected_query]
        )

    def first_days_events(
        self, app_events: DataFrame, subscriptions: DataFrame, horizon_days: int = 7
    ) -> StreamingTable:
        """Aggregate each signup's app events on days 0 to ``horizon_days``.

        ``subscriptions`` must be a static DataFrame; signups are computed once per job start. The
        stored rows are the only state, and each batch is merged into them exactly once.
        """
        require_at_least(0, horizon_days=horizon_days)
        name = f"signup_events_{horizon_days}_days"
        table = KeyedTable(self.store, name, [USER, SIGNUP], sorted_by=SIGNUP)
        signups = materialise(first_days(subscriptions, horizon_days), "signups")

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                features.first_days_events(batch_df, signups, horizon_days)
            ) as counts_df:
                if previous_df := _lookup_previous_rows(
                    table, counts_df.select(*table.keys), batch_id
                ):
                    counts_df = features.aggregate_signup_events(
                        counts_df.unionByName(previous_df)
                    )
                table.upsert(counts_df, batch_id)

        return StreamingTable(table, [self._start(name, app_events, upsert_batch)])

    def streaks(self, playback: DataFrame) -> StreamingTable:
        """Track each member's longest and latest streak."""
        return self._maintain("streaks", [USER], features.streaks(playback))

    def push_to_play(
        self, message_events: DataFrame, playback: DataFrame
    ) -> StreamingTable:
        """Track push notification opens that were followed by plays."""
        conversions_df = features.push_to_play(message_events, playback)
        return self._maintain("push_to_play", [USER, "open_date"], conversions_df)

    def favourites(self, playback: DataFrame) -> StreamingTable:
        """Track each user's most played and most recent content type.

        A correction can lower the top-ranked type's total, so scores for all types are stored as
        well and used to recompute the rankings for the users in each batch.
        """
        keys = [USER_GROUP, USER, "content_type"]
        scores_table = KeyedTable(
            self.store, "content_type_scores", keys, sorted_by=USER_GROUP
        )
        favourites_table = KeyedTable(self.store, "favourites", [USER])

        def update_favourites(updates_df: DataFrame, batch_id: int) -> None:
            user_bucket = pmod(xxhash64(USER), lit(USER_GROUPS))
            scores_table.upsert(
                updates_df.withColumn(USER_GROUP, user_bucket), batch_id
            )
            users = scores_table.changed_in(batch_id).select(USER_GROUP, USER)
            favourites_table.upsert(
                features.get_favourite_content_types(scores_table.lookup(users)),
                batch_id,
            )

        query = self._start(
            "favourites", features.content_type_scores(playback), update_favourites
        )
        return StreamingTable(favourites_table, [query])

    def _count_days(
        self, name: str, rows: DataFrame, day: str, measures: Measures
    ) -> StreamingTable:
        """Aggregate ``measures`` per user and date, with exact distinct counts even for late data.

        The state store is not used. Each batch is reduced to its sums and distinct values, which
        are then merged with the stored data for the dates in that batch.
        """
        keys = [USER, day]
        value_keys = [
            *keys,
            *(column.strip("`") for column in totals.distinct_definitions(measures)),
        ]
        table = KeyedTable(self.store, name, keys, sorted_by=day)
        values_table = KeyedTable(
            self.store, f"{name}_values", value_keys, sorted_by=day
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                totals.project_contributions(batch_df, keys, measures)
            ) as contributions_df:
                # For a large batch, filtering by user would add more shuffle than it saves.
                is_small_batch = (
                    row_count := contributions_df.count()
                ) <= SMALL_BATCH_ROWS
                keys_df = (
                    broadcast(contributions_df.select(keys))
                    if is_small_batch
                    else contributions_df.select(day)
                )
                seen_values_df, versions_df = (
                    t.versions(keys_df, batch_id) if t.exists() else None
                    for t in (values_table, table)
                )
                row_count += seen_values_df.count() if seen_values_df else 0
                num_partitions = task_count(self.store.spark, row_count / ROWS_PER_TASK)
                previous_df = (
                    table.newest(spread(versions_df, num_partitions, *keys))
                    if versions_df
                    else None
                )
                with cached(
                    features.compute_batch_deltas(
                        contributions_df, seen_values_df, keys, measures, num_partitions
                    )
                ) as deltas_df:
                    # Write the values table last, since that invalidates caches derived from it.
                    table.upsert(
                        features.update_running_measures(
                            deltas_df, previous_df, keys, measures
                        ),
                        batch_id,
                    )
                    values_table.upsert(
                        features.select_new_distinct_values(deltas_df, measures),
                        batch_id,
                    )

        return StreamingTable(table, [self._start(name, rows, upsert_batch)])

    def _maintain(
        self, name: str, keys: Sequence[str], updates_df: DataFrame
    ) -> StreamingTable:
        table = KeyedTable(self.store, name, keys)
        return StreamingTable(table, [self._start(name, updates_df, table.upsert)])

    def _start(
        self,
        name: str,
        updates_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.store.path(f"_checkpoints/{self.store.prefix}{name}")
        return (
            updates_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def _lookup_previous_rows(
    table: KeyedTable, keys_df: DataFrame, batch_id: int
) -> DataFrame | None:
    return table.lookup(keys_df, before=batch_id) if table.exists() else None
