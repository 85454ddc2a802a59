"""Update the last-N event feature table when a delivery contains late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit

from habitmill.features.cohorts import Cohort
from habitmill.functions.vocabulary import PAID_END, USER
from habitmill.operators.intervals import FIRST_DAY, LAST_DAY, join_spans
from habitmill.operators.skew import estimate_join_tasks
from habitmill.plans import feature_tables as T
from habitmill.sinks.tables import Store, Table
from habitmill.sources.ingest import DELIVERY, load_sources
from habitmill.sources.logs import Logs

AFFECTED_DATES_TABLE = "touched_end_dates"


def apply_delivery(
    logs: Logs, delivery_id: int, store: Store, horizon_days: int = 56
) -> Table:
    """Ingest the app events in ``logs`` and rebuild the affected paid end date partitions.

    An event affects a date if its user has a paid period ending on that date, 0 to ``horizon_days``
    days after the event. Affected dates are rebuilt from the full stored log and then recorded in
    ``touched_end_dates``. A delivery recorded there is complete, and reapplying it is a no-op. If
    the job fails before that point, rerun it with the same delivery to complete it.

    Returns the feature table.
    """
    spec = T.last_n_events(horizon_days)
    affected_table = store.table(AFFECTED_DATES_TABLE)
    if not affected_table.partitions(**{DELIVERY: delivery_id}):
        logs.check(spec.reads)
        events_df = load_sources(logs, store, delivery_id, ["app_events"]).app_events
        delivery_df = events_df.filter(col(DELIVERY) == delivery_id)
        affected_dates_df = find_affected_dates(
            delivery_df, logs.subscriptions, horizon_days
        )
        # Safe to collect: at most one row per calendar day.
        dates = [day for (day,) in affected_dates_df.collect()]
        stored_logs = Logs.from_frames(
            app_events=events_df, subscriptions=logs.subscriptions
        )
        store.table(spec.name).replace(
            spec.build(stored_logs, dates), PAID_END, dates, spec.evolves
        )
        audit_df = store.spark.range(1, numPartitions=1).select(
            explode(lit(dates).cast("array<date>")).alias(PAID_END),
            lit(delivery_id).alias(DELIVERY),
        )
        affected_table.replace(audit_df, DELIVERY, [delivery_id])
    return store.table(spec.name)


def find_affected_dates(
    app_events: DataFrame, subscriptions: DataFrame, horizon_days: int
) -> DataFrame:
    """Return the distinct paid end dates whose lookback window contains any of these events."""
    event_days_df = app_events.select(USER, "client_dt").distinct()
    paid_ends_df = Cohort.last_n(subscriptions, horizon_days).members
    spans_df = paid_ends_df.select(USER, PAID_END, FIRST_DAY, LAST_DAY).distinct()
    joined_df = join_spans(
        event_days_df,
        spans_df,
        "client_dt",
        horizon_days + 1,
        tasks=estimate_join_tasks(event_days_df, paid_ends_df),
    )
    return joined_df.select(PAID_END).distinct()


def get_latest_deliveries(store: Store) -> DataFrame:
    """Return the highest delivery ID that affected each paid end date.

    The result has at most one row per calendar day, so it carries a broadcast hint. Spark has no
    size statistics for it and badly underestimates the row count of an unpivoted wide table, so
    without the hint it would broadcast that side of the join instead.
    """
    affected_dates_df = store.table(AFFECTED_DATES_TABLE).read()
    return broadcast(
        affected_dates_df.groupBy(PAID_END).agg(F.max(DELIVERY).alias("last_delivery"))
    )
