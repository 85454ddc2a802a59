"""Build per-user feature tables from the playback, subscription, app event and message logs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from habitmill.features import queries as feature_queries
from habitmill.functions.dates import DateRange, as_date, add_days
from habitmill.functions.vocabulary import MEMBER_PREFIX, SNAPSHOT, SNAPSHOT_WEEKS
from habitmill.models import queries as model_queries
from habitmill.plans import corrections, deliveries, erasure, runs
from habitmill.plans import feature_tables as T
from habitmill.plans import queries as plan_queries
from habitmill.plans.contents import build_run_report
from habitmill.plans.incremental import IncrementalSnapshot
from habitmill.plans.journal import RunMismatch
from habitmill.quality import queries as quality_queries
from habitmill.reports import queries as report_queries
from habitmill.sinks.keyed import KeyedTable
from habitmill.sinks.recovery import recover_tables, find_unregistered_tables
from habitmill.sinks.tables import Store, TableSchemaError
from habitmill.sources import ingest
from habitmill.sources.logs import Logs
from habitmill.sources.schemas import LOG_SCHEMAS, SourceSchemaError
from habitmill.streaming.jobs import StreamJobs
from habitmill.streaming.sources import read_log_stream

Query = Callable[[SparkSession, str], DataFrame]

FAMILIES = ("first-n", "last-n", "snapshot")

# Job name -> (start method, streaming sources, static sources).
STREAMS = {
    "daily-engagement": (StreamJobs.daily_engagement, ["playback"], []),
    "daily-events": (StreamJobs.daily_events, ["app_events"], []),
    "first-days-events": (
        StreamJobs.first_days_events,
        ["app_events"],
        ["subscriptions"],
    ),
    "streaks": (StreamJobs.streaks, ["playback"], []),
    "favourites": (StreamJobs.favourites, ["playback"], []),
    "push-to-play": (StreamJobs.push_to_play, ["message_events", "playback"], []),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        feature_queries,
        plan_queries,
        report_queries,
        quality_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class CommandError(Exception):
    """Raised when a command cannot run with the given arguments."""


_EXPECTED_ERRORS = (
    CommandError,
    SourceSchemaError,
    TableSchemaError,
    RunMismatch,
    runs.RunStopped,
)


def _open_store(
    spark: SparkSession,
    args: argparse.Namespace,
    database: str,
    *store_args: str | None,
) -> Store:
    """Open a store. If a new database already has table files, ``--recover`` is required."""
    database_existed = spark.catalog.databaseExists(database)
    store = Store(spark, database, *store_args)
    if args.recover:
        return recover_tables(store)
    if not database_existed and find_unregistered_tables(store):
        raise CommandError(
            f"{store.location} holds tables that the catalog does not know; "
            "use a metastore, or pass --recover to declare them again"
        )
    return store


def _open_logs(spark: SparkSession, args: argparse.Namespace) -> Logs:
    renames = dict(args.rename)
    if args.logs_folder:
        return Logs.from_folder(spark, args.logs_folder, renames)
    if args.logs_database and args.recover:
        _open_store(spark, args, args.logs_database)
    return Logs.from_tables(spark, args.logs_database or dict(args.log_table), renames)


def _open_target_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return _open_store(spark, args, args.target, args.location, args.table_prefix)


def _get_family_tables(
    args: argparse.Namespace,
) -> tuple[T.FeatureTable, T.FeatureTable]:
    """Return the feature family's engagement and event tables for the given or default horizon."""
    horizon_args = [] if args.horizon is None else [args.horizon]
    if args.family == "first-n":
        events = T.first_n_events(*horizon_args, by_arrival=args.by_arrival)
        return T.first_n_engagement(*horizon_args), events
    if args.family == "last-n":
        return T.last_n_engagement(*horizon_args), T.last_n_events(*horizon_args)
    return T.snapshot_tables(args.horizon, args.id_prefix, args.windows)


def _get_scheduled_tables(
    families: Sequence[str], args: argparse.Namespace
) -> list[T.FeatureTable]:
    snapshots = T.snapshot_tables(None, args.id_prefix, args.windows)
    tables = dict(
        zip(FAMILIES, (T.first_n_tables(args.by_arrival), T.LAST_N_TABLES, snapshots))
    )
    return T.rename_tables(
        [table for family in families for table in tables[family]], dict(args.table)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a log delivery and load it into partitioned tables, quarantining invalid rows."""
    store = _open_target_store(spark, args)
    ingest.load_sources(
        _open_logs(spark, args), store, args.delivery, args.only, args.replace
    )
    ingest.build_load_report(store).groupBy("source").sum(
        "kept_rows", "rejected_rows"
    ).show()


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery of app events and rebuild the affected last-N dates."""
    deliveries.apply_delivery(
        _open_logs(spark, args),
        args.delivery,
        _open_target_store(spark, args),
        args.horizon,
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the requested users from stored tables and list files that still contain their data."""
    store = _open_target_store(spark, args)
    tables = [erasure.PersonalTable(*table.split(":")) for table in args.tables]
    receipt = erasure.erase_users(
        spark.table(args.requests), store, tables, args.erasure
    )
    receipt.groupBy("table_name").sum("erased_rows", "kept_rows").show(truncate=False)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all eight tables for a run date, skipping those completed by an earlier attempt."""
    store = _open_target_store(spark, args)
    tables = _get_scheduled_tables(FAMILIES, args)
    runs.run_daily(_open_logs(spark, args), store, args.run_date, tables)
    build_run_report(store, tables, args.run_date).show(truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a run date's data in the selected feature families' tables."""
    tables = _get_scheduled_tables(args.families, args)
    runs.refresh(
        _open_logs(spark, args), _open_target_store(spark, args), tables, args.run_date
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a range of anchor dates in a feature family's two tables."""
    names = (args.engagement_table, args.events_table)
    tables = [
        table.named(name or table.name)
        for table, name in zip(_get_family_tables(args), names)
    ]
    logs = _open_logs(spark, args)
    store = _open_target_store(spark, args)
    dates = DateRange(args.first, args.last)
    runs.backfill(
        logs, store, tables, dates, args.run_id, args.dates_per_step, args.max_steps
    )


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one anchor date to the two specified catalog tables."""
    logs = _open_logs(spark, args)
    tables = _get_family_tables(args)
    logs.check(name for table in tables for name in table.reads)
    for table, name in zip(tables, (args.engagement_table, args.events_table)):
        database, _, name = name.rpartition(".")
        store = _open_store(spark, args, database or spark.catalog.currentDatabase())
        runs.append(logs, table, args.date, store.table(name))


def _advance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Advance the long-format engagement snapshot to a date, reading only the prior day's plays."""
    snapshot = IncrementalSnapshot(_open_target_store(spark, args), args.id_prefix)
    playback = _open_logs(spark, args).playback
    if args.first_run:
        snapshot.start(playback, add_days(args.run_date, -1))
    snapshot.advance(playback, args.run_date)


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate a date's long-format event snapshot to include late-arriving events."""
    events = _open_logs(spark, args).app_events
    table = _open_target_store(spark, args).table("event_windows")
    if not table.partitions(**{SNAPSHOT: args.date}):
        corrections.store_event_snapshot(events, table, args.date)
    corrections.restate_event_snapshot(events, table, args.date)
    table.read().filter(col(SNAPSHOT) == args.date).groupBy(
        corrections.CHANGE_KIND
    ).count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in <landing>/<log>."""
    start_job, stream_sources, static_sources = STREAMS[args.job]
    options = (args.files_per_batch, dict(args.rename))
    inputs = [
        *(
            read_log_stream(spark, name, f"{args.landing}/{name}", *options)
            for name in stream_sources
        ),
        *(_open_logs(spark, args)[name] for name in static_sources),
    ]
    start_job(
        StreamJobs(_open_target_store(spark, args), args.interval), *inputs
    ).wait()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stopped stream's table into one batch; running streams compact automatically."""
    KeyedTable(_open_target_store(spark, args), args.table, args.keys).compact()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of logs."""
    result = discover_queries()[args.name](spark, args.logs_folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__}")


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator and value):
        raise argparse.ArgumentTypeError(
            f"expected two names joined by '=', not {text!r}"
        )
    return key, value


def _key_value_arg_options() -> dict:
    return {"type": _pair, "action": "append", "default": []}


def _add_feature_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--windows",
        type=int,
        nargs="+",
        default=SNAPSHOT_WEEKS,
        help="of snapshots, in weeks",
    )
    parser.add_argument(
        "--by-device-date",
        dest="by_arrival",
        action="store_false",
        help="count first-N app events on the device's date, not on the day they arrived",
    )


def _add_source_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--logs-folder", help="a folder with <log>.parquet for each log"
    )
    source_group.add_argument(
        "--logs-database", help="a database with a table named after each log"
    )
    source_group.add_argument(
        "--log-table",
        metavar="LOG=TABLE",
        help="one log's table",
        **_key_value_arg_options(),
    )
    parser.add_argument(
        "--rename",
        metavar="OLD=NEW",
        help="a column to rename",
        **_key_value_arg_options(),
    )


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="the database to write to")
    parser.add_argument("--location", help="its folder, if it has to be created")
    parser.add_argument(
        "--table-prefix", default="", help="goes before every table's name"
    )


def _add_family_options(parser: argparse.ArgumentParser, tables_required: bool) -> None:
    parser.add_argument("family", choices=FAMILIES)
    parser.add_argument("--horizon", type=int, help="in days; for snapshots, in weeks")
    parser.add_argument("--engagement-table", required=tables_required)
    parser.add_argument("--events-table", required=tables_required)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="habitmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    load = add_command("load", _load)
    log_arg_options = {"nargs": "+", "choices": LOG_SCHEMAS, "metavar": "LOG"}
    load.add_argument(
        "--only", default=LOG_SCHEMAS, help="the logs delivered", **log_arg_options
    )
    load.add_argument(
        "--replace", default=(), help="logs delivered in whole days", **log_arg_options
    )

    deliver = add_command("deliver", _deliver)
    deliver.add_argument("--horizon", type=int, default=56, help="in days")

    erase = add_command("erase", _erase)
    erase.add_argument("tables", nargs="+", metavar="TABLE:DAY_COLUMN[:USER_COLUMN]")
    erase.add_argument(
        "--requests", required=True, help="a table whose only column is the ids"
    )
    erase.add_argument(
        "--erasure", type=int, required=True, help="its number, for the receipt"
    )

    daily = add_command("daily", _daily)
    daily.add_argument("--run-date", type=as_date, required=True)

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("families", nargs="+", choices=FAMILIES)
    refresh.add_argument("--run-date", type=as_date, required=True)

    backfill = add_command("backfill", _backfill)
    _add_family_options(backfill, tables_required=False)
    backfill.add_argument(
        "--first", type=as_date, required=True, help="the first anchor date"
    )
    backfill.add_argument(
        "--last", type=as_date, required=True, help="the last anchor date"
    )
    backfill.add_argument("--run-id", help="names the run, so that it can be resumed")
    backfill.add_argument(
        "--dates-per-step", type=int, help="how many dates share a pass"
    )
    backfill.add_argument(
        "--max-steps", type=int, help="stop after so many, to resume later"
    )

    append = add_command("append", _append)
    _add_family_options(append, tables_required=True)
    append.add_argument("--date", type=as_date, required=True, help="the anchor date")

    advance = add_command("advance", _advance)
    advance.add_argument("--run-date", type=as_date, required=True)
    advance.add_argument(
        "--first-run", action="store_true", help="build the state first"
    )

    restate = add_command("restate", _restate)
    restate.add_argument(
        "--date", type=as_date, required=True, help="the snapshot date"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)

    compact = add_command("compact", _compact)
    compact.add_argument("table")
    compact.add_argument("keys", nargs="+", help="the columns that identify a row")

    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("--logs-folder", required=True)
    query.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )

    add_command("queries", _list_queries)

    for subparser in (load, deliver):
        subparser.add_argument(
            "--delivery", type=int, required=True, help="its number; loaded once"
        )
    for subparser in (
        load,
        deliver,
        daily,
        refresh,
        backfill,
        append,
        advance,
        restate,
        stream,
    ):
        _add_source_options(subparser, required=subparser is not stream)
    write_parsers = (
        load,
        deliver,
        erase,
        daily,
        refresh,
        backfill,
        advance,
        restate,
        stream,
        compact,
    )
    for subparser in write_parsers:
        _add_target_options(subparser)
    for subparser in (*write_parsers, append):
        subparser.add_argument(
            "--recover",
            action="store_true",
            help="without a metastore: declare its tables again",
        )
    for subparser in (daily, refresh, backfill, append, advance):
        subparser.add_argument(
            "--id-prefix", default=MEMBER_PREFIX, help="of the ids in snapshots"
        )
    for subparser in (daily, refresh, backfill, append):
        _add_feature_options(subparser)
    for subparser in (daily, refresh):
        subparser.add_argument(
            "--table",
            metavar="USUAL=NAME",
            help="a destination",
            **_key_value_arg_options(),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _list_queries:
        _list_queries()
        return
    if args.run is _backfill and args.last < args.first:
        parser.error("--last is before --first")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("habitmill").setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName("habitmill").getOrCreate(), args)
    except _EXPECTED_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
