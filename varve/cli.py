"""The command line: run a load, a stream or a query from a scheduler or a shell."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.errors import LoadError
from varve.functions.periods import start_of_day, parse_period
from varve.jobs.box_scores import upsert_box_scores
from varve.jobs.daily import (
    build_activity_report,
    load_activity_tables,
    repair_activity_tables,
)
from varve.jobs.dimensions import PLAYER_LOAD_METHODS
from varve.jobs.landing import land_raw_events
from varve.jobs.nightly import ingest_batch
from varve.jobs.purge import purge_users
from varve.jobs.warehouse import DAILY_TABLES, YEARLY_TABLES, Warehouse
from varve.jobs.yearly import (
    build_dimension_report,
    load_dimension_tables,
    load_players,
)
from varve.plans import tables
from varve.plans.actors import LAST_YEAR
from varve.plans.traffic import FIRST_DAY
from varve.queries import (
    activity,
    actors,
    box_scores,
    estimates,
    hosts,
    intake,
    players,
    streams,
    users,
)
from varve.reports.stored import reconcile_visitors
from varve.session import build_session
from varve.sources.raw import read_source, stream_source
from varve.sources.table import Table
from varve.streaming import traffic
from varve.streaming.actors import start_actor_states
from varve.streaming.box_scores import start_first_lines

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        players,
        actors,
        box_scores,
        users,
        hosts,
        activity,
        estimates,
        intake,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# For each table that a stream can keep: its source, how to start it, and the options it takes.
STREAMS = {
    tables.USER_DEVICES_CURRENT.name: (
        "web_events",
        traffic.start_browser_lists,
        ["devices"],
    ),
    tables.HOST_USER_MASKS.name: ("web_events", traffic.start_host_masks, []),
    tables.HOST_ACTIVITY_REDUCED.name: ("web_events", traffic.start_host_arrays, []),
    tables.HOST_DAILY_METRICS.name: (
        "web_events",
        traffic.start_host_metrics,
        ["lateness"],
    ),
    tables.HOST_CLOSED_DAYS.name: (
        "web_events",
        traffic.start_closed_days,
        ["lateness"],
    ),
    tables.ACTOR_STATES.name: ("actor_films", start_actor_states, ["as_of"]),
    tables.GAME_DETAILS_FIRST.name: ("game_details", start_first_lines, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 if a job refused to run or to commit."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except LoadError as error:
        print(f"varve: {error}", file=sys.stderr)
        return 1
    return 0


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the three activity tables up to a date."""
    day = options.run_date
    load_activity_tables(
        spark, options.source, options.target, day, options.since, options.landed
    )
    build_activity_report(spark, options.target, day, day).show(truncate=False)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add to the activity tables the hits of some days that arrived after their load."""
    changes = repair_activity_tables(
        _build_warehouse(spark, options), options.first, options.last
    )
    for table_name, changed in changes.items():
        print(f"{table_name}: {changed.count()} changes")


def _nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take the source's hits as one delivery: load the new days, and repair the earlier ones."""
    hits, devices = (
        read_source(spark, options.source, name) for name in ("web_events", "devices")
    )
    ingest_batch(hits, devices, options.target, options.run_date, options.since)


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove listed users from the activity tables, and keep them out of later loads."""
    hits, devices = (
        read_source(spark, options.source, name) for name in ("web_events", "devices")
    )
    purge_users(spark.read.parquet(options.users), hits, devices, options.target)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the hosts and days on which the date lists and the monthly arrays agree or differ."""
    lists = Table(spark, options.target, tables.HOSTS_CUMULATED)
    arrays = Table(spark, options.target, tables.HOST_ACTIVITY_REDUCED)
    reconcile_visitors(lists, arrays, options.first, options.last).groupBy(
        "status"
    ).count().show()


def _players(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill the player dimension alone, by the chosen method."""
    load_players(spark, options.source, options.target, options.method, options.last)


def _yearly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load both dimensions and both histories as of a year."""
    load_dimension_tables(
        spark, options.source, options.target, options.as_of, options.method
    )
    report = build_dimension_report(spark, options.target, options.as_of)
    report.filter(F.col("period") == options.as_of).show(truncate=False)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill one table for a range of periods in one run."""
    _build_warehouse(spark, options).load_of(options.table).backfill(
        options.first, options.last
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one period of one table. Loading it again renews all that was derived from it."""
    _build_warehouse(spark, options).load_of(options.table).load(options.period)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the periods that one table lacks, in order."""
    _build_warehouse(spark, options).load_of(options.table).catch_up(options.last)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """File the raw hits by day."""
    hits = read_source(spark, options.source, "web_events")
    land_raw_events(hits, options.target, options.received_from)


def _merge_lines(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge box-score lines into the deduplicated table."""
    lines = read_source(spark, options.source, "game_details")
    if options.received_from:
        lines = lines.filter(
            F.col("received_at") >= start_of_day(options.received_from)
        )
    upsert_box_scores(lines, options.target)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one table current from the files that arrive in its source."""
    source, start, needs = STREAMS[options.table]
    available = {
        "devices": lambda: read_source(spark, options.source, "devices"),
        "lateness": lambda: timedelta(hours=options.lateness_hours),
        "as_of": lambda: options.as_of,
    }
    extras = {name: available[name]() for name in needs}
    rows = stream_source(spark, options.source, source)
    start(
        rows, target_dir=options.target, interval=options.interval, **extras
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and preview its result or write it as Parquet."""
    result = QUERIES[options.name](spark, options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.source,
        options.target,
        options.since,
        options.landed,
        options.method,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="varve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = date.fromisoformat

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run, method=None)
        if run is not _reconcile:
            sub.add_argument("--source", required=True, help="folder of the raw tables")
        if run is not _query:
            sub.add_argument(
                "--target", required=True, help="folder of the stored tables"
            )
        if run in (_daily, _nightly, _repair, _backfill, _load, _catch_up):
            sub.add_argument(
                "--since", type=day, default=FIRST_DAY, help="first day of date lists"
            )
        if run in (_daily, _repair, _backfill, _load, _catch_up):
            sub.add_argument(
                "--landed", action="store_true", help="read the hits filed by `land`"
            )
        if run in (_yearly, _backfill, _load, _catch_up):
            sub.add_argument(
                "--method", choices=PLAYER_LOAD_METHODS, help="for a new players table"
            )
        return sub

    for run in (_daily, _nightly):
        command(run).add_argument("run_date", type=day)
    command(_yearly).add_argument("as_of", type=int)
    command(_purge).add_argument(
        "users", help="Parquet file or folder with a column user_id"
    )
    for sub in map(command, (_repair, _reconcile)):
        sub.add_argument("first", type=day)
        sub.add_argument("last", type=day)
    player_load = command(_players)
    player_load.add_argument("method", choices=PLAYER_LOAD_METHODS)
    player_load.add_argument("last", type=int)

    for run, periods in {
        _backfill: "first last",
        _load: "period",
        _catch_up: "last",
    }.items():
        sub = command(run)
        sub.add_argument("table", choices=YEARLY_TABLES + DAILY_TABLES)
        for name in periods.split():
            sub.add_argument(name, type=parse_period, help="a year or a date")

    for run in (_land, _merge_lines):
        command(run).add_argument(
            "--received-from", type=day, help="default: all deliveries"
        )

    stream = command(_stream)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '10 minutes'; default: stop when caught up"
    )
    stream.add_argument("--lateness-hours", type=float, default=24)
    stream.add_argument("--as-of", type=int, default=LAST_YEAR)

    query = command(_query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("--output", help="a new folder for the whole result")
    return parser
