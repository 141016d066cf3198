"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import os
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from nadirflow import schemas
from nadirflow.analytics.health import vehicle_activity
from nadirflow.analytics.serving import live_overview
from nadirflow.constants import RETENTION_SECONDS
from nadirflow.jobs import archive, backlog, maintenance, publishing, reporting
from nadirflow.plans.catalog import get_named_queries
from nadirflow.session import build_session
from nadirflow.sources.database import PositionDatabase
from nadirflow.sources.keyed import KeyedTable
from nadirflow.sources.lake import Quarantine
from nadirflow.sources.positions import FirstMessageTable, PositionTable
from nadirflow.sources.store import PositionStore
from nadirflow.sources.tables import stream_parquet
from nadirflow.sources.topics import open_topic
from nadirflow.sources.world import world_bands
from nadirflow.streaming import deliveries, sequences, transport, vehicles
from nadirflow.streaming.ingest import Ingest, land_messages
from nadirflow.streaming.producer import start_producer
from nadirflow.streaming.progress import run_with_progress
from nadirflow.streaming.runner import DRAIN_TRIGGER, LIVE_TRIGGER, Sink

# JDBC credentials are read from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "NADIRFLOW_DB_USER",
    "password": "NADIRFLOW_DB_PASSWORD",
}

# Maps each live table to the function that starts its stream and the names of its input options.
_LIVE_TABLES = {
    "lake": (land_messages, ["topic"]),
    "latest-positions": (vehicles.latest_positions, ["topic"]),
    "statistics": (vehicles.running_statistics, ["positions"]),
    "sliding-metrics": (vehicles.sliding_metrics, ["positions"]),
    "site-contacts": (vehicles.contacts_per_site, ["positions", "sites"]),
    "sessions": (sequences.fresh_sessions, ["topic"]),
    "stale-alerts": (sequences.stale_alerts, ["positions"]),
    "region-entries": (sequences.region_entries, ["positions", "bands"]),
    "throughput": (transport.topic_throughput, ["topic"]),
    "availability": (transport.service_availability, ["polls"]),
    "deliveries": (deliveries.poll_deliveries, ["polls", "topic"]),
}

_OPTIONS = {
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "NAME",
        "help": "see `list`",
    },
    "live_table": {"choices": list(_LIVE_TABLES)},
    "path": {"help": "folder of the table"},
    "--data": {"help": "folder of the input tables"},
    "--topic": {
        "type": open_topic,
        "help": "kafka://host:port/name, or a folder of messages",
    },
    "--polls": {"help": "Parquet path of the pollers' log"},
    "--place-member": {
        "default": schemas.LOCATION_FIELD,
        "help": "JSON member with the coordinates",
    },
    "--positions": {"help": "Parquet path of positions"},
    "--attempts": {"help": "Parquet path of the ingest writer's log"},
    "--bands": {
        "help": "Parquet path of region bands; default: a coarse map of the world"
    },
    "--sites": {"help": "Parquet path of ground sites"},
    "--latest": {"help": "folder of the live table latest_positions"},
    "--statistics": {"help": "folder of the live table running_statistics"},
    "--table": {"help": "name of the position table"},
    "--jdbc-url": {"help": "database that holds the table; default: Spark's catalog"},
    "--jdbc-driver": {
        "help": "class of the JDBC driver, if its jar comes with the submitted job"
    },
    "--target": {"help": "folder for the output"},
    "--checkpoint": {"help": "durable folder for the stream's offsets and state"},
    "--quarantine": {"type": Quarantine, "help": "folder for rejected messages"},
    "--progress": {"help": "folder for a table of the stream's own progress"},
    "--trigger": {
        "default": LIVE_TRIGGER,
        "help": f"time between batches, or '{DRAIN_TRIGGER}' to end when done",
    },
    "--batch-limit": {
        "type": int,
        "help": "most messages (Kafka) or files (folder) per batch",
    },
    "--lateness": {
        "help": "forget state after this time, e.g. '7 days'; default: never"
    },
    "--as-of": {"type": int, "help": "epoch second to treat as now"},
    "--since": {
        "type": int,
        "help": "epoch second from whose hour on to check; default: all",
    },
    "--keep": {
        "type": int,
        "default": RETENTION_SECONDS,
        "help": "seconds of history to keep",
    },
    "--whole-dates": {
        "action": "store_true",
        "help": "delete only dates that wholly expired",
    },
    "--increment": {"type": int, "help": "number of this increment, counting from 0"},
    "--replace": {"action": "store_true", "help": "drop the table first if it exists"},
    "--superseded": {
        "action": "store_true",
        "help": "list the folders that may be expired",
    },
}


def _resolve_as_of(args: Namespace) -> int:
    return int(time.time()) if args.as_of is None else args.as_of


def _build_retention(args: Namespace) -> maintenance.Retention:
    return maintenance.Retention(args.keep, args.whole_dates)


def _store(spark: SparkSession, args: Namespace) -> PositionStore:
    if args.jdbc_url:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return PositionDatabase(
            spark, args.jdbc_url, args.table, credentials, driver=args.jdbc_driver
        )
    return PositionTable(spark, args.table)


def _load_region_bands(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        spark.read.schema(schemas.REGION_BAND).parquet(path)
        if path
        else world_bands(spark)
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query on a data folder, and show its result or write it to a new folder."""
    query_kwargs = {} if args.as_of is None else {"as_of": args.as_of}
    result = get_named_queries()[args.name](spark, args.data, **query_kwargs)
    return result.write.parquet(args.target) if args.target else result


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one message per poll, falling back to the nominal orbit model for failed polls."""
    polls = spark.read.schema(schemas.POLL).parquet(args.polls)
    publishing.publish_polls(polls, args.topic, args.place_member)


def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish polls continuously as they are logged, resuming from the checkpoint."""
    polls = stream_parquet(spark, args.polls, schemas.POLL, args.batch_limit)
    producer = start_producer(
        polls, args.topic, args.checkpoint, args.trigger, args.place_member
    )
    producer.awaitTermination()


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Backfill a topic from the stored positions."""
    publishing.republish_positions(_store(spark, args).read(), args.topic)


def _load(spark: SparkSession, args: Namespace) -> int:
    """Create the position table if needed, and load historical data into it."""
    table = PositionTable(spark, args.table)
    return table.load(spark.read.parquet(args.positions), replace=args.replace)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the position table, resuming from the checkpoint."""
    target = _store(spark, args)
    batch_options = (args.trigger, args.batch_limit)
    if not args.jdbc_url:
        target = FirstMessageTable.where_possible(spark, args.table)
    job = Ingest(args.topic, target, args.checkpoint, args.quarantine, *batch_options)
    if args.progress:
        run_with_progress(job, args.progress)
    else:
        job.run()


def _merge(spark: SparkSession, args: Namespace) -> backlog.MergeCounts:
    """Insert a backlog of messages into the position table in a single batch."""
    return backlog.merge_backlog(
        args.topic.read(spark), _store(spark, args), args.quarantine
    )


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill readings from failed batches that were never successfully retried."""
    table = _store(spark, args)
    attempts = spark.read.parquet(args.attempts)
    return backlog.recover_lost_batches(
        args.topic.read(spark), attempts, table.read(), table
    )


def _activity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which vehicles are reporting, for example after a restart."""
    return vehicle_activity(_store(spark, args).read(), _resolve_as_of(args))


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check health, delete expired rows and save the report. Intended to run every five minutes."""
    return maintenance.run_monitoring(
        _store(spark, args), _resolve_as_of(args), args.target, _build_retention(args)
    )


def _cleanup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete expired rows and report the results per date."""
    return maintenance.clean_up(
        _store(spark, args), _resolve_as_of(args), _build_retention(args)
    )


def _archive(spark: SparkSession, args: Namespace) -> archive.ArchiveCounts:
    """Move expired rows from a database table into a date-partitioned Parquet archive."""
    archiver = archive.DatabaseArchive(_store(spark, args), args.target)
    return archiver.move_expired(_resolve_as_of(args), _build_retention(args))


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files into larger, time-sorted ones. Stop other writers to the table first."""
    return maintenance.compact(PositionTable(spark, args.table))


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the dashboard's serving tables."""
    positions = _store(spark, args).read()
    bands = _load_region_bands(spark, args.bands)
    return reporting.refresh_dashboard(
        positions, bands, _resolve_as_of(args), args.target
    )


def _overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the dashboard's overview from two live tables, without reading any history."""
    tables = (
        KeyedTable.open(spark, path).read() for path in (args.latest, args.statistics)
    )
    return live_overview(*tables, _load_region_bands(spark, args.bands))


def _quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the data quality report and show its alerts. Intended to run hourly."""
    reports = reporting.QualityReports(spark, args.target)
    reports.check(_store(spark, args).read(), args.since)
    return reports.alerts.read()


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental batch of positions into the hourly rollup."""
    increment = spark.read.schema(schemas.POSITION).parquet(args.positions)
    reporting.HourlyRollup(spark, args.target).merge(increment, args.increment)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a live table up to date. Streaming source folders must be append-only."""
    limit = args.batch_limit
    readers = {
        "topic": lambda topic: topic.stream(spark, limit),
        "polls": lambda path: stream_parquet(spark, path, schemas.POLL, limit),
        "positions": lambda path: stream_parquet(spark, path, schemas.POSITION, limit),
        "sites": spark.read.schema(schemas.GROUND_SITE).parquet,
        "bands": lambda path: _load_region_bands(spark, path),
    }
    start_stream, inputs = _LIVE_TABLES[args.live_table]
    sink = Sink(args.target, args.checkpoint, args.trigger, args.lateness)
    return start_stream(
        *(readers[name](getattr(args, name)) for name in inputs), sink
    ).final()


def _show(spark: SparkSession, args: Namespace) -> DataFrame | str:
    """Show the current contents of a live table or report, or list its superseded folders."""
    table = KeyedTable.open(spark, args.path)
    return "\n".join(table.superseded_folders()) if args.superseded else table.read()


# Arguments for each command; those in brackets are optional.
_COMMANDS: dict[Callable[[SparkSession, Namespace], object], str] = {
    _query: "name --data [--as-of] [--target]",
    _publish: "--polls --topic [--place-member]",
    _produce: "--polls --topic --checkpoint [--place-member] [--trigger] [--batch-limit]",
    _republish: "--table [--jdbc-url] --topic",
    _load: "--positions --table [--replace]",
    _ingest: (
        "--topic --table [--jdbc-url] --checkpoint --quarantine "
        "[--trigger] [--batch-limit] [--progress]"
    ),
    _merge: "--topic --table [--jdbc-url] --quarantine",
    _recover: "--topic --attempts --table [--jdbc-url]",
    _activity: "--table [--jdbc-url] [--as-of]",
    _monitor: "--table [--jdbc-url] --target [--as-of] [--keep] [--whole-dates]",
    _cleanup: "--table [--jdbc-url] [--as-of] [--keep] [--whole-dates]",
    _archive: "--table --jdbc-url --target [--as-of] [--keep] [--whole-dates]",
    _compact: "--table",
    _dashboard: "--table [--jdbc-url] --target [--bands] [--as-of]",
    _overview: "--latest --statistics [--bands]",
    _quality: "--table [--jdbc-url] --target [--since]",
    _rollup: "--positions --target --increment",
    _watch: (
        "live_table [--topic] [--polls] [--positions] [--sites] [--bands] --target --checkpoint "
        "[--trigger] [--batch-limit] [--lateness]"
    ),
    _show: "path [--superseded]",
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, or exit with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(prog="nadirflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")
    for handler, usage in _COMMANDS.items():
        command = commands.add_parser(
            handler.__name__[1:], help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for token in usage.split() + ["[--jdbc-driver]"] * ("--jdbc-url" in usage):
            required_kwargs = {"required": True} if token.startswith("--") else {}
            command.add_argument(
                token.strip("[]"), **_OPTIONS[token.strip("[]")], **required_kwargs
            )

    args = parser.parse_args(argv)
    if args.command == "watch":
        for name in _LIVE_TABLES[args.live_table][1]:
            if name != "bands" and getattr(args, name) is None:
                parser.error(f"{args.live_table} needs --{name}")
    if args.command == "query" and args.as_of is not None:
        if "as_of" not in inspect.signature(get_named_queries()[args.name]).parameters:
            parser.error(f"{args.name} doesn't depend on --as-of")
    return args


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and print its result."""
    result = args.run(spark, args)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse(argv)
    if args.command == "list":
        queries = sorted(get_named_queries().items())
        print("\n".join(f"{name:28}{query.__doc__}" for name, query in queries))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nadirflow").setLevel(logging.INFO)
    # Catalog tables need a persistent metastore to remain available across runs.
    uses_catalog = getattr(args, "table", None) and not getattr(args, "jdbc_url", None)
    settings = {"spark.sql.catalogImplementation": "hive"} if uses_catalog else {}
    with build_session(f"nadirflow {args.command}", settings=settings) as spark:
        execute(spark, args)
