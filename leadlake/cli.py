"""The command line: one command per job, for a scheduler to call. A failed job exits with an error."""

import argparse
import inspect
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadlake.entities import DATABASE_TABLES, ENTITIES, FEEDS, INCREMENTAL_TABLES
from leadlake.plans import extract, feeds, gold, landing, loads, refresh, reload, repair
from leadlake.plans.dimensions import COUNSELOR_HISTORY, LEAD_HISTORY, USER_HISTORY
from leadlake.quality.profile import count_rows
from leadlake.reports import discover_reports
from leadlake.runtime import create_small_df
from leadlake.session import build_session
from leadlake.sources.archive import Archive
from leadlake.sources.bronze_csv import profile_cast_failures
from leadlake.sources.database import Database
from leadlake.sources.files import Files
from leadlake.sources.json_lines import read_lines
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.rest import FETCH_LIMIT
from leadlake.sources.tables import Tables
from leadlake.streaming import bursts, customer_value, leads, payment_health, refine
from leadlake.streaming.bronze import bronze_stream
from leadlake.streaming.landing import BUFFER_BYTES, land_buffered
from leadlake.streaming.runner import file_stream

MAX_DISPLAY_ROWS = 50

# Each live table's job, and the entities whose bronze files it follows.
TRACKERS = {
    "user_history": (partial(leads.track_history, USER_HISTORY), ["users"]),
    "counselor_history": (
        partial(leads.track_history, COUNSELOR_HISTORY),
        ["counselors"],
    ),
    "lead_history": (partial(leads.track_history, LEAD_HISTORY), ["opportunities"]),
    "lead_state": (leads.track_lead_state, ["lead_status_history"]),
    "payment_health": (payment_health.track_payment_health, ["payments"]),
    "customer_value": (customer_value.track_customer_value, ["payments", "refunds"]),
    "activity_bursts": (bursts.track_activity_bursts, ["activities"]),
}

Arguments = argparse.Namespace


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export database tables to bronze, from their watermarks on."""
    settings = (
        dict(args.cursor),
        timedelta(hours=args.lookback_hours),
        args.distrust_future_times,
    )
    return extract.export_tables(
        _open_database(spark, args), _open_lake(spark, args), args.tables, *settings
    )


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare silver with the database, and fill in what the extracts missed."""
    return repair.repair_silver(
        _open_database(spark, args).raw, _open_lake(spark, args), args.tables
    )


def _land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch the API feeds and land them in bronze."""
    endpoints = defaultdict(list)
    for feed, url in args.endpoint:
        if feed not in FEEDS:
            raise SystemExit(f"Unknown feed {feed}; choose from {', '.join(FEEDS)}")
        endpoints[feed].append(url)
    if args.preview:
        return landing.preview_feeds(spark, endpoints, args.limit)
    lines = landing.fetch_feeds(spark, endpoints, args.limit)
    return landing.delivery_totals(landing.land_feeds(lines, _open_lake(spark, args)))


def _buffer(spark: SparkSession, args: Arguments) -> None:
    """Land the JSON lines that arrive in an inbox, closing each bronze file by size or after the interval."""
    lines = read_lines(file_stream(spark), args.inbox).withColumnRenamed(
        "landed_at", "arrived_at"
    )
    land_buffered(
        lines, _open_lake(spark, args), args.feed, args.every, args.max_bytes
    ).awaitTermination()


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Add an archive of extracts to bronze."""
    _require_paths(spark, args.archive)
    archive = Archive(spark, args.archive)
    loads.land_load(
        _open_lake(spark, args),
        {name: archive.raw(name) for name in ENTITIES if archive.has(name)},
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new bronze files into the silver tables."""
    lake = _open_lake(spark, args)
    _require_paths(spark, lake.bronze_root)
    return refresh.refresh_silver(lake, args.tables)


def _screen(spark: SparkSession, args: Arguments) -> DataFrame:
    """Type a table's bronze CSV and give each row's verdict, leaving silver alone."""
    lake = _open_lake(spark, args)
    if args.cells:
        return profile_cast_failures(
            spark, lake.bronze(args.table), ENTITIES[args.table]
        )
    return refresh.validate_bronze(lake, args.table)


def _refine(spark: SparkSession, args: Arguments) -> None:
    """Clean a feed's new bronze files, or announced ones, one by one, and set bad lines aside."""
    lake = _open_lake(spark, args)
    if args.feed:
        refine.process_landed_files(lake, args.feed, args.every).awaitTermination()
    else:
        announcements = create_small_df(
            spark, [(key,) for key in args.key], "object_key string"
        )
        feeds.process_feed_files(lake, feeds.read_announced_lines(lake, announcements))


def _gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the gold star, or bring it up to date with what has changed."""
    lake = _open_lake(spark, args)
    _require_paths(spark, lake.bronze_root, lake.silver_root)
    return (
        gold.refresh_star(lake) if args.incremental else gold.publish_star(lake, lake)
    )


def _track(spark: SparkSession, args: Arguments) -> None:
    """Keep a live gold table up to date from bronze."""
    lake, (start, names) = _open_lake(spark, args), TRACKERS[args.table]
    query = start(
        *[bronze_stream(lake, name, args.table, args.every) for name in names],
        lake,
        args.every,
    )
    if args.every:
        spark.streams.awaitAnyTermination()
    else:
        query.awaitTermination()


def _reload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Empty the database's eleven tables and load them with a folder's current rows."""
    database = _open_database(spark, args)
    reload.reload_database(_open_tables(spark, args), database)
    return reload.database_contents(database)


def _counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows of the database's tables."""
    return count_rows(_open_database(spark, args), list(ENTITIES))


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report on a lake or an archive."""
    return discover_reports()[args.name](spark, _open_tables(spark, args))


def _require_paths(spark: SparkSession, *folders: str) -> None:
    """Stop on a mistyped input, which would otherwise count as empty and could replace full tables."""
    if missing := [
        folder for folder in folders if not Files(spark, folder).exists(folder)
    ]:
        raise SystemExit(f"No such folder: {', '.join(missing)}")


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.bronze_root, args.silver_root, args.gold_root)


def _open_tables(spark: SparkSession, args: Arguments) -> Tables:
    if not (args.bronze_root or args.silver_root):
        return open_tables(spark, args.folder)
    lake = Lake(spark, args.folder, args.bronze_root, args.silver_root)
    _require_paths(spark, lake.bronze_root, lake.silver_root)
    return lake


def _open_database(spark: SparkSession, args: Arguments) -> Database:
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(spark, args.jdbc_url, properties, args.connections)


def _build_parser() -> argparse.ArgumentParser:
    lake, database, stream, folder, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="the lake's root folder")
    for layer in ("bronze", "silver", "gold"):
        for options in (lake, folder):
            options.add_argument(
                f"--{layer}-root",
                help=f"where {layer} lies, if not under the lake's root",
            )
    database.add_argument("--jdbc-url", required=True)
    database.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a file of name=value lines, such as user and password",
    )
    database.add_argument(
        "--connections", type=int, default=8, help="parallel connections per table"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '60 seconds'"
    )
    folder.add_argument(
        "--folder", required=True, help="a lake's root, or an archive of extracts"
    )
    result.add_argument(
        "--out",
        help="a new folder for the whole result, as Parquet; otherwise its start is shown",
    )

    parser = argparse.ArgumentParser(prog="leadlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *options: argparse.ArgumentParser, **more: object
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        purpose = job.__doc__
        added = commands.add_parser(
            name, parents=options, help=purpose, description=purpose, **more
        )
        added.set_defaults(job=job)
        return added

    export = command(_extract, lake, database, result)
    export.add_argument("--tables", nargs="+", default=DATABASE_TABLES)
    export.add_argument(
        "--cursor", nargs=2, action="append", default=[], metavar=("TABLE", "COLUMN")
    )
    export.add_argument(
        "--lookback-hours", type=float, default=extract.LOOKBACK / timedelta(hours=1)
    )
    export.add_argument(
        "--distrust-future-times",
        action="store_true",
        help="stop watermarks at the present",
    )
    command(_repair, lake, database, result).add_argument(
        "--tables", nargs="+", default=INCREMENTAL_TABLES
    )
    buffer = command(_buffer, lake, stream)
    buffer.add_argument("feed", choices=FEEDS)
    buffer.add_argument(
        "--inbox",
        required=True,
        help="the folder in which senders put files of JSON lines",
    )
    buffer.add_argument("--max-bytes", type=int, default=BUFFER_BYTES)
    land = command(_land, lake, result)
    land.add_argument(
        "--endpoint", nargs=2, action="append", required=True, metavar=("FEED", "URL")
    )
    land.add_argument(
        "--limit",
        type=int,
        default=FETCH_LIMIT,
        help="records to ask for; fills {limit} in a URL",
    )
    land.add_argument(
        "--preview",
        action="store_true",
        help="show the records instead of landing them",
    )
    command(_restore, lake).add_argument("--archive", required=True)
    command(_refresh, lake, result).add_argument(
        "--tables", nargs="+", default=list(ENTITIES)
    )
    screen = command(_screen, lake, result)
    screen.add_argument("table", choices=DATABASE_TABLES)
    screen.add_argument(
        "--cells",
        action="store_true",
        help="count the unreadable values of all columns instead",
    )
    files = command(_refine, lake, stream).add_mutually_exclusive_group(required=True)
    files.add_argument("feed", nargs="?", choices=FEEDS)
    files.add_argument(
        "--key",
        nargs="+",
        help="URL-encoded object keys, such as bronze/payments/year%%3D2024/...",
    )
    command(_gold, lake, result).add_argument("--incremental", action="store_true")
    command(_track, lake, stream).add_argument("table", choices=TRACKERS)
    command(_reload, folder, database, result)
    command(_counts, database, result)
    listing = "\n".join(
        f"{name}: {inspect.getdoc(report).splitlines()[0]}"
        for name, report in discover_reports().items()
    )
    report = command(
        _report,
        folder,
        result,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument("name", choices=discover_reports(), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.job(spark or build_session(), args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
