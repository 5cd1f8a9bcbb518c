"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from transitloom.functions.clock import FEED_TIME_ZONE
from transitloom.operators.gtfs.feed import Publication
from transitloom.operators.quality.export_checks import check_feed_integrity
from transitloom.operators.timetable.upkeep import (
    without_past_service,
    without_unused_stops,
)
from transitloom.plans.exporting import clean_feed, export_feed
from transitloom.plans.history import rebuild_past_days
from transitloom.plans.importing import import_deliveries
from transitloom.plans.indexes import index_calendars, index_planning
from transitloom.plans.maintenance import refresh_timetable, load_live_timetable
from transitloom.plans.publishing import PublishRequest
from transitloom.plans.releases import ReleaseLog
from transitloom.plans.retention import plan_retention
from transitloom.queries.catalogue import QUERIES
from transitloom.session import build_session
from transitloom.sources.archive import TYPE_PREFIX, FolderArchive
from transitloom.sources.feed import copy_as_single_files, read_feed
from transitloom.sources.settings import dutch_owner_settings, read_owner_settings
from transitloom.sources.storage import join_path
from transitloom.sources.timetable import Timetable, save_table
from transitloom.streaming import monitors, tables
from transitloom.streaming.deliveries import FolderWatcher

_STREAMING_JOBS = {
    "planning-index": tables.index_planning,
    "calendars": tables.follow_calendars,
    "passtimes": tables.follow_planning,
    "history": tables.ingest,
    "volume": monitors.watch_volume,
    "freshness": monitors.watch_freshness,
    "planning-waits": monitors.watch_planning_waits,
}

_ARGUMENTS = {
    "calendar_dir": {"help": "folder of gzip calendar deliveries"},
    "planning_dir": {"help": "folder of gzip planning deliveries"},
    "planning_dirs": {"nargs": "+", "help": "folders of gzip planning deliveries"},
    "index_dir": {"help": "folder of the stored indexes"},
    "snapshot_dir": {"help": "folder of the ten timetable tables"},
    "feed_dir": {"help": "folder of the GTFS feed"},
    "work_dir": {
        "help": "folder for indexes, snapshots and progress, kept between runs"
    },
    "target_dir": {"help": "folder for the result"},
    "live_dir": {"help": "folder of the refreshed tables, kept between runs"},
    "data_dir": {"help": "folder with an unpacked archive and a stored timetable"},
    "job": {"choices": _STREAMING_JOBS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the feed's local time (default: now)",
    },
    "--type-prefix": {
        "default": TYPE_PREFIX,
        "help": "a header's type, up to 'calendar'",
    },
    "--index-dir": {
        "help": "keep the indexes here, so that old files are not read again"
    },
    "--skip-infopoints": {
        "action": "store_true",
        "help": "drop dummy calls and their stops",
    },
    "--strict": {
        "action": "store_true",
        "help": "load nothing if any record is rejected",
    },
    "--publisher-name": {"required": True},
    "--publisher-url": {"required": True},
    "--feed-version": {"help": "default: the time of export"},
    "--owner-settings": {
        "help": "Parquet table of settings (default: the Dutch operators)"
    },
    "--single-files": {
        "metavar": "DIR",
        "help": "also copy the feed here as plain files",
    },
    "--live-dir": {
        "help": "take passtimes and timing points from this folder of 'refresh'"
    },
    "--shapes": {
        "action": "store_true",
        "help": "add shapes.txt, and a shape to each trip",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "publish even a feed without trips",
    },
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--interval": {
        "type": int,
        "help": "keep running, and look for files every so many seconds",
    },
    "--target-dir": {"help": "also store the whole result here, as a Parquet table"},
}
_ARCHIVE_OPTIONS = "--as-of --type-prefix"
_FEED_OPTIONS = "--publisher-name --publisher-url --feed-version --owner-settings --single-files --shapes"
_PUBLISH_OPTIONS = f"--skip-infopoints --allow-empty {_FEED_OPTIONS}"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = args.run(build_session(), args)
    if result_df is not None:
        result_df.show(truncate=False)


def _retention(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decide which deliveries are still needed."""
    source_dirs = args.calendar_dir, args.planning_dir
    options = args.type_prefix, args.index_dir
    plan_df = plan_retention(spark, *source_dirs, args.as_of, args.target_dir, *options)
    return plan_df.groupBy("folder", "verdict", "safe_to_apply").count()


def _index_calendars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select the current calendar for each subscription."""
    return index_calendars(
        spark, args.calendar_dir, args.as_of, args.index_dir, args.type_prefix
    )


def _index_planning(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add new planning files to the index."""
    return index_planning(spark, args.planning_dirs, args.index_dir).drop("path")


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the current deliveries into a snapshot."""
    return import_deliveries(
        spark,
        args.calendar_dir,
        args.planning_dir,
        args.as_of,
        args.snapshot_dir,
        index_dir=args.index_dir,
        skip_infopoints=args.skip_infopoints,
        strict=args.strict,
        type_prefix=args.type_prefix,
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the latest planning to a live copy of a snapshot, without a full import."""
    archive = FolderArchive.scan(spark, planning_dirs=[args.planning_dir])
    report_df = refresh_timetable(
        archive, Timetable.read(spark, args.snapshot_dir), args.live_dir
    )
    return report_df.groupBy().sum()


def _trim(spark: SparkSession, args: Namespace) -> None:
    """Copy a snapshot, dropping past dates, expired service groups and unused stops."""
    trimmed = without_past_service(
        Timetable.read(spark, args.snapshot_dir), args.as_of.date()
    )
    without_unused_stops(trimmed).write(args.target_dir)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a snapshot as a GTFS feed."""
    snapshot = Timetable.read(spark, args.snapshot_dir)
    if args.live_dir:
        snapshot = load_live_timetable(spark, snapshot, args.live_dir)
    options = args.feed_dir, _build_publication(args), args.shapes
    return _finalize_feed(
        export_feed(snapshot, _load_owner_settings(spark, args), *options), args
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline from deliveries to a feed; rerun with the same --as-of to resume."""
    request = PublishRequest(
        calendar_dir=args.calendar_dir,
        planning_dir=args.planning_dir,
        as_of=args.as_of,
        feed_dir=args.feed_dir,
        publication=_build_publication(args),
        work_dir=args.work_dir,
        skip_infopoints=args.skip_infopoints,
        type_prefix=args.type_prefix,
        shapes=args.shapes,
        allow_empty=args.allow_empty,
    )
    release = ReleaseLog(spark, args.work_dir).publish(
        request, _load_owner_settings(spark, args)
    )
    if release.refusal:
        raise SystemExit(
            f"{release.refusal} Pass --allow-empty to publish it all the same."
        )
    return _finalize_feed(release.written, args)


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy an exported feed, dropping duplicate IDs, dangling references and unused records."""
    return clean_feed(spark, args.feed_dir, args.target_dir).groupBy("file_name").sum()


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild each past day's journeys as of the start of that day."""
    dirs = (args.calendar_dir, args.planning_dir)
    dates = (args.first_day, args.as_of.date())
    df = rebuild_past_days(
        spark, *dirs, *dates, args.target_dir, type_prefix=args.type_prefix
    )
    return df.groupBy("operationdate").count().orderBy("operationdate")


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count dangling references and duplicate IDs in an exported feed."""
    violations_df = check_feed_integrity(read_feed(spark, args.feed_dir))
    if args.target_dir:
        violations_df = save_table(violations_df, args.target_dir, "feed_faults")
    return violations_df.groupBy("rule").count()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the deliveries it has not yet processed."""
    log_dir = join_path(args.target_dir, "landing_log")
    watcher = FolderWatcher(spark, log_dir, [args.calendar_dir], [args.planning_dir])
    stream = watcher.stream(
        f"{args.interval} seconds" if args.interval else None, args.type_prefix
    )
    options = {"as_of": args.as_of} if args.job == "calendars" else {}
    query = _STREAMING_JOBS[args.job](stream, args.target_dir, **options)
    while args.interval and not query.awaitTermination(args.interval):
        watcher.look()
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    return (
        save_table(result_df, args.target_dir, args.name)
        if args.target_dir
        else result_df
    )


def _load_owner_settings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.owner_settings:
        return read_owner_settings(spark, args.owner_settings)
    return dutch_owner_settings(spark)


def _build_publication(args: Namespace) -> Publication:
    return Publication(args.publisher_name, args.publisher_url, args.feed_version)


def _finalize_feed(manifest_df: DataFrame, args: Namespace) -> DataFrame:
    if args.single_files:
        copy_as_single_files(manifest_df.sparkSession, args.feed_dir, args.single_files)
    return manifest_df.select("file_name", "row_count")


def _build_parser() -> ArgumentParser:
    inputs = f"calendar_dir planning_dir {_ARCHIVE_OPTIONS}"
    commands = {
        "retention": (_retention, f"{inputs} target_dir --index-dir"),
        "index-calendars": (
            _index_calendars,
            f"calendar_dir index_dir {_ARCHIVE_OPTIONS}",
        ),
        "index-planning": (_index_planning, "planning_dirs index_dir"),
        "import": (
            _import,
            f"{inputs} snapshot_dir --index-dir --skip-infopoints --strict",
        ),
        "refresh": (_refresh, "planning_dir snapshot_dir live_dir"),
        "trim": (_trim, "snapshot_dir target_dir --as-of"),
        "export": (_export, f"snapshot_dir feed_dir --live-dir {_FEED_OPTIONS}"),
        "publish": (_publish, f"{inputs} work_dir feed_dir {_PUBLISH_OPTIONS}"),
        "clean": (_clean, "feed_dir target_dir"),
        "history": (_history, f"{inputs} target_dir --first-day"),
        "check": (_check, "feed_dir --target-dir"),
        "watch": (_watch, f"job {inputs} target_dir --interval"),
        "query": (_query, "name data_dir --target-dir"),
    }
    now = datetime.now(ZoneInfo(FEED_TIME_ZONE)).replace(tzinfo=None, microsecond=0)
    parser = ArgumentParser(prog="transitloom", description="Timetable jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, as_of=now)
    return parser
