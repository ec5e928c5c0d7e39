"""Command-line interface for running jobs from a scheduler or terminal. Every command is safe to retry after a failure."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotlake.bronze.migration import MIGRATED, migrate
from lotlake.bronze.polls import hdb_snapshots, lta_snapshots
from lotlake.functions.keys import LakeLayout
from lotlake.gold.incremental import IncrementalWeeklyStats
from lotlake.gold.marts import DATABASE, GoldMarts
from lotlake.gold.nightly import run_night
from lotlake.plans.catalog import QUERIES
from lotlake.session import BODY_SCAN_TUNING, build_session
from lotlake.silver import build
from lotlake.silver.backfill import backfill
from lotlake.silver.cutover import rehearse_cutover
from lotlake.sources.bronze_stores import BronzeLake, ObjectTable, SnapshotStore
from lotlake.sources.silver_lake import SilverLake
from lotlake.sources.tables import read_table, stream_table
from lotlake.streaming.alerts import FullAlerts
from lotlake.streaming.chain import SilverState
from lotlake.streaming.current_state import LatestState, LiveEta
from lotlake.streaming.hot_silver import HotSilver, UnbuiltDayError
from lotlake.streaming.hourly import HourlyAvailability
from lotlake.streaming.landing import HdbLandingJob, LtaLandingJob
from lotlake.streaming.sessions import FeedSessions
from lotlake.streaming.trip_answers import TripRecommendations

log = logging.getLogger(__name__)

_INGESTION_JOBS = (LtaLandingJob, HdbLandingJob, HotSilver, SilverState)
_SERVING_JOBS = (
    LatestState,
    LiveEta,
    FeedSessions,
    HourlyAvailability,
    FullAlerts,
    TripRecommendations,
)
STREAM_JOBS = {job.name: job for job in _INGESTION_JOBS + _SERVING_JOBS}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotlake").setLevel(logging.INFO)
    try:
        args.run(spark or _create_session(args), args)
    except (build.InvalidSnapshotError, UnbuiltDayError) as error:
        log.error("a day was refused: %s", error)
        return 1
    return 0


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build snapshots from both pollers' logs and write them to bronze."""
    bronze = BronzeLake(spark, args.lake)
    bronze.land("lta", lta_snapshots(read_table(spark, args.tables, "lta_pages")))
    bronze.land("hdb", hdb_snapshots(read_table(spark, args.tables, "hdb_responses")))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small snapshot files of completed days into a few large files for faster reads."""
    bronze = BronzeLake(spark, args.lake)
    bronze.compact(args.days or None)
    if args.retired:
        bronze.retired().write.text(args.retired)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy bronze to the envelope format with a 'values' array, and compare the silver output of both formats."""
    original = BronzeLake(spark, args.lake)
    migrated = BronzeLake(spark, args.lake, MIGRATED)
    migrate(original.files(), migrated)
    _show(rehearse_cutover(original, migrated).orderBy("day", ascending=False))


def _build_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver for the day before the trigger time."""
    layout = LakeLayout(
        **{field.name: getattr(args, field.name) for field in fields(LakeLayout)}
    )
    bronze = _open_bronze_store(spark, args, layout)
    if args.quarantine:
        build.build_with_quarantine(
            bronze.files([build.data_day(args.time)]), args.lake, layout=layout
        )
    else:
        build.build_day(spark, args.lake, args.time, bronze, layout=layout)


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the days scheduled by the daily triggers, then publish gold."""
    outcomes = run_night(
        read_table(spark, args.tables, "schedule_events"), args.lake, args.database
    )
    _show(outcomes.orderBy("data_day", ascending=False))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the days scheduled by the daily triggers that have not been built yet."""
    events = read_table(spark, args.tables, "schedule_events")
    _show(
        backfill(events, _open_bronze_store(spark, args), args.lake).orderBy(
            "data_day", ascending=False
        )
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild any of the given days that have late-arriving files missed by the daily run."""
    with build.checked_snapshots(
        _open_bronze_store(spark, args).files(args.days)
    ) as snapshots:
        _show(
            build.repair_late_days(snapshots, SilverLake(spark, args.lake)).orderBy(
                "day"
            )
        )


def _cut_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver for completed days and switch readers of the hot table over to it."""
    job = HotSilver(spark, args.lake)
    job.hand_over(_open_bronze_store(spark, args), args.days)
    for path in job.retire():
        log.info("no longer read: %s", path)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the gold marts from the silver layer, replacing the existing tables."""
    GoldMarts(spark, args.lake, args.database).publish(
        SilverLake(spark, args.lake).read()
    )


def _refresh_week(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new and rebuilt silver days into the typical-week table."""
    IncrementalWeeklyStats(spark, args.lake).refresh(
        SilverLake(spark, args.lake), args.backlog_until
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[args.job](spark, args.lake)
    if args.tables is None and job.follows != "bronze_files":
        raise SystemExit(
            f"{job.name} follows the table {job.follows}, so it needs --tables"
        )
    if isinstance(job, LiveEta | TripRecommendations):
        job.learn(SilverLake(spark, args.lake).read())
    if job.follows != "bronze_files":
        job.start(
            stream_table(spark, args.tables, job.follows), args.every
        ).awaitTermination()
    elif args.tables:
        job.start(
            ObjectTable(spark, args.tables).stream(), args.every
        ).awaitTermination()
    else:
        bronze = BronzeLake(spark, args.lake)
        query = job.start(bronze.stream(), args.every)
        while query.awaitTermination(args.sweep_seconds) is False:
            bronze.announce()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and write its result or show the first rows."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _open_bronze_store(
    spark: SparkSession, args: argparse.Namespace, layout: LakeLayout = LakeLayout()
) -> SnapshotStore:
    return (
        ObjectTable(spark, args.export)
        if args.export
        else BronzeLake(spark, args.lake, layout)
    )


def _create_session(args: argparse.Namespace) -> SparkSession:
    scans_bodies = args.command in ("land", "stream") or getattr(args, "export", None)
    return build_session(
        f"lotlake {args.command}", settings=BODY_SCAN_TUNING if scans_bodies else None
    )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_iso_time(text: str) -> str:
    try:
        return datetime.fromisoformat(text).isoformat()
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text!r} is not an ISO 8601 time") from None


def _build_parser() -> argparse.ArgumentParser:
    lake, tables, bronze, days = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "--lake", required=True, help="the folder above level=bronze and level=silver"
    )
    tables.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    days.add_argument("days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD")
    bronze.add_argument(
        "--export",
        metavar="TABLES",
        help="read snapshots from the bronze_files table in this folder",
    )

    parser = argparse.ArgumentParser(prog="lotlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("land", _land, lake, tables)
    compact = add_command("compact", _compact, lake)
    compact.add_argument(
        "days", nargs="*", type=date.fromisoformat, help="by default all but the newest"
    )
    compact.add_argument(
        "--retired", help="a new folder for the list of files that may now expire"
    )
    add_command("migrate", _migrate, lake)
    daily = add_command("build-day", _build_day, lake, bronze)
    daily.add_argument(
        "--time",
        type=_parse_iso_time,
        default=datetime.now(UTC).isoformat(),
        help="ISO 8601; default now",
    )
    daily.add_argument(
        "--quarantine",
        action="store_true",
        help="set invalid files aside instead of failing",
    )
    for field in fields(LakeLayout):
        daily.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="default: %(default)s",
        )
    add_command("night", _run_nightly, lake, tables).add_argument(
        "--database", default=DATABASE
    )
    add_command("backfill", _backfill, lake, tables, bronze)
    add_command("repair", _repair, lake, bronze, days)
    add_command("hand-over", _cut_over, lake, bronze, days)
    add_command("publish", _publish, lake).add_argument("--database", default=DATABASE)
    refresh = add_command("refresh-week", _refresh_week, lake)
    refresh.add_argument(
        "--backlog-until",
        type=datetime.fromisoformat,
        help="merge earlier loads in one step",
    )

    stream = add_command("stream", _stream, lake)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--tables",
        help="follow a table in this folder instead of the lake's snapshot files",
    )
    stream.add_argument(
        "--every",
        help="an interval such as '10 minutes'; by default stop once caught up",
    )
    stream.add_argument(
        "--sweep-seconds",
        type=int,
        help="how often to look for files of stand-alone pollers",
    )

    query = add_command("query", _query, tables)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", help="a new folder for the result, in Parquet")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser
