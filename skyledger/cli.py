"""Space-traffic history on Spark. The exit status is 1 if a download or a check failed."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import names, queries, schemas, session
from skyledger.functions import utc
from skyledger.operators.differences import TOLERANCE
from skyledger.operators.encounters import Screening
from skyledger.operators.manoeuvres import Thresholds
from skyledger.operators.quality import MIN_CATALOGUE_ROWS
from skyledger.plans import (
    archive,
    build,
    change_feed,
    change_log,
    checks,
    compaction,
    comparison,
    conjunctions,
    export,
    ingest,
    refresh,
    releases,
    retention,
)
from skyledger.sources.lake import Lake
from skyledger.sources.locations import Usage, get_total_usage
from skyledger.sources.payload_files import read_payload_files
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.jobs import DAILY_JOBS, STREAM_JOBS


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def _report_unused_files(usage: Usage) -> None:
    if usage.files:
        print(
            f"left behind: {usage.bytes} bytes in {usage.files} files, which 'unused' lists"
        )


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.responses is None:
        return None
    if args.gzip_files:
        missing_time_error = F.raise_error(
            F.concat(F.lit("no download time in the path "), "url")
        )
        files_df = read_payload_files(spark, args.responses)
        return files_df.withColumn(
            "fetched_at", F.coalesce("fetched_at", missing_time_error)
        )
    return spark.read.schema(schemas.RESPONSES).parquet(args.responses)


def _dataclass_from_args(config_cls: type, args: Namespace):
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Ingest responses, update the warehouse, screen conjunctions, and publish if checks pass."""
    config = refresh.Settings(
        today=args.today,
        screening_start=args.start,
        screening_hours=args.hours,
        screening=_dataclass_from_args(Screening, args),
        thresholds=_dataclass_from_args(Thresholds, args),
        min_catalogue_rows=args.min_catalogue_rows,
        catalogue_in_volumes=args.catalogue_in_volumes,
        allow_warnings=args.allow_warnings,
    )
    result = refresh.refresh(
        spark, args.data, _read_responses(spark, args), config, args.full_refresh
    )
    print(
        f"version {result.version.number} is {'' if result.published else 'NOT '}published"
    )
    _report_unused_files(result.left_behind)
    return result.downloads_failed or not result.published


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Archive, parse and store responses, and report on each element group."""
    elements, catalogue = ingest.ingest_all(
        _read_responses(spark, args), Lake(spark, args.data)
    )
    _write_or_show(ingest.summarise_by_group(elements.report), args)
    return elements.failed or catalogue.failed


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Load external typed Parquet snapshots into a data lake, skipping existing ones."""
    Lake(spark, args.data).add_snapshots(
        spark.read.schema(schemas.ELEMENT_SNAPSHOTS).parquet(args.elements),
        spark.read.schema(schemas.CATALOGUE_VOLUMES).parquet(args.catalogue),
    )


def _import(spark: SparkSession, args: Namespace) -> bool:
    """Import an archive of gzip files, and list those that are unreadable or rejected."""
    failed_df = archive.import_files(args.files, Lake(spark, args.data)).filter(
        "result != 'written'"
    )
    _write_or_show(failed_df, args)
    return not failed_df.isEmpty()


def _import_file(spark: SparkSession, args: Namespace) -> bool:
    """Import one uncompressed JSON or CSV file of any size as a download, parsed in parallel."""
    download_key = args.source, args.group, args.fetched_at
    report_df = archive.import_plain_file(
        args.file, Lake(spark, args.data), *download_key
    )
    _write_or_show(report_df, args)
    return report_df.first().result != "written"


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a data lake's raw archive into another data lake, and list rejected payloads."""
    _write_or_show(
        archive.replay(Lake(spark, args.data), Lake(spark, args.destination)), args
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build all twelve tables from a directory of input tables that includes state vectors."""
    _write_or_show(
        build.table_sizes(refresh.rebuild(spark, args.tables, args.warehouse)), args
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Screen a warehouse's latest orbits and overwrite its close approaches."""
    with Warehouse(spark, args.warehouse).transaction() as txn:
        conjunctions.screen_warehouse(
            txn, args.start, args.hours, _dataclass_from_args(Screening, args)
        )


def _ephemeris(spark: SparkSession, args: Namespace) -> None:
    """Write the state vectors of a warehouse's latest orbits, and list the objects that failed."""
    element_sets_df = Warehouse(spark, args.warehouse).current()[names.ELEMENT_SETS]
    states_df = conjunctions.predicted_states(
        element_sets_df, args.start, args.hours, args.step_s
    )
    _write_or_show(conjunctions.store_ephemeris(states_df, args.destination), args)


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run all data quality checks on a data lake's warehouse and snapshots."""
    lake = Lake(spark, args.data)
    snapshots = lake.elements.read(), lake.catalogue.read()
    check_options = args.min_catalogue_rows, args.catalogue_in_volumes
    report_df = checks.check_warehouse(
        lake.warehouse.current(), *snapshots, *check_options
    )
    _write_or_show(report_df, args)
    return not checks.all_passed(report_df, args.allow_warnings)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a warehouse into a few sorted files, in place or in another directory."""
    original = Warehouse(spark, args.warehouse).current()
    compacted = compaction.compact(spark, args.warehouse, args.destination)
    _write_or_show(compaction.compare_copies(original, compacted), args)
    _report_unused_files(Warehouse(spark, args.destination).left_behind(keep=1))


def _compact_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a data lake's older daily partitions, which still accept late data."""
    lake = Lake(spark, args.data)
    _write_or_show(
        compaction.compact_snapshots(lake, args.age_days).orderBy(1, 2), args
    )
    for store in lake.snapshots.values():
        _report_unused_files(get_total_usage(store.location, store.superseded()))


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Sync a warehouse with a data lake's snapshots, including late-arriving ones."""
    thresholds = _dataclass_from_args(Thresholds, args)
    version = refresh.reconcile(
        spark, args.data, args.warehouse, args.today, thresholds
    )
    print(f"the warehouse is at version {version.number}")
    _report_unused_files(Warehouse(spark, args.warehouse).left_behind(keep=1))


def _release(spark: SparkSession, args: Namespace) -> None:
    """Publish a release for each day with new data; the latest includes the published warehouse."""
    lake = Lake(spark, args.data)
    days = {day for store in lake.snapshots.values() for day in store.last_batches()}
    for day in releases.publish(lake, args.releases, days, lake.published.current()):
        print(f"released {day}")


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a data lake from releases so that 'refresh' can resume from it."""
    source_release = releases.restore(
        args.releases, Lake(spark, args.data), args.full_refresh
    )
    print(
        f"restored the warehouse of {source_release.day}"
        if source_release
        else "restored all snapshots"
    )


def _compare(spark: SparkSession, args: Namespace) -> bool:
    """Compare two warehouses by key, and exit with status 1 if they differ."""
    result = comparison.compare(spark, args.old, args.new, args.tolerance)
    _write_or_show(result.report, args)
    print("equal" if result.equal else "different")
    return not result.equal


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update element sets and manoeuvres from new snapshots, and list the changes."""
    warehouse = Warehouse(spark, args.warehouse)
    last_run = warehouse.current().state.get("run", 0)
    change_feed.sync_from_lake(
        warehouse, Lake(spark, args.data), _dataclass_from_args(Thresholds, args)
    )
    if args.fold:
        change_feed.fold(warehouse)
    _write_or_show(
        change_feed.feed(warehouse.current()).filter(F.col("run") > last_run), args
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Refresh a warehouse one day at a time, expiring superseded versions."""
    lake = Lake(spark, args.data)
    lake.require_days_from(date.min)
    stores = lake.snapshots.values()
    path = args.warehouse
    stored_days = [day for store in stores for day in store.last_batches()]
    last_day = args.today or max(stored_days, default=utc.UNIX_EPOCH.date())
    days = [last_day - timedelta(days=days_ago) for days_ago in range(args.days)]
    snapshots = (store.read() for store in stores)
    runs = retention.refresh_daily(
        path, *snapshots, days, args.keep, args.min_catalogue_rows
    )
    _write_or_show(retention.run_log(Warehouse(spark, path)).orderBy("version"), args)
    print(f"freed {sum(run.bytes_freed for run in runs)} bytes")
    _report_unused_files(Warehouse(spark, path).left_behind(args.keep))


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List directories used only by old warehouse versions, or all obsolete ones in a data lake."""
    lake = Lake(spark, args.folder)
    for warehouse in (Warehouse(spark, args.folder), lake.warehouse, lake.published):
        for folder in warehouse.unused_folders(args.keep):
            print(folder)
    for store in lake.snapshots.values():
        for folder in store.superseded():
            print((store.location / folder).path)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write orbits.json and stats.json from a warehouse."""
    exported = export.export_site(spark, args.warehouse, args.destination)
    print(
        f"exported {exported.objects} objects and {exported.approaches} close approaches"
    )


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Export each object's latest orbit as JSON Lines, for data too large for one JSON document."""
    export.export_feed(spark, args.warehouse, args.destination)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against a warehouse's tables."""
    version = Warehouse(spark, args.warehouse).current()
    change_log.register(version)
    _write_or_show(version.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(queries.discover_queries()[args.name](spark, args.tables), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream a data lake's snapshots into a table, resuming from the last checkpoint."""
    options = (
        {"lateness": timedelta(hours=args.lateness)} if args.job in DAILY_JOBS else {}
    )
    warehouse = Warehouse(spark, args.warehouse, args.keep)
    writer = STREAM_JOBS[args.job](Lake(spark, args.data), warehouse, **options)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _number(default: float, help_text: str) -> dict:
    return dict(type=type(default), default=default, help=help_text)


def _option_flags(config_cls: type) -> list[str]:
    return [f"--{field.name.replace('_', '-')}" for field in fields(config_cls)]


_ARGUMENTS = {
    "data": dict(help="data folder with the archive, the snapshots and the warehouses"),
    "tables": dict(help="folder of input tables, each stored as NAME.parquet"),
    "warehouse": dict(help="warehouse folder"),
    "folder": dict(help="warehouse folder or data folder"),
    "releases": dict(help="folder of daily releases"),
    "old": dict(help="warehouse folder to compare with"),
    "new": dict(help="warehouse folder to compare"),
    "files": dict(help="folder with one gzip file per download"),
    "file": dict(help="uncompressed payload"),
    "source": dict(
        choices=ingest.PARSERS, help="gp for elements, satcat for the catalogue"
    ),
    "group": dict(help="name of the element group or of the catalogue volume"),
    "fetched_at": dict(type=_utc_time, help="time of the download"),
    "destination": dict(help="folder to write to"),
    "responses": dict(help="Parquet table of captured responses"),
    "elements": dict(help="Parquet table of element snapshots"),
    "catalogue": dict(help="Parquet table of catalogue snapshots"),
    "statement": dict(help="SQL that names the warehouse's tables"),
    "name": dict(
        choices=queries.discover_queries(),
        metavar="name",
        help="one of the queries below",
    ),
    "job": dict(choices=STREAM_JOBS, help="table to keep current"),
    "--responses": dict(help="Parquet table of captured responses to take in first"),
    "--gzip-files": dict(
        action="store_true", help="the responses are an archive of gzip files"
    ),
    "--full-refresh": dict(action="store_true", help="rebuild from every snapshot"),
    "--today": dict(
        type=date.fromisoformat, help="first unfinished day, if not the newest one"
    ),
    "--start": dict(
        type=_utc_time, help="first time to predict, if not the newest download's"
    ),
    "--hours": _number(24.0, "how far to predict"),
    "--step-s": _number(Screening.step_s, "time between two predicted states"),
    "--threshold-km": _number(
        Screening.threshold_km, "distance under which a pass is close"
    ),
    "--co-moving-kms": _number(
        Screening.co_moving_kms, "speed under which a pair is docked"
    ),
    "--raise-km": _number(Thresholds.raise_km, "rise that counts as a manoeuvre"),
    "--lower-km": _number(Thresholds.lower_km, "drop that counts as a manoeuvre"),
    "--drag-ceiling-km": _number(
        Thresholds.drag_ceiling_km, "perigee under which drops are drag"
    ),
    "--plane-change-deg": _number(
        Thresholds.plane_change_deg, "tilt that counts as a manoeuvre"
    ),
    "--max-gap-days": _number(
        Thresholds.max_gap_days, "longest time between compared orbits"
    ),
    "--min-catalogue-rows": _number(
        MIN_CATALOGUE_ROWS, "least size of a whole catalogue"
    ),
    "--catalogue-in-volumes": dict(
        action=argparse.BooleanOptionalAction,
        default=True,
        help="count a day's volumes together",
    ),
    "--allow-warnings": dict(
        action="store_true", help="let checks of severity 'warn' fail"
    ),
    "--keep": _number(2, "number of newest versions that must stay readable"),
    "--days": _number(5, "number of days to refresh, ending with the newest"),
    "--age-days": _number(
        7, "number of days before the newest that are left as they are"
    ),
    "--fold": dict(
        action="store_true", help="also rewrite the tables with all changes so far"
    ),
    "--tolerance": _number(TOLERANCE, "difference under which two doubles are equal"),
    "--lateness": _number(0.0, "hours past midnight to wait before a day is closed"),
    "--every": dict(help="keep running, with a batch this often, such as '5 minutes'"),
    "--out": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "--rows": _number(50, "number of rows to show"),
}
_OUTPUT_OPTIONS = ("--out", "--rows")
_SCREENING_OPTIONS = ("--start", "--hours", *_option_flags(Screening))
_CHECK_OPTIONS = ("--min-catalogue-rows", "--catalogue-in-volumes", "--allow-warnings")
_INGEST_OPTIONS = (
    "--responses",
    "--gzip-files",
    "--full-refresh",
    "--today",
    *_option_flags(Thresholds),
)

_COMMANDS: dict[Callable[[SparkSession, Namespace], bool | None], Sequence[str]] = {
    _refresh: ("data", *_INGEST_OPTIONS, *_SCREENING_OPTIONS, *_CHECK_OPTIONS),
    _ingest: ("data", "responses", "--gzip-files", *_OUTPUT_OPTIONS),
    _adopt: ("data", "elements", "catalogue"),
    _import: ("files", "data", *_OUTPUT_OPTIONS),
    _import_file: ("file", "source", "group", "fetched_at", "data", *_OUTPUT_OPTIONS),
    _replay: ("data", "destination", *_OUTPUT_OPTIONS),
    _check: ("data", *_CHECK_OPTIONS, *_OUTPUT_OPTIONS),
    _stream: ("job", "data", "warehouse", "--every", "--lateness", "--keep"),
    _rebuild: ("tables", "warehouse", *_OUTPUT_OPTIONS),
    _screen: ("warehouse", *_SCREENING_OPTIONS),
    _ephemeris: (
        "warehouse",
        "destination",
        "--start",
        "--hours",
        "--step-s",
        *_OUTPUT_OPTIONS,
    ),
    _compact: ("warehouse", "destination", *_OUTPUT_OPTIONS),
    _compare: ("old", "new", "--tolerance", *_OUTPUT_OPTIONS),
    _changes: (
        "data",
        "warehouse",
        "--fold",
        *_option_flags(Thresholds),
        *_OUTPUT_OPTIONS,
    ),
    _daily: (
        "data",
        "warehouse",
        "--days",
        "--today",
        "--keep",
        "--min-catalogue-rows",
        *_OUTPUT_OPTIONS,
    ),
    _reconcile: ("data", "warehouse", "--today", *_option_flags(Thresholds)),
    _release: ("data", "releases"),
    _restore: ("releases", "data", "--full-refresh"),
    _compact_snapshots: ("data", "--age-days", *_OUTPUT_OPTIONS),
    _unused: ("folder", "--keep"),
    _export: ("warehouse", "destination"),
    _feed: ("warehouse", "destination"),
    _sql: ("warehouse", "statement", *_OUTPUT_OPTIONS),
    _query: ("name", "tables", *_OUTPUT_OPTIONS),
}


class _Help(
    argparse.ArgumentDefaultsHelpFormatter, argparse.RawDescriptionHelpFormatter
):
    """Help formatter that shows default values and preserves line breaks in the query list."""


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in queries.discover_queries().items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is _query else None,
            formatter_class=_Help,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = session.start()
    with session.scratch_space(spark):
        failed = args.run(spark, args)
    return 1 if failed else 0
