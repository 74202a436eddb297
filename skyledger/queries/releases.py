"""Warehouse versioning queries: change feeds, retention, comparison, reconciliation, releases."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import names
from skyledger.functions import utc
from skyledger.operators import tracking
from skyledger.operators.differences import TOLERANCE, compute_row_churn
from skyledger.operators.frames import (
    union_with_label,
    get_max_timestamp,
    create_small_dataframe,
)
from skyledger.plans import build, change_feed, comparison, refresh, releases, retention
from skyledger.plans.incremental import filter_after_watermark, filter_through_day
from skyledger.queries.manoeuvres import ORBIT_CHANGES_SQL
from skyledger.queries.objects import TODAY_SQL
from skyledger.queries.orbits import ELEMENT_SETS_SQL
from skyledger.queries.warehouses import TABLES_SQL
from skyledger.session import run_concurrently, materialized, new_work_dir
from skyledger.sources import run_reports, tables
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Warehouse

_FEED_RUNS = 4

# Dates of the reconciliation runs and warehouse releases, in days before the latest catalogue.
_RECONCILED_DAYS_AGO = (15, 14, 7, 0)
_RELEASED_DAYS_AGO = (14, 7)

_TABLES = names.LOADED_TABLES + names.DERIVED_TABLES


def element_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the element set and manoeuvre change feed for the last four daily runs."""
    snapshots = tables.read_element_snapshots(spark, folder)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    latest_ts = get_max_timestamp(snapshots)
    watermark = None
    for run in range(_FEED_RUNS + 1):
        cutoff = latest_ts - (_FEED_RUNS - run) * utc.DAY
        batch = filter_after_watermark(snapshots, watermark).filter(
            F.col("snapshot_at") <= cutoff
        )
        change_feed.apply_snapshots(warehouse, run, batch)
        watermark = cutoff
    return change_feed.feed(warehouse.current())


def _table_after_run_sql(table: str, run: int) -> str:
    return f"""
    WITH seen AS (
        FROM gp_snapshots
        QUALIFY snapshot_at <= max(snapshot_at) OVER () - INTERVAL {24 * (_FEED_RUNS - run)} HOURS
    )
    FROM (WITH gp_snapshots AS (FROM seen) FROM ({table}))
    """


ELEMENT_CHANGE_FEED_SQL = " UNION ALL BY NAME ".join(
    f"""(
    WITH earlier AS ({_table_after_run_sql(table_sql, run - 1)}), later AS ({_table_after_run_sql(table_sql, run)})
    SELECT {run} AS run, '{name}' AS table_name, norad_cat_id, epoch, action, {extra_columns}
    FROM (
        SELECT *, 'inserted' AS action FROM later ANTI JOIN earlier USING (norad_cat_id, epoch)
        UNION ALL
        SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (norad_cat_id, epoch)
        UNION ALL
        SELECT *, 'updated'
        FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (norad_cat_id, epoch)
    ))"""
    for name, table_sql, extra_columns in (
        (names.ELEMENT_SETS, ELEMENT_SETS_SQL, "last_seen_at"),
        (
            names.ORBIT_CHANGES,
            ORBIT_CHANGES_SQL,
            "prev_epoch, change_type, delta_semi_major_axis_km",
        ),
    )
    for run in range(1, _FEED_RUNS + 1)
)


def retire_warehouse_versions(
    spark: SparkSession, folder: str, keep: int = 2
) -> DataFrame:
    """Run five daily refreshes, retaining the latest ``keep`` versions, and report on each run."""
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    path = new_work_dir(spark, "warehouse")
    latest_date = get_max_timestamp(snapshots[0]).date()
    run_dates = [latest_date - timedelta(days=days_ago) for days_ago in range(5)]
    runs = map(astuple, retention.refresh_daily(path, *snapshots, run_dates, keep))
    schema = "run_date date, unused_files long, unused_bytes long, bytes_freed long"
    cleanup_stats = create_small_dataframe(spark, runs, schema)

    warehouse = Warehouse(spark, path)
    sizes = {
        number: build.table_sizes(warehouse.version(number))
        for number in warehouse.numbers()
    }
    retained_sizes = (
        union_with_label("version", sizes)
        .groupBy("version")
        .agg(F.sum("row_count").alias("size"))
    )
    return (
        retention.run_log(warehouse)
        .join(cleanup_stats, "run_date")
        .join(retained_sizes, "version", "left")
        .selectExpr(
            *("run_date", "size IS NOT NULL AS kept", "size AS row_count"),
            *(
                "unused_files",
                "bytes_freed",
                "catalogue_rows",
                "previous",
                "latest",
                "change_pct",
            ),
        )
    )


def compare_warehouses(
    spark: SparkSession,
    folder: str,
    tolerance: float = TOLERANCE,
    report_to: str | None = None,
) -> DataFrame:
    """Compare the current warehouse with the one from a week earlier, by table and column.

    The overall ``equal`` flag is written to the new directory ``report_to``.
    """
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    week_ago = get_max_timestamp(snapshots[1]).date() - utc.WEEK

    def build_as_of(run_date: date | None) -> str:
        path = new_work_dir(spark, "warehouse")
        inputs = (
            filter_through_day(df, run_date) if run_date else df for df in snapshots
        )
        with Warehouse(spark, path).transaction() as txn:
            build.update_tables(txn, *inputs, run_date)
        return path

    old_path, new_path = run_concurrently(
        spark, partial(build_as_of, week_ago), partial(build_as_of, None)
    )
    result = comparison.compare(spark, old_path, new_path, tolerance)
    summary = create_small_dataframe(spark, [(result.equal,)], "equal boolean")
    run_reports.deliver("warehouse comparison", summary, report_to)
    return result.report


def reconcile_late_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load downloads by arrival date over four runs, including late data, and report row churn."""
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    lake = Lake(spark, new_work_dir(spark, "lake"))
    files = tables.snapshot_files(spark, folder)
    latest_date = get_max_timestamp(snapshots[1]).date()
    versions = []
    run_dates = [
        latest_date - timedelta(days=days_ago) for days_ago in _RECONCILED_DAYS_AGO
    ]
    arrival_run = sum((F.col("landed_on") > day).cast("int") for day in run_dates[:-1])
    snapshots_with_arrivals = [
        (df, materialized(tracking.download_arrivals(df, files, source)))
        for source, df in zip(lake.snapshots, snapshots, strict=True)
    ]
    for run, run_date in enumerate(run_dates):
        batches = (
            (df, arrivals.filter(arrival_run == run))
            for df, arrivals in snapshots_with_arrivals
        )
        lake.add_snapshots(
            *(df.join(arrivals, "snapshot_at", "semi") for df, arrivals in batches)
        )
        versions.append(
            refresh.reconcile(spark, lake.root.path, lake.warehouse.root.path, run_date)
        )
    changes = {
        name: compute_row_churn([version[name] for version in versions])
        for name in _TABLES
    }
    return union_with_label("table_name", changes).selectExpr("run", "* EXCEPT (run)")


def _landed_snapshots_sql(source: str, back: int) -> str:
    return f"""
    FROM {source}_snapshots AS given
    WHERE {back} = 0 OR (FROM clock) >= (coalesce(
        (SELECT min(landed_at) FROM snapshot_files AS files
         WHERE files.source = '{source}' AND files.snapshot_at = given.snapshot_at),
        snapshot_at) AT TIME ZONE 'UTC')::DATE
    """


def _change_counts_sql(name: str) -> str:
    run_ctes = ", ".join(
        f"""run{run} AS MATERIALIZED (
            WITH clock AS (SELECT {TODAY_SQL} - {days_ago}), elements AS ({_landed_snapshots_sql("gp", days_ago)}),
            catalogue AS ({_landed_snapshots_sql("satcat", days_ago)})
            FROM (WITH gp_snapshots AS (FROM elements), satcat_snapshots AS (FROM catalogue)
                  FROM ({TABLES_SQL[name].replace(TODAY_SQL, "(FROM clock)")})))"""
        for run, days_ago in enumerate(_RECONCILED_DAYS_AGO, start=1)
    )
    counts_sql = " UNION ALL ".join(
        f"""SELECT {run} AS run, '{name}' AS table_name,
            (SELECT count(*) FROM run{run}) AS row_count,
            (SELECT count(*) FROM (FROM run{run} EXCEPT FROM run{run - 1})) AS rows_added,
            (SELECT count(*) FROM (FROM run{run - 1} EXCEPT FROM run{run})) AS rows_removed"""
        for run in range(1, len(_RECONCILED_DAYS_AGO) + 1)
    )
    return f"(WITH {run_ctes}, run0 AS (FROM run1 WHERE false) {counts_sql})"


TABLE_TURNOVER_SQL = " UNION ALL ".join(map(_change_counts_sql, _TABLES))


def restore_from_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily releases, restore them in continue and full mode, and return table sizes."""
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    lake = Lake(spark, new_work_dir(spark, "lake"))
    releases_dir = new_work_dir(spark, "releases")
    lake.add_snapshots(*snapshots)
    stores = lake.snapshots.values()
    latest_date = get_max_timestamp(snapshots[1]).date()
    snapshot_dates = {day for store in stores for day in store.last_batches()}
    for run_date in (
        latest_date - timedelta(days=days_ago) for days_ago in _RELEASED_DAYS_AGO
    ):
        release_dates = {run_date, *(day for day in snapshot_dates if day < run_date)}
        with lake.warehouse.transaction() as txn:
            build.update_tables(
                txn, *(store.read(release_dates) for store in stores), run_date
            )
        releases.publish(lake, releases_dir, release_dates, txn)
    releases.publish(lake, releases_dir, snapshot_dates)

    def restore_and_count(full: bool) -> DataFrame:
        restored = Lake(spark, new_work_dir(spark, "lake"))
        releases.restore(releases_dir, restored, full)
        version = refresh.reconcile(
            spark, restored.root.path, restored.warehouse.root.path, latest_date
        )
        bronze = {
            f"bronze_{source}": store.read()
            for source, store in restored.snapshots.items()
        }
        return build.table_sizes({**version, **bronze}).drop("objects")

    continue_sizes, full_sizes = run_concurrently(
        spark, partial(restore_and_count, False), partial(restore_and_count, True)
    )
    return union_with_label("mode", {"continue": continue_sizes, "full": full_sizes})


RESTORED_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{mode}' AS mode, '{name}' AS table_name, count(*) AS row_count FROM ({table_sql})"
    for mode in ("continue", "full")
    for name, table_sql in (
        *((name, TABLES_SQL[name]) for name in _TABLES),
        *(
            (
                f"bronze_{source}",
                f"""FROM {source}_snapshots WHERE '{mode}' = 'full' OR
                (snapshot_at AT TIME ZONE 'UTC')::DATE >= {TODAY_SQL} - {_RELEASED_DAYS_AGO[-1]}""",
            )
            for source in ("gp", "satcat")
        ),
    )
)
