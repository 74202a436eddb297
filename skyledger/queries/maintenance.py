"""Incremental maintenance, simulated by replaying the stored history as successive runs.

Each query writes its tables to a new work directory. Every run reads its state only from that
directory, as a run on a later day would.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import names
from skyledger.functions import utc
from skyledger.operators import tracking
from skyledger.operators.frames import get_max_timestamp, union_all
from skyledger.plans import incremental
from skyledger.queries.objects import (
    CATALOGUE_CHANGES_SQL,
    LATEST_CATALOGUE_SQL,
    OBJECT_HISTORY_SQL,
    ORBIT_POPULATION_SQL,
    TODAY_SQL,
)
from skyledger.queries.orbits import ELEMENT_SETS_SQL
from skyledger.session import materialized, new_work_dir
from skyledger.sources import tables
from skyledger.sources.responses import CATALOGUE
from skyledger.sources.warehouse import Draft, Version, Warehouse


def weekly_run_days(catalogue: DataFrame) -> list[date]:
    """Return three weekly run dates ending on the latest snapshot date, with the last repeated."""
    latest_date = get_max_timestamp(catalogue).date()
    return [latest_date - timedelta(days=days_ago) for days_ago in (14, 7, 0, 0)]


RUN_NUMBER_SQL = f"""
CASE WHEN snapshot_date < {TODAY_SQL} - 14 THEN 1
     WHEN snapshot_date < {TODAY_SQL} - 7 THEN 2 ELSE 3 END
"""


def _merge_last_week(
    snapshots: DataFrame, upsert: Callable[[Draft, DataFrame], None]
) -> tuple[Version, Version, datetime]:
    """Load snapshots up to a watermark one week before the latest, then upsert the rest.

    Return the initial version, the merged version and the watermark.
    """
    warehouse = Warehouse(
        snapshots.sparkSession, new_work_dir(snapshots.sparkSession, "warehouse")
    )
    watermark = get_max_timestamp(snapshots) - utc.WEEK
    with warehouse.transaction() as initial:
        upsert(initial, snapshots.filter(F.col("snapshot_at") <= watermark))
    with warehouse.transaction() as merged:
        upsert(merged, incremental.filter_after_watermark(snapshots, watermark))
    return initial, merged, watermark


def merge_element_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last week of element sets and return all rows with their merge action."""
    snapshots = tables.read_element_snapshots(spark, folder)
    _, merged, watermark = _merge_last_week(snapshots, incremental.upsert_element_sets)
    action = (
        F.when(F.col("first_seen_at") > watermark, "inserted")
        .when(F.col("last_seen_at") > watermark, "updated")
        .otherwise("kept")
    )
    return merged[names.ELEMENT_SETS].withColumn("action", action)


MERGED_ELEMENT_SETS_SQL = f"""
SELECT * EXCLUDE (cut),
       CASE WHEN first_seen_at > cut THEN 'inserted' WHEN last_seen_at <= cut THEN 'kept'
            ELSE 'updated' END AS action
FROM (SELECT *, max(last_seen_at) OVER () - INTERVAL 168 HOURS AS cut FROM ({ELEMENT_SETS_SQL}))
"""


def merge_latest_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last week of snapshots and return each object's latest row and merge action."""
    snapshots = tables.read_catalogue_snapshots(spark, folder)
    initial, merged, watermark = _merge_last_week(
        snapshots, incremental.upsert_latest_catalogue
    )
    existing_keys = initial[names.LATEST_CATALOGUE].selectExpr(
        "norad_cat_id", "true AS known"
    )
    action = (
        F.when(F.col("snapshot_at") <= watermark, "kept")
        .when(F.col("known"), "replaced")
        .otherwise("inserted")
    )
    latest = merged[names.LATEST_CATALOGUE].join(existing_keys, "norad_cat_id", "left")
    return latest.withColumn("action", action).drop("known")


MERGED_LATEST_CATALOGUE_SQL = f"""
WITH firsts AS (
    SELECT norad_cat_id, min(snapshot_at) AS first_at FROM satcat_snapshots GROUP BY ALL
)
SELECT * EXCLUDE (cut, first_at),
       CASE WHEN first_at > cut THEN 'inserted' WHEN snapshot_at <= cut THEN 'kept'
            ELSE 'replaced' END AS action
FROM (SELECT *, max(snapshot_at) OVER () - INTERVAL 168 HOURS AS cut FROM ({LATEST_CATALOGUE_SQL}))
JOIN firsts USING (norad_cat_id)
"""


def _append_weekly(
    snapshots: DataFrame, table: str, append: Callable[[Draft, DataFrame, date], None]
) -> DataFrame:
    """Run the weekly appends and return the table, tagging each row with its ``run`` number."""
    warehouse = Warehouse(
        snapshots.sparkSession, new_work_dir(snapshots.sparkSession, "warehouse")
    )
    batches = []
    for run_number, run_date in enumerate(weekly_run_days(snapshots), start=1):
        prev_version = warehouse.current()
        with warehouse.transaction() as draft:
            append(draft, snapshots, run_date)
        batches.append(
            draft.written_since(prev_version, table).withColumn(
                "run", F.lit(run_number)
            )
        )
    return union_all(batches)


def append_catalogue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change log in weekly runs, tagging each row with the run that appended it."""
    snapshots = tables.read_catalogue_snapshots(spark, folder)
    return _append_weekly(
        snapshots, names.CATALOGUE_CHANGES, incremental.append_catalogue_changes
    )


APPENDED_CATALOGUE_CHANGES_SQL = (
    f"SELECT *, {RUN_NUMBER_SQL} AS run FROM ({CATALOGUE_CHANGES_SQL})"
)


def append_orbit_population(spark: SparkSession, folder: str) -> DataFrame:
    """Build the population series in weekly runs, tagging each row with its run number."""
    snapshots = tables.read_catalogue_snapshots(spark, folder)
    return _append_weekly(
        snapshots, names.POPULATION, incremental.append_orbit_population
    )


APPENDED_ORBIT_POPULATION_SQL = (
    f"SELECT *, {RUN_NUMBER_SQL} AS run FROM ({ORBIT_POPULATION_SQL})"
)


def backfill_object_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history without late-arriving downloads, backfill them, and flag changed rows."""
    snapshots = tables.read_catalogue_snapshots(spark, folder)
    run_date = get_max_timestamp(snapshots).date()
    arrivals = tracking.download_arrivals(
        snapshots, tables.snapshot_files(spark, folder), CATALOGUE
    )
    late_arrivals = materialized(
        arrivals.filter(F.col("landed_on") > utc.day_of("snapshot_at"))
    )
    backfill_start = late_arrivals.agg(utc.day_of(F.min("snapshot_at"))).first()[0]

    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    with warehouse.transaction() as initial:
        incremental.update_history(
            initial, snapshots.join(late_arrivals, "snapshot_at", "left_anti"), run_date
        )
    with warehouse.transaction() as backfilled:
        incremental.update_history(backfilled, snapshots, run_date, backfill_start)

    history = backfilled[names.HISTORY]
    row_struct = F.struct(*history.columns)
    initial_history = initial[names.HISTORY].select(
        "norad_cat_id", "version", row_struct.alias("before")
    )
    return (
        history.join(initial_history, ["norad_cat_id", "version"], "left")
        .withColumn("repaired", ~row_struct.eqNullSafe(F.col("before")))
        .drop("before")
    )


# Keep the latest snapshot even if it arrived late, because it determines which days are complete.
BACKFILLED_OBJECT_HISTORY_SQL = f"""
WITH late AS (
    SELECT snapshot_at FROM snapshot_files WHERE source = 'satcat' GROUP BY snapshot_at
    HAVING (min(landed_at) AT TIME ZONE 'UTC')::DATE > (snapshot_at AT TIME ZONE 'UTC')::DATE
),
on_time AS (
    SELECT * FROM satcat_snapshots
    QUALIFY snapshot_at NOT IN (FROM late) OR snapshot_at = max(snapshot_at) OVER ()
),
first_history AS (WITH satcat_snapshots AS (FROM on_time) FROM ({OBJECT_HISTORY_SQL})),
history AS ({OBJECT_HISTORY_SQL})
SELECT *, true AS repaired FROM (FROM history EXCEPT FROM first_history)
UNION ALL
SELECT *, false FROM (FROM history INTERSECT FROM first_history)
"""
