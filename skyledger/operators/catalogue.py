"""Derive the catalogue's current state and SCD Type 2 history from periodic snapshots.

History has daily grain and covers complete UTC days only, so multiple runs on the same day do not
create duplicates. Window functions partitioned by object see at most one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import utc
from skyledger.operators.frames import newest_per_key, scalar_subquery

OBJECT_TYPES = ("PAY", "R/B", "DEB", "UNK")

# A change in any of these columns starts a new version. They are hashed in this order.
TRACKED_COLUMNS = (
    "object_name",
    "object_type",
    "ops_status_code",
    "owner",
    "decay_date",
    "orbit_type",
    "data_status_code",
)


def _with_snapshot_date(snapshots: DataFrame) -> DataFrame:
    columns = (
        name for name in schemas.CATALOGUE_SNAPSHOTS.names if name in snapshots.columns
    )
    projected = snapshots.selectExpr(*columns)
    return projected.withColumn("snapshot_date", utc.day_of("snapshot_at"))


def latest_catalogue(snapshots: DataFrame) -> DataFrame:
    """Return the latest row for every object ever catalogued, including the incomplete day."""
    return _with_snapshot_date(
        newest_per_key(snapshots, ["norad_cat_id"], "snapshot_at")
    )


def merge_latest_catalogue(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into the stored latest rows. Snapshots may arrive out of order."""
    return latest_catalogue(stored.unionByName(_with_snapshot_date(snapshots)))


def latest_snapshot_date(snapshots: DataFrame) -> Column:
    """Return the UTC date of the latest snapshot. More snapshots may still arrive for that date."""
    return scalar_subquery(snapshots, utc.day_of(F.max("snapshot_at")))


def daily_catalogue(
    snapshots: DataFrame, today: Column | date | None = None
) -> DataFrame:
    """Return the last row per object and day before ``today`` (default: the latest snapshot date)."""
    today = latest_snapshot_date(snapshots) if today is None else F.lit(today)
    cutoff_ts = F.timestamp_seconds(F.unix_date(today).cast("long") * 86400)
    complete_days = _with_snapshot_date(
        snapshots.filter(F.col("snapshot_at") < cutoff_ts)
    )
    return newest_per_key(
        complete_days, ["norad_cat_id", "snapshot_date"], "snapshot_at"
    )


def catalogue_changes(daily: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build a change log of each object's first day and every day its tracked attributes changed.

    Given a ``stored`` log of earlier days, an object's first day in ``daily`` is compared with its
    latest stored state, and only the rows to append are returned.
    """
    columns = ("norad_cat_id", "snapshot_date", *TRACKED_COLUMNS)
    daily_rows = daily.selectExpr(*columns, "true AS is_new")
    if stored is not None:
        latest_stored = newest_per_key(stored, ["norad_cat_id"], "snapshot_date")
        daily_rows = daily_rows.unionByName(
            latest_stored.selectExpr(*columns, "false AS is_new")
        )
    state = F.expr(f"concat_ws('|', {', '.join(TRACKED_COLUMNS)})")
    previous_state = F.lag(state).over(
        Window.partitionBy("norad_cat_id").orderBy("snapshot_date")
    )
    return (
        daily_rows.withColumn("changed", ~state.eqNullSafe(previous_state))
        .filter("is_new AND changed")
        .select(*columns, F.md5(state).alias("attr_hash"))
    )


def _build_scd2_versions(changes: DataFrame, start_version: Column) -> DataFrame:
    window_spec = Window.partitionBy("norad_cat_id").orderBy("snapshot_date")
    version = (
        F.first(start_version).over(window_spec) + F.row_number().over(window_spec) - 1
    )
    return changes.select(
        "norad_cat_id",
        version.cast("long").alias("version"),
        *TRACKED_COLUMNS,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(window_spec).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))


def object_history(changes: DataFrame) -> DataFrame:
    """Convert the change log to SCD Type 2 versions valid over ``[valid_from, valid_to)``."""
    return _build_scd2_versions(changes, F.lit(1))


def affected_versions(history: DataFrame, changes: DataFrame, since: date) -> DataFrame:
    """Return the stored versions affected by replacing the log from ``since`` onwards with ``changes``.

    These are the versions that are current or end on or after ``since``, for objects with a new or
    previously recorded change on or after that date.
    """
    overlapping = history.filter(F.col("is_current") | (F.col("valid_to") >= since))
    changed_ids = changes.select(
        "norad_cat_id", F.lit(True).alias("changes")
    ).distinct()
    had_change = ~F.col("is_current") | (F.col("valid_from") >= since)
    flagged = overlapping.join(changed_ids, "norad_cat_id", "left")
    return flagged.filter(F.col("changes") | had_change).drop("changes")


def rebuild_affected_versions(
    affected: DataFrame, changes: DataFrame, since: date
) -> DataFrame:
    """Build replacements for the ``affected`` versions, continuing each object's version numbers."""
    prior_versions = affected.filter(F.col("valid_from") < since)
    combined = prior_versions.withColumnRenamed(
        "valid_from", "snapshot_date"
    ).unionByName(changes, True)
    return _build_scd2_versions(combined, F.coalesce("version", F.lit(1)))


def history_from_snapshots(
    snapshots: DataFrame, today: Column | date | None = None
) -> DataFrame:
    """Build the SCD Type 2 history for all complete days."""
    return object_history(catalogue_changes(daily_catalogue(snapshots, today)))


def objects_with_status_change(history: DataFrame) -> DataFrame:
    """Return the IDs of objects with more than one distinct status, counting null as a status."""
    status = F.struct("ops_status_code")
    return (
        history.groupBy("norad_cat_id")
        .agg((F.min(status) != F.max(status)).alias("varies"))
        .filter("varies")
        .select("norad_cat_id")
    )


def get_object_timelines(history: DataFrame, objects: DataFrame) -> DataFrame:
    """Return all versions of the given ``objects``, ordered by ``norad_cat_id`` and version."""
    key_columns = ("norad_cat_id", "version")
    return (
        history.join(objects, "norad_cat_id", "left_semi")
        .select(*key_columns, "ops_status_code", "decay_date", "valid_from", "valid_to")
        .orderBy(*key_columns)
    )
