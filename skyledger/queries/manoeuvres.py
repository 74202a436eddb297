"""Queries that detect satellite manoeuvres and report their timing and magnitude."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import utc
from skyledger.operators import elements, manoeuvres, reports
from skyledger.operators.frames import get_max_timestamp
from skyledger.queries.objects import OBJECT_HISTORY_SQL, object_history
from skyledger.queries.orbits import ELEMENT_SETS_SQL
from skyledger.sources import tables


def _load_sets_without_names(spark: SparkSession, folder: str) -> DataFrame:
    return elements.element_sets_for_comparison(
        tables.read_element_snapshots(spark, folder), ["inclination"]
    )


def _load_sets_with_names(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = tables.read_element_snapshots(spark, folder)
    return elements.element_sets_for_comparison(snapshots, manoeuvres.INPUT_COLUMNS)


def element_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute semi-major axis and inclination deltas between consecutive element sets per object."""
    return manoeuvres.element_deltas(_load_sets_without_names(spark, folder))


# Compares each row of the ``sets`` table with the previous row for the same object.
COMPARED_SETS_SQL = """
SELECT *,
       lag(epoch) OVER in_order AS prev_epoch,
       (epoch_us(epoch) // 60000000 - epoch_us(prev_epoch) // 60000000) / 1440 AS gap_days,
       semi_major_axis_km - lag(semi_major_axis_km) OVER in_order AS delta_semi_major_axis_km,
       inclination - lag(inclination) OVER in_order AS delta_inclination_deg,
       CASE WHEN gap_days > 3 THEN NULL
            WHEN delta_semi_major_axis_km > 0.5 THEN 'raise'
            WHEN delta_semi_major_axis_km < -2 AND perigee_km > 300 THEN 'lower'
            WHEN abs(delta_inclination_deg) > 0.02 THEN 'plane_change' END AS change_type
FROM sets
WINDOW in_order AS (PARTITION BY norad_cat_id ORDER BY epoch)
"""

ELEMENT_DELTAS_SQL = f"""
WITH sets AS ({ELEMENT_SETS_SQL})
SELECT norad_cat_id, epoch, prev_epoch, gap_days, delta_semi_major_axis_km, delta_inclination_deg
FROM ({COMPARED_SETS_SQL}) WHERE prev_epoch IS NOT NULL
"""


def orbit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect orbit raises, deliberate lowerings and plane changes."""
    return manoeuvres.orbit_changes(_load_sets_with_names(spark, folder))


ORBIT_CHANGES_SQL = f"""
WITH sets AS ({ELEMENT_SETS_SQL})
SELECT norad_cat_id, object_name, prev_epoch, epoch, gap_days,
       delta_semi_major_axis_km, delta_inclination_deg, perigee_km, change_type
FROM ({COMPARED_SETS_SQL}) WHERE change_type IS NOT NULL
"""


def manoeuvres_this_week(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """List manoeuvres since a week before ``now`` (default: latest download), newest first."""
    start = (
        now or get_max_timestamp(tables.read_element_snapshots(spark, folder))
    ) - utc.WEEK
    return reports.list_manoeuvres(
        manoeuvres.detect_changes_since(_load_sets_with_names(spark, folder), start)
    )


MANOEUVRES_THIS_WEEK_SQL = f"""
SELECT norad_cat_id, epoch, object_name, change_type, round(delta_semi_major_axis_km, 2) AS km
FROM ({ORBIT_CHANGES_SQL})
WHERE epoch >= (SELECT max(snapshot_at) FROM gp_snapshots) - INTERVAL 168 HOURS
ORDER BY epoch DESC, norad_cat_id
"""


def _detect_last_week_changes(spark: SparkSession, folder: str) -> DataFrame:
    start = reports.last_week_start(tables.read_element_snapshots(spark, folder))
    return manoeuvres.detect_changes_since(_load_sets_with_names(spark, folder), start)


def weekly_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count manoeuvres by type for the week ending at the latest epoch."""
    return reports.change_counts(_detect_last_week_changes(spark, folder))


LAST_WEEK_OF_CHANGES_SQL = f"""
SELECT * FROM ({ORBIT_CHANGES_SQL})
WHERE epoch >= (SELECT max(epoch) FROM gp_snapshots) - INTERVAL 168 HOURS
"""

WEEKLY_CHANGE_COUNTS_SQL = f"""
SELECT change_type, count(*) AS changes FROM ({LAST_WEEK_OF_CHANGES_SQL}) GROUP BY change_type
"""


def largest_orbit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 12 largest manoeuvres in the week ending at the latest epoch."""
    return reports.largest_changes(_detect_last_week_changes(spark, folder))


LARGEST_ORBIT_CHANGES_SQL = f"""
SELECT row_number() OVER (
           ORDER BY abs(delta_semi_major_axis_km) DESC NULLS LAST, norad_cat_id, epoch
       )::INT AS place,
       norad_cat_id AS norad, object_name AS name, change_type,
       round(delta_semi_major_axis_km, 2) AS delta_km,
       round(perigee_km) AS perigee_km,
       epoch_us(epoch) // 1000 AS epoch_ms
FROM ({LAST_WEEK_OF_CHANGES_SQL})
QUALIFY place <= 12
"""


def manoeuvre_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive same-type manoeuvres into campaigns, such as orbit raising or a deorbit."""
    return manoeuvres.group_into_campaigns(
        manoeuvres.detect_manoeuvres(_load_sets_without_names(spark, folder))
    )


MANOEUVRE_CAMPAIGNS_SQL = f"""
WITH marked AS (
    SELECT *, (change_type = lag(change_type) OVER in_order
               AND epoch <= lag(epoch) OVER in_order + INTERVAL 72 HOURS) IS NOT TRUE AS opens
    FROM ({ORBIT_CHANGES_SQL})
    WINDOW in_order AS (PARTITION BY norad_cat_id ORDER BY epoch)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY norad_cat_id ORDER BY epoch) AS campaign
    FROM marked
)
SELECT norad_cat_id, campaign, change_type,
       arg_min(prev_epoch, epoch) AS started_at,
       max(epoch) AS ended_at,
       count(*) AS changes,
       sum(delta_semi_major_axis_km) AS total_delta_km
FROM numbered GROUP BY ALL
"""


def manoeuvres_with_status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join manoeuvres to the catalogue status as of their date, flagging inactive objects."""
    changes = manoeuvres.detect_manoeuvres(_load_sets_without_names(spark, folder))
    return manoeuvres.with_status_as_of(changes, object_history(spark, folder))


MANOEUVRES_WITH_STATUS_AS_OF_SQL = f"""
SELECT moved.norad_cat_id, epoch, change_type, version, owner, object_type, ops_status_code,
       (object_type IN ('DEB', 'R/B') OR ops_status_code IN ('-', 'D')) IS TRUE AS unexpected
FROM ({ORBIT_CHANGES_SQL}) AS moved
ASOF LEFT JOIN ({OBJECT_HISTORY_SQL}) AS history
  ON moved.norad_cat_id = history.norad_cat_id AND (epoch AT TIME ZONE 'UTC')::DATE >= valid_from
"""


def adaptive_manoeuvre_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outlier semi-major axis deltas using per-object noise instead of fixed thresholds."""
    return manoeuvres.detect_outlier_jumps(element_deltas(spark, folder))


ADAPTIVE_MANOEUVRE_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, delta_semi_major_axis_km - median(delta_semi_major_axis_km) OVER object AS excess
    FROM ({ELEMENT_DELTAS_SQL})
    WHERE gap_days <= 3 AND delta_semi_major_axis_km IS NOT NULL
    WINDOW object AS (PARTITION BY norad_cat_id)
    QUALIFY count(*) OVER object >= 5
)
SELECT norad_cat_id, epoch, delta_semi_major_axis_km,
       greatest(1.4826 * median(abs(excess)) OVER (PARTITION BY norad_cat_id), 0.1) AS noise_km,
       excess / noise_km AS score
FROM centred
QUALIFY abs(score) > 3.5
"""
