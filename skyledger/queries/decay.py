"""Orbital decay queries: past re-entries, imminent re-entries and warning lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import decay, elements, manoeuvres, reports
from skyledger.queries.manoeuvres import ORBIT_CHANGES_SQL
from skyledger.queries.objects import (
    CURRENT_OBJECTS_SQL,
    LATEST_CATALOGUE_SQL,
    OBJECT_HISTORY_SQL,
    catalogue_changes,
    current_objects,
    latest_catalogue,
)
from skyledger.queries.orbits import ELEMENT_SETS_SQL
from skyledger.session import materialized
from skyledger.session import materialized
from skyledger.sources import tables


def reentries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each re-entered object, its time in orbit, and when its decay was first reported."""
    changes = materialized(catalogue_changes(spark, folder))
    return decay.reentries(latest_catalogue(spark, folder), changes)


REENTRIES_SQL = f"""
WITH history AS ({OBJECT_HISTORY_SQL}),
reported AS (
    SELECT norad_cat_id, min(valid_from) AS first_report
    FROM history WHERE decay_date IS NOT NULL GROUP BY norad_cat_id
)
SELECT norad_cat_id, object_name, object_type, owner, launch_date, decay_date,
       decay_date - launch_date AS days_in_orbit,
       coalesce(first_report, snapshot_date) AS reported_on,
       reported_on = (SELECT min(valid_from) FROM history) AS known_before_tracking
FROM ({LATEST_CATALOGUE_SQL}) LEFT JOIN reported USING (norad_cat_id)
WHERE decay_date IS NOT NULL
"""


def recent_reentries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 40 most recent re-entries within a week of the latest decay date."""
    return reports.recent_reentries(latest_catalogue(spark, folder))


RECENT_REENTRIES_SQL = f"""
WITH listed AS ({LATEST_CATALOGUE_SQL})
SELECT row_number() OVER (ORDER BY listed.decay_date DESC, norad_cat_id)::INT AS place,
       norad_cat_id AS norad, object_name AS name, object_type AS type, owner,
       listed.decay_date::TEXT AS decay_date,
       listed.decay_date - launch_date AS days_in_orbit
FROM listed
WHERE listed.decay_date >= (SELECT max(decay_date) FROM listed) - 7
QUALIFY place <= 40
"""


def reentry_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracked objects still in orbit whose perigee is under 250 km."""
    return decay.reentry_watch(current_objects(spark, folder))


REENTRY_WATCH_SQL = f"""
SELECT norad_cat_id, object_name, object_type, owner, perigee_km, apogee_km,
       latest_mean_motion_dot, latest_epoch
FROM ({CURRENT_OBJECTS_SQL})
WHERE is_in_orbit AND latest_epoch IS NOT NULL AND perigee_km < 250
"""


def lowest_perigees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 watch list objects with the lowest perigees, rounded to whole kilometres."""
    return reports.lowest_perigees(reentry_watch(spark, folder))


LOWEST_PERIGEES_SQL = f"""
SELECT row_number() OVER (ORDER BY round(watch.perigee_km), norad_cat_id)::INT AS place,
       norad_cat_id AS norad, object_name AS name, object_type AS type, owner,
       round(watch.perigee_km) AS perigee_km, round(apogee_km) AS apogee_km
FROM ({REENTRY_WATCH_SQL}) AS watch QUALIFY place <= 25
"""


def reentry_warning_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the watch list's warning lead time in days for each re-entry since tracking began."""
    element_sets = elements.element_sets(
        tables.read_element_snapshots(spark, folder), ()
    )
    return decay.warning_lead_times(latest_catalogue(spark, folder), element_sets)


REENTRY_WARNING_LEAD_TIME_SQL = f"""
WITH tracked AS (
    SELECT norad_cat_id, min(first_seen_at) FILTER (perigee_km < 250) AS warned_at
    FROM ({ELEMENT_SETS_SQL}) GROUP BY norad_cat_id
)
SELECT listed.norad_cat_id, decay_date, warned_at,
       decay_date - (warned_at AT TIME ZONE 'UTC')::DATE AS lead_days,
       CASE WHEN tracked.norad_cat_id IS NULL THEN 'untracked'
            WHEN warned_at IS NULL THEN 'unwarned'
            WHEN lead_days >= 1 THEN 'in_time' ELSE 'late' END AS outcome
FROM ({LATEST_CATALOGUE_SQL}) AS listed
LEFT JOIN tracked ON listed.norad_cat_id = tracked.norad_cat_id
WHERE decay_date >= (SELECT (min(snapshot_at) AT TIME ZONE 'UTC')::DATE FROM gp_snapshots)
"""


def decay_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each object's natural decay rate, in km per day, since its last manoeuvre."""
    element_sets = elements.element_sets(
        tables.read_element_snapshots(spark, folder), ["inclination"]
    )
    required_columns = (
        "mean_motion",
        "inclination",
        "semi_major_axis_km",
        "perigee_km",
    )
    materialized_sets = materialized(
        element_sets.select(*elements.KEY_COLUMNS, *required_columns)
    )
    return decay.fit_decay_rates(
        materialized_sets, manoeuvres.detect_manoeuvres(materialized_sets)
    )


DECAY_RATE_FIT_SQL = f"""
WITH moved AS (
    SELECT norad_cat_id, max(epoch) AS last_change FROM ({ORBIT_CHANGES_SQL}) GROUP BY norad_cat_id
),
coasting AS (
    SELECT *, (epoch_us(epoch) - max(epoch_us(epoch)) OVER (PARTITION BY norad_cat_id)) / 86400e6
                  AS day
    FROM ({ELEMENT_SETS_SQL}) LEFT JOIN moved USING (norad_cat_id)
    WHERE mean_motion BETWEEN 0.05 AND 17.5 AND (last_change IS NULL OR epoch >= last_change)
)
SELECT norad_cat_id, count(*) AS sets, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       regr_slope(semi_major_axis_km, day) AS slope_km_per_day,
       regr_intercept(semi_major_axis_km, day) AS fitted_axis_km
FROM coasting GROUP BY norad_cat_id HAVING count(*) >= 3 AND min(day) <= -1
"""
