"""Catalogue queries: current object state, change history and aggregates over both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    catalogue,
    elements,
    graphs,
    objects,
    population,
    reports,
)
from skyledger.queries.orbits import LATEST_SETS_SQL
from skyledger.session import materialized
from skyledger.sources import tables


def daily_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the end-of-day catalogue for each complete UTC day."""
    return catalogue.daily_catalogue(tables.read_catalogue_snapshots(spark, folder))


TODAY_SQL = "(SELECT (max(snapshot_at) AT TIME ZONE 'UTC')::DATE FROM satcat_snapshots)"

DAILY_CATALOGUE_SQL = f"""
SELECT *, (snapshot_at AT TIME ZONE 'UTC')::DATE AS snapshot_date
FROM satcat_snapshots
WHERE snapshot_date < {TODAY_SQL}
QUALIFY row_number() OVER (PARTITION BY norad_cat_id, snapshot_date ORDER BY snapshot_at DESC) = 1
"""

CATALOGUE_REGIME_SQL = """
CASE WHEN listed.apogee_km < 2000 THEN 'LEO'
     WHEN listed.period_min BETWEEN 1400 AND 1480 THEN 'GEO'
     WHEN listed.perigee_km >= 2000 AND listed.apogee_km < 35586 THEN 'MEO'
     ELSE 'OTHER' END
"""


def latest_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest catalogue row for every object ever listed."""
    return catalogue.latest_catalogue(tables.read_catalogue_snapshots(spark, folder))


LATEST_CATALOGUE_SQL = """
SELECT *, (snapshot_at AT TIME ZONE 'UTC')::DATE AS snapshot_date
FROM satcat_snapshots
QUALIFY row_number() OVER (PARTITION BY norad_cat_id ORDER BY snapshot_at DESC) = 1
"""


def catalogue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a change log of new and updated objects from the daily catalogue snapshots."""
    return catalogue.catalogue_changes(daily_catalogue(spark, folder))


CATALOGUE_CHANGES_SQL = f"""
SELECT norad_cat_id, snapshot_date, object_name, object_type, ops_status_code, owner,
       decay_date, orbit_type, data_status_code,
       md5(concat_ws('|', object_name, object_type, ops_status_code, owner,
                     decay_date::TEXT, orbit_type, data_status_code)) AS attr_hash
FROM ({DAILY_CATALOGUE_SQL})
QUALIFY attr_hash IS DISTINCT FROM
        lag(attr_hash) OVER (PARTITION BY norad_cat_id ORDER BY snapshot_date)
"""


def object_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each object's name, type, status, owner and decay date."""
    return catalogue.object_history(catalogue_changes(spark, folder))


OBJECT_HISTORY_SQL = f"""
SELECT norad_cat_id,
       row_number() OVER in_order AS version,
       * EXCLUDE (norad_cat_id, snapshot_date, attr_hash),
       snapshot_date AS valid_from,
       lead(snapshot_date) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM ({CATALOGUE_CHANGES_SQL})
WINDOW in_order AS (PARTITION BY norad_cat_id ORDER BY snapshot_date)
"""


def status_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full timeline of each object whose operational status has changed."""
    history = materialized(object_history(spark, folder))
    return catalogue.get_object_timelines(
        history, catalogue.objects_with_status_change(history)
    )


STATUS_TIMELINES_SQL = f"""
SELECT norad_cat_id, version, ops_status_code, decay_date, valid_from, valid_to
FROM ({OBJECT_HISTORY_SQL})
QUALIFY count(DISTINCT [ops_status_code]) OVER (PARTITION BY norad_cat_id) > 1
"""


def current_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalogued object with its size class and, where known, its latest orbit."""
    observations = elements.to_observations(
        tables.read_element_snapshots(spark, folder)
    )
    return objects.current_objects(latest_catalogue(spark, folder), observations)


CURRENT_OBJECTS_SQL = f"""
SELECT norad_cat_id, listed.object_name, listed.object_id, object_type, owner,
       launch_date, launch_site, decay_date,
       decay_date IS NULL AS is_in_orbit,
       ops_status_code, rcs_m2,
       CASE WHEN rcs_m2 IS NULL THEN 'unknown' WHEN rcs_m2 < 0.1 THEN 'small'
            WHEN rcs_m2 < 1 THEN 'medium' ELSE 'large' END AS size_class,
       coalesce(tracked.perigee_km, listed.perigee_km) AS perigee_km,
       coalesce(tracked.apogee_km, listed.apogee_km) AS apogee_km,
       coalesce(tracked.inclination, listed.inclination) AS inclination,
       coalesce(tracked.period_min, listed.period_min) AS period_min,
       CASE WHEN epoch IS NOT NULL THEN tracked.orbit_regime
            WHEN decay_date IS NULL THEN {CATALOGUE_REGIME_SQL} END AS orbit_regime,
       epoch AS latest_epoch,
       mean_motion_dot AS latest_mean_motion_dot,
       snapshot_date AS catalogue_as_of
FROM ({LATEST_CATALOGUE_SQL}) AS listed
LEFT JOIN ({LATEST_SETS_SQL}) AS tracked USING (norad_cat_id)
"""


def owners_in_orbit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the objects currently in orbit per owner, broken down by type."""
    return objects.owners_in_orbit(latest_catalogue(spark, folder))


OWNERS_IN_ORBIT_SQL = f"""
SELECT owner,
       count(*) AS objects,
       count(*) FILTER (object_type = 'PAY') AS payloads,
       count(*) FILTER (object_type = 'DEB') AS debris,
       count(*) FILTER (object_type = 'R/B') AS rocket_bodies
FROM ({LATEST_CATALOGUE_SQL}) WHERE decay_date IS NULL GROUP BY owner
"""


def top_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten owners with the most objects in orbit."""
    return reports.top_owners(owners_in_orbit(spark, folder))


TOP_OWNERS_SQL = f"""
SELECT row_number() OVER (ORDER BY objects DESC, owner NULLS LAST)::INT AS place, *
FROM ({OWNERS_IN_ORBIT_SQL}) QUALIFY place <= 10
"""


def launches_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count launches, payloads and catalogued debris by launch year."""
    return objects.launches_by_year(latest_catalogue(spark, folder))


LAUNCHES_BY_YEAR_SQL = f"""
SELECT year(launch_date) AS launch_year,
       count(DISTINCT left(object_id, 8)) AS launches,
       count(*) FILTER (object_type = 'PAY') AS payloads,
       count(*) FILTER (object_type = 'PAY' AND object_name LIKE 'STARLINK%') AS starlink_payloads,
       count(*) FILTER (object_type = 'DEB') AS debris_catalogued
FROM ({LATEST_CATALOGUE_SQL})
WHERE launch_date IS NOT NULL AND object_id IS NOT NULL
GROUP BY launch_year
"""


def launch_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual launch and payload counts since 1957, sorted by year for charting."""
    return reports.launch_series(launches_by_year(spark, folder))


LAUNCH_SERIES_SQL = f"""
SELECT launch_year AS year, launches, payloads, starlink_payloads
FROM ({LAUNCHES_BY_YEAR_SQL}) WHERE launch_year >= 1957 ORDER BY year
"""


def debris_cloud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise debris by launch, including the fragments in orbit and their altitude range."""
    return objects.summarise_debris_clouds(current_objects(spark, folder))


DEBRIS_CLOUD_PROFILE_SQL = f"""
SELECT left(object_id, 8) AS launch,
       count(*) AS fragments,
       count(*) FILTER (is_in_orbit) AS in_orbit,
       count(latest_epoch) FILTER (is_in_orbit) AS tracked,
       min(perigee_km) FILTER (is_in_orbit) AS min_perigee_km,
       median(perigee_km) FILTER (is_in_orbit) AS median_perigee_km,
       max(apogee_km) FILTER (is_in_orbit) AS max_apogee_km
FROM ({CURRENT_OBJECTS_SQL})
WHERE object_type = 'DEB' AND object_id IS NOT NULL
GROUP BY launch
"""


def docking_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each docked object to the root station of its docking chain, at any depth."""
    return graphs.find_docking_roots(latest_catalogue(spark, folder))


DOCKING_ROOTS_SQL = f"""
WITH RECURSIVE listed AS ({LATEST_CATALOGUE_SQL}),
docked AS (
    SELECT norad_cat_id, try_cast(orbit_center AS BIGINT) AS host_id
    FROM listed WHERE regexp_full_match(orbit_center, '[0-9]{{1,18}}')
),
walks AS (
    SELECT norad_cat_id, host_id AS reached, [norad_cat_id] AS visited FROM docked
    UNION ALL
    SELECT walks.norad_cat_id, docked.host_id, list_append(visited, reached)
    FROM walks JOIN docked ON reached = docked.norad_cat_id
    WHERE NOT list_contains(visited, reached)
),
roots AS (
    SELECT walks.norad_cat_id, reached AS root_id, len(visited) AS depth, object_name AS root_name
    FROM walks LEFT JOIN listed ON reached = listed.norad_cat_id
    WHERE reached NOT IN (SELECT norad_cat_id FROM docked)
)
SELECT *, root_id IS NULL AS in_cycle FROM docked LEFT JOIN roots USING (norad_cat_id)
"""


def orbit_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count the objects in orbit on each complete day, by type and regime."""
    return population.orbit_population(daily_catalogue(spark, folder))


ORBIT_POPULATION_SQL = f"""
SELECT snapshot_date, object_type, {CATALOGUE_REGIME_SQL} AS orbit_regime, count(*) AS objects
FROM ({DAILY_CATALOGUE_SQL}) AS listed
WHERE decay_date IS NULL OR decay_date > snapshot_date
GROUP BY ALL
"""


def altitude_shell_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orbits crossing each 50 km altitude shell below 2,000 km, per day."""
    return population.shell_occupancy(daily_catalogue(spark, folder))


ALTITUDE_SHELL_OCCUPANCY_SQL = f"""
SELECT snapshot_date, floor_km::INT AS floor_km,
       count(*) AS objects,
       count(*) FILTER (object_type = 'PAY') AS payloads,
       count(*) FILTER (object_type = 'DEB') AS debris
FROM ({DAILY_CATALOGUE_SQL})
JOIN range(0, 2000, 50) AS shells (floor_km) ON perigee_km < floor_km + 50 AND apogee_km >= floor_km
WHERE (decay_date IS NULL OR decay_date > snapshot_date) AND perigee_km <= apogee_km
GROUP BY ALL
"""


def debris_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of debris in orbit, with additions and removals."""
    return population.debris_growth(daily_catalogue(spark, folder))


DEBRIS_GROWTH_SQL = f"""
WITH daily AS (
    SELECT norad_cat_id, snapshot_date,
           (object_type = 'DEB' AND (decay_date IS NULL OR decay_date > snapshot_date)) IS TRUE
               AS in_stock
    FROM ({DAILY_CATALOGUE_SQL})
),
days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
    FROM daily GROUP BY snapshot_date
),
before AS (
    SELECT norad_cat_id, days.snapshot_date, in_stock AS was_in_stock
    FROM daily JOIN days ON daily.snapshot_date = prev_date
)
SELECT snapshot_date, prev_date,
       count(*) FILTER (in_stock) AS debris,
       if(prev_date IS NULL, NULL, count(*) FILTER (in_stock AND was_in_stock IS NOT TRUE))
           AS added,
       if(prev_date IS NULL, NULL, count(*) FILTER (was_in_stock AND NOT in_stock)) AS removed,
       if(prev_date IS NULL, NULL, count(*) FILTER (was_in_stock AND in_stock IS NULL)) AS unlisted
FROM daily FULL JOIN before USING (norad_cat_id, snapshot_date) JOIN days USING (snapshot_date)
GROUP BY snapshot_date, prev_date
"""
