"""Row-level data quality checks. Warehouse-level validation is reported separately."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions import utc
from skyledger.operators import elements, quality
from skyledger.operators.catalogue import OBJECT_TYPES
from skyledger.operators.frames import union_with_label
from skyledger.queries.objects import LATEST_CATALOGUE_SQL, latest_catalogue
from skyledger.queries.orbits import ELEMENT_SETS_SQL
from skyledger.sources import tables
from skyledger.sources.responses import CATALOGUE, ELEMENTS

log = logging.getLogger(__name__)


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find physically impossible values, returning one row per element set and invalid column."""
    element_sets = elements.element_sets(
        tables.read_element_snapshots(spark, folder), ["inclination"]
    )
    violations = quality.find_out_of_range(element_sets, quality.ELEMENT_BOUNDS)
    return violations.select(
        *elements.KEY_COLUMNS, "column_name", "bad_value", "first_seen_at"
    )


RANGE_VIOLATIONS_SQL = f"""
SELECT norad_cat_id, epoch, column_name, bad_value, first_seen_at
FROM (UNPIVOT ({ELEMENT_SETS_SQL}) ON eccentricity, inclination, mean_motion, perigee_km
      INTO NAME column_name VALUE bad_value)
JOIN (VALUES ('eccentricity', 0, 0.9999), ('inclination', 0, 180), ('mean_motion', 0.05, 17.5),
             ('perigee_km', -200, 500000)) AS bounds (column_name, low, high) USING (column_name)
WHERE bad_value NOT BETWEEN low AND high
"""


def inverted_orbits(spark: SparkSession, folder: str) -> DataFrame:
    """Find element sets and current catalogue rows whose perigee exceeds their apogee."""
    element_sets = elements.element_sets(
        tables.read_element_snapshots(spark, folder), ()
    )
    altitude_cols = ("perigee_km", "apogee_km")
    orbits = {
        ELEMENTS: element_sets.selectExpr(
            "norad_cat_id", "epoch AS valid_at", *altitude_cols
        ),
        CATALOGUE: latest_catalogue(spark, folder).selectExpr(
            "norad_cat_id", "snapshot_at AS valid_at", *altitude_cols
        ),
    }
    return quality.find_inverted_orbits(union_with_label("source", orbits))


INVERTED_ORBITS_SQL = f"""
SELECT * FROM (
    SELECT 'gp' AS source, norad_cat_id, epoch AS valid_at, perigee_km, apogee_km
    FROM ({ELEMENT_SETS_SQL})
    UNION ALL
    SELECT 'satcat', norad_cat_id, snapshot_at, perigee_km, apogee_km FROM ({LATEST_CATALOGUE_SQL})
)
WHERE perigee_km > apogee_km + 0.001
"""


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate warehouse keys in the snapshots and report whether their values conflict."""
    elements_by_epoch = tables.read_element_snapshots(spark, folder).withColumnRenamed(
        "epoch", "key_time"
    )
    catalogue_by_day = tables.read_catalogue_snapshots(spark, folder).withColumn(
        "key_time", utc.start_of_day("snapshot_at")
    )

    def find_duplicates(df: DataFrame) -> DataFrame:
        values = df.drop("snapshot_at", "source_group")
        return quality.find_duplicate_variants(values, ["norad_cat_id", "key_time"])

    duplicates = {
        tables.ELEMENTS: find_duplicates(elements_by_epoch),
        tables.CATALOGUE: find_duplicates(catalogue_by_day),
    }
    return union_with_label("table_name", duplicates)


DUPLICATE_KEYS_SQL = """
WITH variants AS (
    SELECT 'gp_snapshots' AS table_name, norad_cat_id, epoch AS key_time, copies
    FROM (SELECT * EXCLUDE (snapshot_at, source_group), count(*) AS copies
          FROM gp_snapshots GROUP BY ALL)
    UNION ALL
    SELECT 'satcat_snapshots', norad_cat_id, midnight, copies
    FROM (SELECT * EXCLUDE (snapshot_at), count(*) AS copies,
                 date_trunc('day', snapshot_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS midnight
          FROM satcat_snapshots GROUP BY ALL)
)
SELECT table_name, norad_cat_id, key_time, sum(copies)::BIGINT AS n, count(*) AS variants
FROM variants GROUP BY ALL HAVING n > 1
"""


def null_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column and day to detect when the source stops populating a field."""
    counts = {
        tables.ELEMENTS: quality.daily_null_counts(
            tables.read_element_snapshots(spark, folder)
        ),
        tables.CATALOGUE: quality.daily_null_counts(
            tables.read_catalogue_snapshots(spark, folder)
        ),
    }
    return union_with_label("table_name", counts)


NULL_VALUE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, snapshot_date, column_name, row_count,
           row_count - filled AS null_count
    FROM (UNPIVOT (SELECT (snapshot_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
                          count(*) AS row_count, count(COLUMNS(*))
                   FROM {table} GROUP BY snapshot_date)
          ON COLUMNS(* EXCLUDE (snapshot_date, row_count)) INTO NAME column_name VALUE filled)
    """ for table in (tables.ELEMENTS, tables.CATALOGUE))


def unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find objects whose current type is not an accepted code, and when each first had it."""
    latest_types = quality.get_latest_values(
        tables.read_catalogue_snapshots(spark, folder), "object_type"
    )
    return quality.find_unaccepted_values(latest_types, "object_type", OBJECT_TYPES)


UNACCEPTED_VALUES_SQL = f"""
SELECT norad_cat_id, object_type, min(satcat_snapshots.snapshot_at) AS first_seen_at
FROM ({LATEST_CATALOGUE_SQL}) JOIN satcat_snapshots USING (norad_cat_id, object_type)
WHERE object_type NOT IN ('PAY', 'R/B', 'DEB', 'UNK')
GROUP BY ALL
"""


def catalogue_completeness(
    spark: SparkSession, folder: str, min_rows: int = quality.MIN_CATALOGUE_ROWS
) -> DataFrame:
    """Check each catalogue download against ``min_rows``. Log a failure if there are none."""
    snapshots = tables.read_catalogue_snapshots(spark, folder)
    if snapshots.isEmpty():
        log.error("the completeness check failed: there is no catalogue snapshot")
    return quality.catalogue_completeness(snapshots, min_rows)


CATALOGUE_COMPLETENESS_SQL = """
SELECT snapshot_at, count(*) AS row_count, count(DISTINCT norad_cat_id) AS objects,
       row_count >= 60000 AS passed, snapshot_at = max(snapshot_at) OVER () AS is_latest
FROM satcat_snapshots GROUP BY snapshot_at
"""


def group_count_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row counts of consecutive element downloads per group to detect truncation."""
    return quality.check_row_count_drops(tables.read_element_snapshots(spark, folder))


GROUP_COUNT_STABILITY_SQL = """
SELECT source_group, snapshot_at,
       lag(count(*)) OVER in_order AS previous,
       count(*) AS latest,
       100 * (latest - previous) / previous AS change_pct,
       coalesce(10 * latest > 9 * previous, true) AS passed,
       lead(snapshot_at) OVER in_order IS NULL AS is_latest
FROM gp_snapshots GROUP BY source_group, snapshot_at
WINDOW in_order AS (PARTITION BY source_group ORDER BY snapshot_at)
"""
