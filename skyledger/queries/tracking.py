"""Tracking metrics for the element feed: cadence, coverage, freshness and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import elements, tracking
from skyledger.queries.objects import LATEST_CATALOGUE_SQL, latest_catalogue
from skyledger.queries.orbits import ELEMENT_SETS_SQL
from skyledger.session import materialized
from skyledger.sources import tables
from skyledger.sources.responses import CATALOGUE, ELEMENTS


def tracking_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each object's element update frequency, longest gap and late arrival count."""
    return tracking.tracking_cadence(tables.read_element_snapshots(spark, folder))


TRACKING_CADENCE_SQL = f"""
WITH gaps AS (
    SELECT norad_cat_id,
           (epoch_us(epoch) - lag(epoch_us(epoch)) OVER in_order) / 3600e6 AS gap_hours,
           first_seen_at > min(first_seen_at)
               OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS late
    FROM ({ELEMENT_SETS_SQL})
    WINDOW in_order AS (PARTITION BY norad_cat_id ORDER BY epoch)
),
seen AS (
    SELECT norad_cat_id, count(DISTINCT snapshot_at) AS downloads FROM gp_snapshots GROUP BY ALL
)
SELECT norad_cat_id, count(*) AS sets, downloads, median(gap_hours) AS median_gap_hours,
       max(gap_hours) AS max_gap_hours, count(*) FILTER (late) AS late_sets
FROM gaps JOIN seen USING (norad_cat_id) GROUP BY ALL
"""


def catalogue_element_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the catalogue with the element feed to find unscreenable or uncatalogued objects."""
    observations = elements.to_observations(
        tables.read_element_snapshots(spark, folder)
    )
    return tracking.element_coverage(latest_catalogue(spark, folder), observations)


CATALOGUE_ELEMENT_COVERAGE_SQL = f"""
WITH tracked AS (SELECT norad_cat_id, max(epoch) AS latest_epoch FROM gp_snapshots GROUP BY ALL)
SELECT norad_cat_id, object_type, decay_date, latest_epoch,
       CASE WHEN snapshot_at IS NULL THEN 'uncatalogued'
            WHEN (latest_epoch AT TIME ZONE 'UTC')::DATE > decay_date THEN 'tracked_after_decay'
            WHEN decay_date IS NOT NULL THEN 'decayed'
            WHEN latest_epoch IS NULL THEN 'untracked'
            WHEN latest_epoch < (SELECT max(snapshot_at) FROM gp_snapshots) - INTERVAL 336 HOURS
                THEN 'stale'
            ELSE 'covered' END AS coverage
FROM ({LATEST_CATALOGUE_SQL}) FULL JOIN tracked USING (norad_cat_id)
"""


def approx_distinct_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and weekly distinct objects and sets per group from stored daily sketches."""
    sketches = materialized(
        tracking.build_daily_sketches(tables.read_element_snapshots(spark, folder))
    )
    return tracking.estimate_distinct_counts(sketches)


def approx_element_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of element set age per group and day."""
    return tracking.element_age_quantiles(tables.read_element_snapshots(spark, folder))


def high_water_mark_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows a daily high-watermark load would ingest and the late rows it would drop."""
    files = tables.snapshot_files(spark, folder)
    element_arrivals = tracking.download_arrivals(
        tables.read_element_snapshots(spark, folder), files, ELEMENTS
    )
    catalogue_arrivals = tracking.download_arrivals(
        tables.read_catalogue_snapshots(spark, folder), files, CATALOGUE
    )
    return tracking.classify_by_watermark(
        element_arrivals.unionByName(catalogue_arrivals)
    )


HIGH_WATER_MARK_ADMISSION_SQL = """
WITH downloads AS (
    SELECT 'gp' AS source, snapshot_at, count(*) AS n FROM gp_snapshots GROUP BY snapshot_at
    UNION ALL
    SELECT 'satcat', snapshot_at, count(*) FROM satcat_snapshots GROUP BY snapshot_at
),
landed AS (
    SELECT source, snapshot_at, n,
           (coalesce(min(landed_at), snapshot_at) AT TIME ZONE 'UTC')::DATE AS run_date
    FROM downloads LEFT JOIN snapshot_files USING (source, snapshot_at)
    GROUP BY source, snapshot_at, n
),
marked AS (
    SELECT *, (SELECT max(earlier.snapshot_at) FROM landed AS earlier
               WHERE earlier.source = landed.source AND earlier.run_date < landed.run_date) AS mark
    FROM landed
)
SELECT source, run_date, mark,
       coalesce(sum(n) FILTER (mark IS NULL OR snapshot_at > mark), 0)::BIGINT AS rows_admitted,
       coalesce(sum(n) FILTER (snapshot_at <= mark), 0)::BIGINT AS rows_late,
       count(*) FILTER (snapshot_at <= mark) AS downloads_late
FROM marked GROUP BY ALL
"""
