"""Element set queries: deduplicated sets, the latest set per object and the orbit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import catalogue, elements, reports
from skyledger.sources import tables


def element_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate element sets and add first and last seen times, orbit size and regime."""
    return elements.element_sets(tables.read_element_snapshots(spark, folder))


ELEMENT_SETS_SQL = """
SELECT * EXCLUDE (snapshot_at),
       snapshot_at AS first_seen_at,
       max(snapshot_at) OVER (PARTITION BY norad_cat_id, epoch) AS last_seen_at,
       pow(398600.4418 / pow(nullif(mean_motion, 0) * 2 * pi() / 86400, 2), 1 / 3)
           AS semi_major_axis_km,
       1440 / nullif(mean_motion, 0) AS period_min,
       semi_major_axis_km * (1 - eccentricity) - 6378.137 AS perigee_km,
       semi_major_axis_km * (1 + eccentricity) - 6378.137 AS apogee_km,
       CASE WHEN eccentricity >= 0.25 THEN 'HEO'
            WHEN apogee_km < 2000 THEN 'LEO'
            WHEN period_min BETWEEN 1400 AND 1480 AND eccentricity < 0.01 THEN 'GEO'
            WHEN perigee_km >= 2000 AND apogee_km < 35586 THEN 'MEO'
            ELSE 'OTHER' END AS orbit_regime
FROM gp_snapshots
QUALIFY row_number() OVER (PARTITION BY norad_cat_id, epoch ORDER BY snapshot_at) = 1
"""


def latest_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest element set for each tracked object, by epoch rather than arrival time."""
    return elements.get_latest_elements(
        elements.to_observations(tables.read_element_snapshots(spark, folder))
    )


LATEST_SETS_SQL = f"""
SELECT * FROM ({ELEMENT_SETS_SQL})
QUALIFY row_number() OVER (PARTITION BY norad_cat_id ORDER BY epoch DESC) = 1
"""

LATEST_ELEMENTS_SQL = f"""
SELECT * EXCLUDE (semi_major_axis_km, period_min, perigee_km, apogee_km, orbit_regime)
FROM ({LATEST_SETS_SQL})
"""


def orbit_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each object's latest orbit at reduced precision, for client-side propagation."""
    return reports.orbit_feed(
        elements.to_observations(tables.read_element_snapshots(spark, folder)),
        catalogue.latest_catalogue(tables.read_catalogue_snapshots(spark, folder)),
    )


ORBIT_FEED_SQL = f"""
WITH listed AS (
    SELECT DISTINCT ON (norad_cat_id) norad_cat_id, object_type, owner
    FROM satcat_snapshots ORDER BY snapshot_at DESC
)
SELECT norad_cat_id AS norad,
       object_name AS name,
       epoch_us(epoch) // 1000 AS epoch_ms,
       round(mean_motion::TEXT::DECIMAL(38, 20), 8)::DOUBLE AS mean_motion,
       round(eccentricity::TEXT::DECIMAL(38, 20), 7)::DOUBLE AS ecc,
       round(inclination::TEXT::DECIMAL(38, 20), 4)::DOUBLE AS incl,
       round(ra_of_asc_node::TEXT::DECIMAL(38, 20), 4)::DOUBLE AS raan,
       round(arg_of_pericenter::TEXT::DECIMAL(38, 20), 4)::DOUBLE AS argp,
       round(mean_anomaly::TEXT::DECIMAL(38, 20), 4)::DOUBLE AS mean_anomaly,
       round(bstar::TEXT::DECIMAL(38, 30)
                 * ('1e' || (4 - floor(log10(abs(bstar) + (bstar = 0)::INT)))::INT)::DECIMAL(20, 0))
           / pow(10, 4 - floor(log10(abs(bstar) + (bstar = 0)::INT))) AS bstar,
       CASE object_type WHEN 'PAY' THEN 0 WHEN 'DEB' THEN 1 WHEN 'R/B' THEN 2 ELSE 3 END AS type,
       owner
FROM ({LATEST_SETS_SQL}) AS latest LEFT JOIN listed USING (norad_cat_id)
WHERE latest.mean_motion > 0
"""
