"""Close approach detection and conjunction graph queries over supplied state vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import elements, encounters, reports, screening
from skyledger.operators.screening import screen_states
from skyledger.queries.objects import LATEST_CATALOGUE_SQL, latest_catalogue
from skyledger.sources import tables

NEAR_STATES_SQL = """
WITH usable AS (
    SELECT DISTINCT * FROM state_vectors
    QUALIFY bool_and(error = 0) OVER (PARTITION BY norad_cat_id ORDER BY step)
        AND isfinite(x) AND isfinite(y) AND isfinite(z)
        AND isfinite(vx) AND isfinite(vy) AND isfinite(vz)
)
SELECT a.step, a.ts, a.norad_cat_id AS norad_a, b.norad_cat_id AS norad_b,
       b.x - a.x AS dx, b.y - a.y AS dy, b.z - a.z AS dz,
       b.vx - a.vx AS dvx, b.vy - a.vy AS dvy, b.vz - a.vz AS dvz,
       sqrt(dx * dx + dy * dy + dz * dz) AS distance_km,
       sqrt(dvx * dvx + dvy * dvy + dvz * dvz) AS speed_kms
FROM usable AS a JOIN usable AS b ON a.step = b.step AND a.norad_cat_id < b.norad_cat_id
WHERE distance_km <= 225
"""


def proximity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate pairs close enough at a time step to have an encounter within it."""
    return encounters.proximity_pairs(tables.state_vectors(spark, folder))


PROXIMITY_PAIRS_SQL = (
    f"SELECT step, norad_a, norad_b, distance_km FROM ({NEAR_STATES_SQL})"
)


def refine_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time of closest approach and miss distance per step for pairs under 5 km."""
    return encounters.encounters(tables.state_vectors(spark, folder)).drop("tca_b")


REFINE_ENCOUNTERS_SQL = f"""
WITH timed AS (
    SELECT *, speed_kms < 0.01 AS co_moving,
           if(co_moving, 0, least(10, greatest(-10,
               -(dx * dvx + dy * dvy + dz * dvz) / (dvx * dvx + dvy * dvy + dvz * dvz)))) AS t
    FROM ({NEAR_STATES_SQL})
)
SELECT step, norad_a, norad_b,
       ts + to_microseconds(round(t * 1e6)::BIGINT) AS tca,
       sqrt(pow(dx + dvx * t, 2) + pow(dy + dvy * t, 2) + pow(dz + dvz * t, 2)) AS miss_km,
       speed_kms AS relative_speed_kms,
       co_moving
FROM timed WHERE miss_km < 5
"""


def co_moving_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return docked and formation-flying pairs, which are close but not a collision risk."""
    return encounters.co_moving_pairs(tables.state_vectors(spark, folder))


CO_MOVING_PAIRS_SQL = f"""
SELECT norad_a, norad_b, count(*) AS slow_steps, min(step) AS first_step, max(step) AS last_step,
       min(distance_km) AS min_distance_km
FROM ({NEAR_STATES_SQL}) WHERE distance_km < 5 AND speed_kms < 0.01 GROUP BY ALL
"""


def named_close_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's closest approach under 5 km, enriched with names, types and owners."""
    approaches = screen_states(tables.state_vectors(spark, folder)).approaches
    return encounters.enrich_approaches(approaches, latest_catalogue(spark, folder))


CLOSE_APPROACHES_SQL = f"""
SELECT norad_a, norad_b, tca, round(found.miss_km, 3) AS miss_km,
       round(found.relative_speed_kms, 3) AS relative_speed_kms
FROM ({REFINE_ENCOUNTERS_SQL}) AS found
QUALIFY row_number() OVER (PARTITION BY norad_a, norad_b ORDER BY found.miss_km, step) = 1
    AND NOT bool_or(co_moving) OVER (PARTITION BY norad_a, norad_b)
"""

NAMED_CLOSE_APPROACHES_SQL = f"""
WITH listed AS ({LATEST_CATALOGUE_SQL})
SELECT (SELECT min(ts) FROM state_vectors) AS screened_at, tca, miss_km, relative_speed_kms,
       norad_a, a.object_name AS object_a, a.object_type AS type_a, a.owner AS owner_a,
       norad_b, b.object_name AS object_b, b.object_type AS type_b, b.owner AS owner_b
FROM ({CLOSE_APPROACHES_SQL})
LEFT JOIN listed AS a ON norad_a = a.norad_cat_id
LEFT JOIN listed AS b ON norad_b = b.norad_cat_id
"""


def closest_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 closest approaches, formatted for display."""
    return reports.closest_approaches(named_close_approaches(spark, folder))


CLOSEST_APPROACHES_SQL = f"""
SELECT row_number() OVER (ORDER BY miss_km, norad_a, norad_b)::INT AS place,
       epoch_us(tca) // 1000 AS tca_ms,
       miss_km,
       round(relative_speed_kms::DECIMAL(18, 3), 2)::DOUBLE AS speed_kms,
       norad_a, object_a, type_a, owner_a, norad_b, object_b, type_b, owner_b
FROM ({NAMED_CLOSE_APPROACHES_SQL})
QUALIFY place <= 25
"""


def screening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise a screening in one row: object and pair counts, closest and fastest approaches."""
    return screen_states(tables.state_vectors(spark, folder)).summary


SCREENING_SUMMARY_SQL = f"""
WITH objects AS (SELECT bool_or(error <> 0) AS failed FROM state_vectors GROUP BY norad_cat_id)
SELECT (SELECT count(*) FROM objects WHERE NOT failed) AS objects_screened,
       (SELECT count(*) FROM objects WHERE failed) AS objects_skipped,
       (SELECT count(*) FROM ({CO_MOVING_PAIRS_SQL})) AS co_moving_pairs,
       count(*) AS close_approaches,
       min(miss_km) AS closest_km,
       max(relative_speed_kms) AS fastest_kms,
       first(norad_a ORDER BY relative_speed_kms DESC, norad_a, norad_b) AS fastest_a,
       first(norad_b ORDER BY relative_speed_kms DESC, norad_a, norad_b) AS fastest_b,
       fastest_kms > 22 AS too_fast
FROM ({CLOSE_APPROACHES_SQL})
"""


def headline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the latest snapshot time and the in-orbit and close approach counts."""
    return reports.headline_counts(
        latest_catalogue(spark, folder),
        screen_states(tables.state_vectors(spark, folder)).approaches,
        elements.to_observations(tables.read_element_snapshots(spark, folder)),
    )


HEADLINE_COUNTS_SQL = f"""
SELECT (SELECT coalesce(max(snapshot_at), now()) FROM gp_snapshots) AS snapshot_at,
       count(*) AS objects,
       count(*) FILTER (object_type = 'PAY') AS payloads,
       count(*) FILTER (object_type = 'DEB') AS debris,
       count(*) FILTER (object_type = 'R/B') AS rocket_bodies,
       (SELECT count(*) FROM ({CLOSE_APPROACHES_SQL})) AS pairs_5km
FROM ({LATEST_CATALOGUE_SQL}) WHERE decay_date IS NULL
"""


def owner_conjunction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate close approaches by owner pair."""
    return encounters.count_by_owner_pair(named_close_approaches(spark, folder))


OWNER_CONJUNCTION_MATRIX_SQL = f"""
SELECT least(coalesce(owner_a, 'UNKNOWN'), coalesce(owner_b, 'UNKNOWN')) AS owner_1,
       greatest(coalesce(owner_a, 'UNKNOWN'), coalesce(owner_b, 'UNKNOWN')) AS owner_2,
       count(*) AS approaches,
       count(*) FILTER (type_a = 'DEB' OR type_b = 'DEB') AS with_debris,
       len(list_distinct(list(norad_a) || list(norad_b))) AS objects,
       min(miss_km) AS closest_km
FROM ({NAMED_CLOSE_APPROACHES_SQL}) GROUP BY owner_1, owner_2
"""


def co_moving_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group co-moving pairs into connected components: docked complexes and satellite trains."""
    return screening.co_moving_groups(tables.state_vectors(spark, folder))


CO_MOVING_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({CO_MOVING_PAIRS_SQL}),
links (node, other) AS (
    SELECT norad_a, norad_b FROM pairs UNION ALL SELECT norad_b, norad_a FROM pairs
),
reachable (node, other) AS (
    SELECT node, node FROM links
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON reachable.other = links.node
)
SELECT node AS norad_cat_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.node = reachable.node) AS partners
FROM reachable GROUP BY node
"""


def conjunction_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank objects by PageRank in the conjunction graph to prioritise monitoring or removal."""
    return screening.centrality(tables.state_vectors(spark, folder))
