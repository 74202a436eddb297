"""User-facing outputs: top-k reports, headline counts and the orbit feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.elements import get_latest_elements
from skyledger.operators.encounters import PAIR_KEY
from skyledger.operators.frames import get_max_timestamp, scalar_subquery, top
from skyledger.operators.objects import type_count_aggregates

# The feed encodes an object's type as an index into this tuple; the last entry is the fallback.
FEED_TYPES = ("PAY", "DEB", "R/B", "UNK")

# Rounded feed fields, as (output name, source column, decimal places).
_FEED_NUMERIC_FIELDS = (
    ("mean_motion", "mean_motion", 8),
    ("ecc", "eccentricity", 7),
    ("incl", "inclination", 4),
    ("raan", "ra_of_asc_node", 4),
    ("argp", "arg_of_pericenter", 4),
    ("mean_anomaly", "mean_anomaly", 4),
)

_OBJECT_SELECT_EXPRS = (
    "norad_cat_id AS norad",
    "object_name AS name",
    "object_type AS type",
    "owner",
)


def orbit_feed(sightings: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each object's latest orbital elements, rounded, for client-side propagation."""
    required_columns = [
        "object_name",
        "bstar",
        *(column for _, column, _ in _FEED_NUMERIC_FIELDS),
    ]
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {code}" for code, name in enumerate(FEED_TYPES)
    )
    return (
        get_latest_elements(sightings, required_columns)
        .filter("mean_motion > 0")
        .join(
            objects.select("norad_cat_id", "object_type", "owner"),
            "norad_cat_id",
            "left",
        )
        .selectExpr(
            "norad_cat_id AS norad",
            "object_name AS name",
            "unix_millis(epoch) AS epoch_ms",
            *(
                f"round({column}, {digits}) AS {name}"
                for name, column, digits in _FEED_NUMERIC_FIELDS
            ),
            "double(format_string('%.4e', bstar)) AS bstar",
            f"CASE object_type {when_clauses} ELSE {len(FEED_TYPES) - 1} END AS type",
            "owner",
        )
    )


def latest_download_time() -> Column:
    """Return an aggregate for the latest download time of the sightings, or now if none exist."""
    return F.coalesce(F.max("last_seen_at"), F.current_timestamp())


def headline_counts(
    objects: DataFrame, approaches: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Return one row with the snapshot time, in-orbit counts and number of close approaches."""
    return (
        objects.filter("decay_date IS NULL")
        .agg(*type_count_aggregates())
        .select(
            scalar_subquery(sightings, latest_download_time()).alias("snapshot_at"),
            "*",
            scalar_subquery(approaches, F.count("*")).alias("pairs_5km"),
        )
    )


def last_week_start(sets: DataFrame) -> datetime:
    """Return the timestamp one week before the latest epoch across all objects."""
    return get_max_timestamp(sets, "epoch") - utc.WEEK


def change_counts(changes: DataFrame) -> DataFrame:
    """Count manoeuvres by type."""
    return changes.groupBy("change_type").agg(F.count("*").alias("changes"))


def list_manoeuvres(changes: DataFrame) -> DataFrame:
    """List each manoeuvre's object, type and semi-major axis change, newest first."""
    return changes.selectExpr(
        "norad_cat_id",
        "epoch",
        "object_name",
        "change_type",
        "round(delta_semi_major_axis_km, 2) AS km",
    ).orderBy(F.desc("epoch"), "norad_cat_id")


def largest_changes(changes: DataFrame, k: int = 12) -> DataFrame:
    """Return the ``k`` manoeuvres with the largest absolute change in semi-major axis."""
    abs_delta_km = F.abs("delta_semi_major_axis_km")
    return top(
        changes, k, abs_delta_km.desc_nulls_last(), "norad_cat_id", "epoch"
    ).selectExpr(
        "place",
        "norad_cat_id AS norad",
        "object_name AS name",
        "change_type",
        "round(delta_semi_major_axis_km, 2) AS delta_km",
        "round(perigee_km) AS perigee_km",
        "unix_millis(epoch) AS epoch_ms",
    )


def closest(named_approaches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` approaches with the smallest miss distance, keeping all columns."""
    return top(named_approaches, k, "miss_km", *PAIR_KEY)


def closest_approaches(named_approaches: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` closest approaches, formatted for display."""
    return closest(named_approaches, k).selectExpr(
        "place",
        "unix_millis(tca) AS tca_ms",
        "miss_km",
        "round(relative_speed_kms, 2) AS speed_kms",
        *(
            f"{field}_{side}"
            for side in "ab"
            for field in ("norad", "object", "type", "owner")
        ),
    )


def recent_reentries(objects: DataFrame, days: int = 7, k: int = 40) -> DataFrame:
    """Return the ``k`` most recent re-entries within ``days`` of the latest decay date."""
    cutoff_date = scalar_subquery(objects, F.date_sub(F.max("decay_date"), days))
    recent_df = objects.filter(F.col("decay_date") >= cutoff_date)
    return top(recent_df, k, F.desc("decay_date"), "norad_cat_id").selectExpr(
        "place",
        *_OBJECT_SELECT_EXPRS,
        "string(decay_date) AS decay_date",
        "bigint(datediff(decay_date, launch_date)) AS days_in_orbit",
    )


def lowest_perigees(watchlist: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` re-entry watchlist objects with the lowest perigee, in whole kilometres."""
    rounded_exprs = [f"round({name}) AS {name}" for name in ("perigee_km", "apogee_km")]
    rounded_df = watchlist.selectExpr(*_OBJECT_SELECT_EXPRS, *rounded_exprs)
    return top(rounded_df, k, "perigee_km", "norad").selectExpr(
        "place", *rounded_df.columns
    )


def top_owners(owners: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` owners with the most objects in orbit."""
    ranked_df = top(owners, k, F.desc("objects"), F.asc_nulls_last("owner"))
    return ranked_df.selectExpr("place", *owners.columns)


def launch_series(launches: DataFrame, start_year: int = 1957) -> DataFrame:
    """Return yearly launch and payload counts, oldest first, by default since Sputnik 1."""
    return (
        launches.filter(F.col("launch_year") >= start_year)
        .selectExpr("launch_year AS year", "launches", "payloads", "starlink_payloads")
        .orderBy("year")
    )
