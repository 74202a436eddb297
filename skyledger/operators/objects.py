"""The current view of every object, and the aggregates derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import orbit
from skyledger.operators.elements import (
    SHAPE_COLUMNS,
    get_latest_elements,
    with_geometry,
)
from skyledger.operators.medians import with_median_input
from skyledger.session import materialized

# Element set columns required by the current view, in addition to the key.
ORBIT_COLUMNS = (*SHAPE_COLUMNS, "inclination", "mean_motion_dot")

# Available from both the element sets and, at lower precision, the catalogue.
_ORBIT_METRIC_COLUMNS = ("perigee_km", "apogee_km", "inclination", "period_min")


def type_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count all objects, payloads, debris and rocket bodies."""
    return [
        F.expr("count(*) AS objects"),
        F.expr("count_if(object_type = 'PAY') AS payloads"),
        F.expr("count_if(object_type = 'DEB') AS debris"),
        F.expr("count_if(object_type = 'R/B') AS rocket_bodies"),
    ]


def current_objects(catalogue: DataFrame, sightings: DataFrame) -> DataFrame:
    """Enrich each row of the latest catalogue with the object's latest orbit, where available."""
    latest_orbits_df = with_geometry(
        get_latest_elements(sightings, ORBIT_COLUMNS)
    ).select(
        "norad_cat_id",
        F.struct(
            "epoch", "mean_motion_dot", "orbit_regime", *_ORBIT_METRIC_COLUMNS
        ).alias("tracked"),
    )
    classified_df = catalogue.withColumns(
        {
            "size_class": orbit.size_class(F.col("rcs_m2")),
            "listed_regime": F.when(F.isnull("decay_date"), orbit.catalogue_regime()),
        }
    )
    return classified_df.join(latest_orbits_df, "norad_cat_id", "left").selectExpr(
        "norad_cat_id",
        "object_name",
        "object_id",
        "object_type",
        "owner",
        "launch_date",
        "launch_site",
        "decay_date",
        "isnull(decay_date) AS is_in_orbit",
        "ops_status_code",
        "rcs_m2",
        "size_class",
        *(
            f"coalesce(tracked.{name}, {name}) AS {name}"
            for name in _ORBIT_METRIC_COLUMNS
        ),
        "coalesce(tracked.orbit_regime, listed_regime) AS orbit_regime",
        "tracked.epoch AS latest_epoch",
        "tracked.mean_motion_dot AS latest_mean_motion_dot",
        "snapshot_date AS catalogue_as_of",
    )


def owners_in_orbit(objects: DataFrame) -> DataFrame:
    """Count objects in orbit per owner. Accepts the latest catalogue or the current view."""
    return (
        objects.filter("decay_date IS NULL")
        .groupBy("owner")
        .agg(*type_count_aggregates())
    )


def launches_by_year(objects: DataFrame) -> DataFrame:
    """Count launches, payloads and debris per launch year, including decayed objects."""
    is_payload = F.col("object_type") == "PAY"
    is_starlink = is_payload & F.col("object_name").startswith("STARLINK")
    return (
        objects.dropna(subset=["launch_date", "object_id"])
        .groupBy(F.year("launch_date").cast("long").alias("launch_year"))
        .agg(
            F.count_distinct(orbit.extract_launch_id("object_id")).alias("launches"),
            F.count_if(is_payload).alias("payloads"),
            F.count_if(is_starlink).alias("starlink_payloads"),
            F.count_if(F.col("object_type") == "DEB").alias("debris_catalogued"),
        )
    )


def summarise_debris_clouds(objects: DataFrame) -> DataFrame:
    """Summarise debris per launch: fragment counts and the altitude range of those in orbit."""
    fragments_df = materialized(
        objects.filter("object_type = 'DEB' AND object_id IS NOT NULL")
        .withColumn("launch", orbit.extract_launch_id("object_id"))
        .selectExpr(
            "launch",
            "is_in_orbit",
            "is_in_orbit AND latest_epoch IS NOT NULL AS is_tracked",
            "if(is_in_orbit, perigee_km, NULL) AS perigee_km",
            "if(is_in_orbit, apogee_km, NULL) AS apogee_km",
        )
    )
    return (
        with_median_input(fragments_df, "launch", "perigee_km")
        .groupBy("launch")
        .agg(
            F.count("*").alias("fragments"),
            F.count_if("is_in_orbit").alias("in_orbit"),
            F.count_if("is_tracked").alias("tracked"),
            F.min("perigee_km").alias("min_perigee_km"),
            F.median("median_input").alias("median_perigee_km"),
            F.max("apogee_km").alias("max_apogee_km"),
        )
    )
