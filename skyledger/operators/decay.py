"""Report past and imminent re-entries, and estimate orbital decay rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.frames import lookup, scalar_subquery

WATCH_PERIGEE_KM = 250.0


def reentries(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Return objects with a decay date in the latest catalogue, and when it was first reported.

    The change log covers complete days only, so a decay date first seen today is reported as of
    today. Decays already listed on the log's first day are flagged ``known_before_tracking``.
    """
    first_reports = (
        changes.filter("decay_date IS NOT NULL")
        .groupBy("norad_cat_id")
        .agg(F.min("snapshot_date").alias("first_report"))
    )
    tracking_start_date = scalar_subquery(changes, F.min("snapshot_date"))
    return (
        catalogue.filter("decay_date IS NOT NULL")
        .join(first_reports, "norad_cat_id", "left")
        .selectExpr(
            "norad_cat_id",
            "object_name",
            "object_type",
            "owner",
            "launch_date",
            "decay_date",
            "bigint(datediff(decay_date, launch_date)) AS days_in_orbit",
            "coalesce(first_report, snapshot_date) AS reported_on",
        )
        .withColumn(
            "known_before_tracking", F.col("reported_on") == tracking_start_date
        )
    )


def reentry_watch(
    objects: DataFrame, max_perigee_km: float = WATCH_PERIGEE_KM
) -> DataFrame:
    """Return tracked objects in the current view with a perigee low enough to re-enter soon."""
    return (
        objects.filter("is_in_orbit AND latest_epoch IS NOT NULL")
        .filter(F.col("perigee_km") < max_perigee_km)
        .selectExpr(
            "norad_cat_id",
            "object_name",
            "object_type",
            "owner",
            "perigee_km",
            "apogee_km",
            "latest_mean_motion_dot",
            "latest_epoch",
        )
    )


def warning_lead_times(
    catalogue: DataFrame,
    element_sets: DataFrame,
    max_perigee_km: float = WATCH_PERIGEE_KM,
) -> DataFrame:
    """Compute the watch rule's warning lead time in days for each re-entry since tracking began."""
    warning_ts = F.when(F.col("perigee_km") < max_perigee_km, F.col("first_seen_at"))
    tracking_summary = element_sets.groupBy("norad_cat_id").agg(
        F.min(warning_ts).alias("warned_at"), F.count("*").alias("sets")
    )
    tracking_start_date = scalar_subquery(
        element_sets, utc.day_of(F.min("first_seen_at"))
    )
    outcome = (
        F.when(F.isnull("sets"), "untracked")
        .when(F.isnull("warned_at"), "unwarned")
        .when(F.col("lead_days") >= 1, "in_time")
        .otherwise("late")
    )
    return (
        catalogue.filter(F.col("decay_date") >= tracking_start_date)
        .join(tracking_summary, "norad_cat_id", "left")
        .withColumn(
            "lead_days", F.datediff("decay_date", utc.day_of("warned_at")).cast("long")
        )
        .select(
            "norad_cat_id",
            "decay_date",
            "warned_at",
            "lead_days",
            outcome.alias("outcome"),
        )
    )


def fit_decay_rates(
    element_sets: DataFrame,
    orbit_changes: DataFrame,
    min_sets: int = 3,
    min_days: float = 1.0,
) -> DataFrame:
    """Fit a least-squares line to each object's semi-major axis since its last manoeuvre.

    The fit supports partial aggregation, so an object's element sets are never collected in one place.
    """
    last_changes = orbit_changes.groupBy("norad_cat_id").agg(
        F.max("epoch").alias("last_change")
    )
    span_days = utc.elapsed("first_epoch", "last_epoch", utc.DAY)
    return (
        lookup(
            element_sets.filter("mean_motion BETWEEN 0.05 AND 17.5"),
            last_changes,
            "norad_cat_id",
            "left",
        )
        .filter("last_change IS NULL OR epoch >= last_change")
        .withColumn("day", utc.elapsed(F.lit(utc.UNIX_EPOCH), "epoch", utc.DAY))
        .groupBy("norad_cat_id")
        .agg(
            F.count("*").alias("sets"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.regr_slope("semi_major_axis_km", "day").alias("slope_km_per_day"),
            F.avg("semi_major_axis_km").alias("mean_axis_km"),
            (F.max("day") - F.avg("day")).alias("days_past_mean"),
        )
        .filter((F.col("sets") >= min_sets) & (span_days >= min_days))
        .withColumn(
            "fitted_axis_km", F.expr("mean_axis_km + slope_km_per_day * days_past_mean")
        )
        .drop("mean_axis_km", "days_past_mean")
    )
