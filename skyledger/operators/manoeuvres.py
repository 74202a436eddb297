"""Detect manoeuvres by comparing each object's consecutive element sets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.frames import (
    lookup,
    scalar_subquery,
    repartition_for_skew_join,
)
from skyledger.operators.medians import with_median_input
from skyledger.operators.sequences import with_previous, with_running_total
from skyledger.session import materialized

CHANGE_TYPES = ("raise", "lower", "plane_change")
DELTAS = ("gap_days", "delta_semi_major_axis_km", "delta_inclination_deg")

# Snapshot columns required for detection, in addition to the key and orbit shape columns.
INPUT_COLUMNS = ("object_name", "inclination")

# Scales a median absolute deviation to the standard deviation of normally distributed noise.
MAD_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for manoeuvre detection.

    Drag cannot raise an orbit, so even a small rise indicates a burn. A drop must be larger, and
    at an altitude where drag cannot explain it. Long gaps between epochs are excluded because
    the change may have been gradual.
    """

    raise_km: float = 0.5
    lower_km: float = 2.0
    drag_ceiling_km: float = 300.0
    plane_change_deg: float = 0.02
    max_gap_days: float = 3.0


def with_deltas(sets: DataFrame) -> DataFrame:
    """Add deltas from the previous element set by epoch, dropping each object's first set."""
    lag_columns = ("epoch", "semi_major_axis_km", "inclination")
    minute, previous_minute = (
        utc.period_number(epoch, utc.MINUTE) for epoch in ("epoch", "previous.epoch")
    )
    return (
        with_previous(sets, "norad_cat_id", "epoch", lag_columns)
        .filter("previous IS NOT NULL")
        .withColumn("gap_days", (minute - previous_minute) / 1440.0)
        .selectExpr(
            "* EXCEPT (previous)",
            "previous.epoch AS prev_epoch",
            "semi_major_axis_km - previous.semi_major_axis_km AS delta_semi_major_axis_km",
            "inclination - previous.inclination AS delta_inclination_deg",
        )
    )


def element_deltas(sets: DataFrame) -> DataFrame:
    """Return the change in semi-major axis and inclination between consecutive element sets."""
    return with_deltas(sets).select("norad_cat_id", "epoch", "prev_epoch", *DELTAS)


def detect_manoeuvres(
    sets: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the element sets that show a manoeuvre, adding the deltas and ``change_type``."""
    delta_km = F.col("delta_semi_major_axis_km")
    is_above_drag_ceiling = F.col("perigee_km") > thresholds.drag_ceiling_km
    change_type = (
        F.when(delta_km > thresholds.raise_km, "raise")
        .when((delta_km < -thresholds.lower_km) & is_above_drag_ceiling, "lower")
        .when(
            F.abs("delta_inclination_deg") > thresholds.plane_change_deg, "plane_change"
        )
    )
    return (
        with_deltas(sets)
        .filter(F.col("gap_days") <= thresholds.max_gap_days)
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
    )


def orbit_changes(sets: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return one row per orbit raise, deliberate lowering or plane change."""
    return detect_manoeuvres(sets, thresholds).selectExpr(
        "norad_cat_id",
        "object_name",
        "prev_epoch",
        "epoch",
        *DELTAS,
        "perigee_km",
        "change_type",
    )


def _lookback_start(start: Column | datetime, thresholds: Thresholds) -> Column:
    return utc.add_duration(start, -timedelta(days=thresholds.max_gap_days, minutes=1))


def detect_changes_since(
    sets: DataFrame, start: Column | datetime, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the manoeuvres with an epoch at or after ``start``.

    Detection only needs a lookback window of the maximum allowed gap, so older history is
    filtered out in the scan.
    """
    epoch = F.col("epoch")
    recent_df = sets.filter(epoch >= _lookback_start(start, thresholds))
    return orbit_changes(recent_df, thresholds).filter(epoch >= start)


def recompute_outdated_changes(
    stored: DataFrame,
    sets: DataFrame,
    outdated: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the ``stored`` manoeuvres, recomputed from ``since`` for each ``outdated`` object."""
    epoch, key = F.col("epoch"), "norad_cat_id"
    min_epoch = scalar_subquery(outdated, _lookback_start(F.min("since"), thresholds))
    affected_df = lookup(sets.filter(epoch >= min_epoch), outdated, key)
    recomputed_df = detect_manoeuvres(
        affected_df.filter(epoch >= _lookback_start(F.col("since"), thresholds)),
        thresholds,
    )
    unchanged_df = lookup(stored, outdated, key, "left").filter(
        "since IS NULL OR epoch < since"
    )
    return unchanged_df.drop("since").unionByName(
        recomputed_df.filter("epoch >= since").select(*stored.columns)
    )


def group_into_campaigns(
    changes: DataFrame, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sessionise each object's changes into runs of the same type at most ``max_gap`` apart."""
    is_same_campaign = F.expr("change_type = previous.change_type") & (
        utc.elapsed("previous.epoch", "epoch", max_gap) <= 1
    )
    projected_df = changes.selectExpr(
        "norad_cat_id", "epoch", "prev_epoch", "change_type", "delta_semi_major_axis_km"
    )
    flagged_df = materialized(
        with_previous(projected_df, "norad_cat_id", "epoch", ("epoch", "change_type"))
        .withColumn("opens", F.when(is_same_campaign, 0).otherwise(1))
        .drop("previous")
    )
    return (
        with_running_total(flagged_df, "norad_cat_id", "epoch", "opens", "campaign")
        .groupBy("norad_cat_id", "campaign", "change_type")
        .agg(
            F.min("prev_epoch").alias("started_at"),
            F.max("epoch").alias("ended_at"),
            F.count("*").alias("changes"),
            F.sum("delta_semi_major_axis_km").alias("total_delta_km"),
        )
    )


def with_status_as_of(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Join each change to the catalogue version valid on its date.

    Changes by objects that should not be able to manoeuvre are flagged as ``unexpected``.
    """
    dated_changes_df = changes.select(
        "norad_cat_id", "epoch", "change_type", utc.day_of("epoch").alias("day")
    )
    versions_df = repartition_for_skew_join(
        history.withColumnRenamed("norad_cat_id", "versioned_id"), "versioned_id"
    )
    join_condition = F.expr(
        "norad_cat_id = versioned_id AND valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    return dated_changes_df.join(versions_df, join_condition, "left").selectExpr(
        "norad_cat_id",
        "epoch",
        "change_type",
        "version",
        "owner",
        "object_type",
        "ops_status_code",
        "(object_type IN ('DEB', 'R/B') OR ops_status_code IN ('-', 'D')) IS TRUE AS unexpected",
    )


def detect_outlier_jumps(
    deltas: DataFrame,
    min_score: float = 3.5,
    min_deltas: int = 5,
    noise_floor_km: float = 0.1,
    max_gap_days: float = Thresholds.max_gap_days,
) -> DataFrame:
    """Detect outliers in each object's semi-major axis deltas using a robust z-score."""
    key = "norad_cat_id"
    delta_column = "delta_semi_major_axis_km"
    is_valid = (F.col("gap_days") <= max_gap_days) & F.col(delta_column).isNotNull()
    valid_df = materialized(deltas.filter(is_valid).select(key, "epoch", delta_column))
    medians_df = (
        with_median_input(valid_df, key, delta_column)
        .groupBy(key)
        .agg(F.median("median_input").alias("usual"), F.count("*").alias("deltas"))
        .filter(F.col("deltas") >= min_deltas)
    )
    residual = F.col(delta_column) - F.col("usual")
    deviations_df = materialized(
        lookup(valid_df, medians_df, key).withColumn("deviation", F.abs(residual))
    )
    noise_km = F.greatest(
        MAD_TO_SIGMA * F.median("median_input"), F.lit(noise_floor_km)
    )
    noise_df = (
        with_median_input(deviations_df, key, "deviation")
        .groupBy(key)
        .agg(noise_km.alias("noise_km"))
    )
    return (
        lookup(deviations_df, noise_df, key)
        .select(
            key,
            "epoch",
            delta_column,
            "noise_km",
            (residual / F.col("noise_km")).alias("score"),
        )
        .filter(F.abs("score") > min_score)
    )
