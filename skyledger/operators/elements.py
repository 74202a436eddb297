"""Deduplicate repeated downloads of orbital elements into distinct element sets.

An element set describes one object at one epoch. The source resends it until a newer one
replaces it. An *observation* is an element set with its first-seen and last-seen timestamps; both
snapshot rows and stored element sets are observations. Merging observations is idempotent and
order-independent, so incremental and streaming loads give the same result as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import orbit
from skyledger.operators.sequences import repartition_by_time_bucket

KEY_COLUMNS = ("norad_cat_id", "epoch")
SEEN_AT_COLUMNS = ("first_seen_at", "last_seen_at")
SOURCE_COLUMNS = (*schemas.ELEMENTS.names, "source_group")
SHAPE_COLUMNS = ("mean_motion", "eccentricity")


def _with_key_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in SOURCE_COLUMNS if name in KEY_COLUMNS or name in columns]


def _values(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in KEY_COLUMNS + SEEN_AT_COLUMNS]


def to_observations(
    snapshots: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Convert snapshot rows to observations with the key and the selected source columns."""
    return snapshots.selectExpr(
        *_with_key_columns(columns),
        *(f"snapshot_at AS {name}" for name in SEEN_AT_COLUMNS),
    )


def deduplicate_observations(
    observations: DataFrame, *partition_columns: str
) -> DataFrame:
    """Return one row per element set with its first observed values, ignoring later revisions."""
    agg_columns = [
        "first_seen_at",
        *(name for name in _values(observations) if name not in partition_columns),
    ]
    if "string" in dict(observations.dtypes).values():
        earliest_exprs = [
            f"min(struct({', '.join(agg_columns)})).{name} AS {name}"
            for name in agg_columns
        ]
    else:
        # Without string columns, separate aggregates allow hash aggregation instead of a sort.
        earliest_exprs = [
            f"min_by({name}, first_seen_at) AS {name}" for name in agg_columns
        ]
    aggregates = map(F.expr, [*earliest_exprs, "max(last_seen_at) AS last_seen_at"])
    return (
        observations.groupBy(*KEY_COLUMNS, *partition_columns)
        .agg(*aggregates)
        .selectExpr(*observations.columns)
    )


def with_geometry(elements_df: DataFrame) -> DataFrame:
    """Add the semi-major axis, period, perigee and apogee altitudes, and orbit regime."""
    mean_motion = F.col("mean_motion")
    eccentricity = F.col("eccentricity")
    semi_major_axis = F.col("semi_major_axis_km")
    regime = orbit.orbit_regime(
        F.col("perigee_km"), F.col("apogee_km"), F.col("period_min"), eccentricity
    )
    return (
        elements_df.withColumn(
            "semi_major_axis_km", orbit.semi_major_axis_km(mean_motion)
        )
        .withColumns(
            {
                "period_min": orbit.period_min(mean_motion),
                "perigee_km": orbit.perigee_km(semi_major_axis, eccentricity),
                "apogee_km": orbit.apogee_km(semi_major_axis, eccentricity),
            }
        )
        .withColumn("orbit_regime", regime)
    )


def element_sets(
    snapshots: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return distinct element sets with geometry, reading only ``columns`` and the orbit shape."""
    return with_geometry(
        deduplicate_observations(to_observations(snapshots, (*columns, *SHAPE_COLUMNS)))
    )


def element_sets_for_comparison(
    snapshots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`element_sets`, partitioned so the previous-set lookup can reuse the shuffle."""
    bucketed_df = repartition_by_time_bucket(
        to_observations(snapshots, (*columns, *SHAPE_COLUMNS)), *KEY_COLUMNS
    )
    return with_geometry(deduplicate_observations(bucketed_df, "_slice"))


def merge_element_sets(existing_df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge new, late-arriving or duplicate snapshots into the existing element sets."""
    combined_df = existing_df.selectExpr(*SOURCE_COLUMNS, *SEEN_AT_COLUMNS).unionByName(
        to_observations(snapshots)
    )
    return with_geometry(deduplicate_observations(combined_df))


def get_latest_elements(
    observations: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return each object's element set with the latest epoch. The input may contain duplicates.

    Partial aggregation emits one row per object from each input partition, so raw snapshots do not
    need to be deduplicated first.
    """
    observations = observations.selectExpr(
        *_with_key_columns(columns), *SEEN_AT_COLUMNS
    )
    sort_fields = [
        "epoch",
        "-unix_micros(first_seen_at) AS earliness",
        "first_seen_at",
        *_values(observations),
    ]
    return (
        observations.groupBy("norad_cat_id")
        .agg(
            F.expr(f"max(struct({', '.join(sort_fields)})) AS latest"),
            F.expr("max(struct(epoch, last_seen_at)).last_seen_at AS last_seen_at"),
        )
        .selectExpr("*", "latest.*")
        .selectExpr(*observations.columns)
    )


def with_late_arrival_flag(elements_df: DataFrame) -> DataFrame:
    """Add ``arrived_late``, true if an earlier download had a later epoch for the same object.

    The running maximum is computed over one row per object and download, not per element set.
    """
    download_key = ["norad_cat_id", "first_seen_at"]
    preceding_window = (
        Window.partitionBy("norad_cat_id")
        .orderBy("first_seen_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_epoch_df = (
        elements_df.groupBy(*download_key)
        .agg(F.max("epoch").alias("newest"))
        .select(*download_key, F.max("newest").over(preceding_window).alias("_known"))
    )
    return (
        elements_df.join(prior_max_epoch_df, download_key)
        .withColumn("arrived_late", F.expr("coalesce(epoch < _known, false)"))
        .drop("_known")
    )
