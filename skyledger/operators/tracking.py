"""Quality metrics for the element feed: cadence, age, coverage and late-arriving data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators import elements
from skyledger.operators.ephemeris import MAX_ELEMENT_AGE
from skyledger.operators.frames import scalar_subquery
from skyledger.operators.medians import with_median_input
from skyledger.operators.sequences import with_previous
from skyledger.session import materialized

# A theta sketch keeps at most 2^14 hashes: 128 KB, with a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = ("objects", "element_sets")


def tracking_cadence(snapshots: DataFrame) -> DataFrame:
    """Return each object's element set, download and late arrival counts, and its epoch gaps."""
    element_sets = elements.deduplicate_observations(
        elements.to_observations(snapshots, ())
    ).drop("last_seen_at")
    gaps = materialized(
        with_previous(
            elements.with_late_arrival_flag(element_sets),
            "norad_cat_id",
            "epoch",
            ["epoch"],
        ).select(
            "norad_cat_id",
            "arrived_late",
            utc.elapsed("previous.epoch", "epoch", utc.HOUR).alias("gap_hours"),
        )
    )
    per_object = (
        with_median_input(gaps, "norad_cat_id", "gap_hours")
        .groupBy("norad_cat_id")
        .agg(
            F.count("*").alias("sets"),
            F.median("median_input").alias("median_gap_hours"),
            F.max("gap_hours").alias("max_gap_hours"),
            F.count_if("arrived_late").alias("late_sets"),
        )
    )
    downloads = snapshots.groupBy("norad_cat_id").agg(
        F.count_distinct("snapshot_at").alias("downloads")
    )
    return per_object.join(downloads, "norad_cat_id").select(
        "norad_cat_id",
        "sets",
        "downloads",
        "median_gap_hours",
        "max_gap_hours",
        "late_sets",
    )


def element_coverage(
    catalogue: DataFrame, observations: DataFrame, max_age: timedelta = MAX_ELEMENT_AGE
) -> DataFrame:
    """Reconcile the latest catalogue with the element feed and classify each object's coverage."""
    tracked = observations.groupBy("norad_cat_id").agg(
        F.max("epoch").alias("latest_epoch")
    )
    stale_cutoff = scalar_subquery(
        observations, utc.add_duration(F.max("last_seen_at"), -max_age)
    )
    coverage = (
        F.when(F.isnull("snapshot_at"), "uncatalogued")
        .when(utc.day_of("latest_epoch") > F.col("decay_date"), "tracked_after_decay")
        .when(F.isnotnull("decay_date"), "decayed")
        .when(F.isnull("latest_epoch"), "untracked")
        .when(F.col("latest_epoch") < stale_cutoff, "stale")
        .otherwise("covered")
    )
    return catalogue.join(tracked, "norad_cat_id", "full").select(
        "norad_cat_id",
        "object_type",
        "decay_date",
        "latest_epoch",
        coverage.alias("coverage"),
    )


def element_age_quantiles(snapshots: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute element age quantiles per group and day, with rank error within 1 / ``accuracy``."""
    age_hours = utc.elapsed("epoch", "snapshot_at", utc.HOUR)
    percentiles = (50, 90, 99)
    quantiles = (
        f"ages[{index}] AS p{percentile}_hours"
        for index, percentile in enumerate(percentiles)
    )
    return (
        snapshots.groupBy(
            "source_group", utc.day_of("snapshot_at").alias("snapshot_date")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max(age_hours).alias("max_age_hours"),
            F.percentile_approx(
                age_hours, [p / 100 for p in percentiles], accuracy
            ).alias("ages"),
        )
        .selectExpr("* EXCEPT (ages)", *quantiles)
    )


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and mergeable object and element set sketches per group and day."""
    return snapshots.groupBy(
        "source_group", utc.day_of("snapshot_at").alias("snapshot_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg("norad_cat_id", _SKETCH_BITS).alias("objects"),
        F.theta_sketch_agg(F.xxhash64(*elements.KEY_COLUMNS), _SKETCH_BITS).alias(
            "element_sets"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct objects and element sets per group, daily and over trailing ``days``."""

    def current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    def rolling_estimate(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_BITS))

    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(
            "source_group", F.expr("date_add(snapshot_date, age) AS snapshot_date")
        )
        .agg(
            current_day_value(F.col("row_count")).alias("row_count"),
            *(
                current_day_value(F.theta_sketch_estimate(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
            *(
                rolling_estimate(name).alias(f"{name}_{days}d")
                for name in _SKETCH_COLUMNS
            ),
        )
        .filter("row_count IS NOT NULL")
    )


def download_arrivals(snapshots: DataFrame, files: DataFrame, source: str) -> DataFrame:
    """Return each download's ``row_count`` and landing date (its snapshot date if unlisted)."""
    landing_times = (
        files.filter(F.col("source") == source)
        .groupBy("snapshot_at")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    return (
        snapshots.groupBy("snapshot_at")
        .agg(F.count("*").alias("row_count"))
        .join(landing_times, "snapshot_at", "left")
        .select(
            F.lit(source).alias("source"),
            "snapshot_at",
            "row_count",
            utc.day_of(F.coalesce("landed_at", "snapshot_at")).alias("landed_on"),
        )
    )


def classify_by_watermark(arrivals: DataFrame) -> DataFrame:
    """Count the rows that a daily load with a high watermark would accept or drop as late.

    A late download never exceeds the watermark, so the watermark is just the latest download from
    any earlier run, and all runs can be computed at once from one row per source and day.
    """
    run_key = ["source", "run_date"]
    downloads = arrivals.withColumnRenamed("landed_on", "run_date")
    previous_runs = (
        Window.partitionBy("source")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        downloads.groupBy(*run_key)
        .agg(F.max("snapshot_at").alias("newest"))
        .select(*run_key, F.max("newest").over(previous_runs).alias("mark"))
    )
    return (
        downloads.join(watermarks, run_key)
        .groupBy(*run_key, "mark")
        .agg(
            F.expr("sum(if(snapshot_at <= mark, 0, row_count)) AS rows_admitted"),
            F.expr("sum(if(snapshot_at <= mark, row_count, 0)) AS rows_late"),
            F.expr("count_if(snapshot_at <= mark) AS downloads_late"),
        )
    )
