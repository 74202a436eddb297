"""Daily time series of objects in orbit. Inputs have one catalogue row per object and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import orbit
from skyledger.operators.objects import type_count_aggregates

_IN_ORBIT_CONDITION = "(decay_date IS NULL OR decay_date > snapshot_date)"

# Columns that determine whether an object counts towards the population, and in which category.
INPUT_COLUMNS = ("object_type", "decay_date", "perigee_km", "apogee_km", "period_min")


def with_population_class(daily_catalogue: DataFrame) -> DataFrame:
    """Filter to objects in orbit on the snapshot date and add their ``orbit_regime``."""
    return daily_catalogue.filter(_IN_ORBIT_CONDITION).withColumn(
        "orbit_regime", orbit.catalogue_regime()
    )


def orbit_population(daily_catalogue: DataFrame) -> DataFrame:
    """Count objects in orbit per day, type and regime."""
    return (
        with_population_class(daily_catalogue)
        .groupBy("snapshot_date", "object_type", "orbit_regime")
        .agg(F.count("*").alias("objects"))
    )


def shell_occupancy(
    daily_catalogue: DataFrame, shell_km: int = 50, num_shells: int = 40
) -> DataFrame:
    """Count the objects whose orbit crosses each altitude shell, per day.

    Objects are pre-aggregated by their lowest and highest shell, so only those few combinations
    are exploded into shells.
    """
    lowest_shell = F.greatest(F.floor(F.col("perigee_km") / shell_km), F.lit(0))
    highest_shell = F.least(
        F.floor(F.col("apogee_km") / shell_km), F.lit(num_shells - 1)
    )
    return (
        daily_catalogue.filter(f"{_IN_ORBIT_CONDITION} AND perigee_km <= apogee_km")
        .groupBy(
            "snapshot_date",
            lowest_shell.alias("lowest"),
            highest_shell.alias("highest"),
        )
        .agg(*type_count_aggregates())
        .filter("lowest <= highest")
        .withColumn("shell", F.explode(F.sequence("lowest", "highest")))
        .groupBy(
            "snapshot_date", (F.col("shell") * shell_km).cast("int").alias("floor_km")
        )
        .agg(*(F.sum(name).alias(name) for name in ("objects", "payloads", "debris")))
    )


def debris_growth(daily_catalogue: DataFrame) -> DataFrame:
    """Return the daily count of debris in orbit and its change since the previous snapshot date.

    Fragments that are no longer counted are ``unlisted`` if they have no row that day, or
    ``removed`` if they decayed or changed type.
    """
    previous_state = F.lag(F.struct("snapshot_date", "in_stock")).over(
        Window.partitionBy("norad_cat_id").orderBy("snapshot_date")
    )
    transitions_df = (
        daily_catalogue.withColumn(
            "in_stock", F.expr(f"object_type <=> 'DEB' AND {_IN_ORBIT_CONDITION}")
        )
        .withColumn("before", previous_state)
        .groupBy("snapshot_date", F.col("before.snapshot_date").alias("since"))
        .agg(
            F.expr("count_if(in_stock) AS debris"),
            F.expr("count_if(before.in_stock AND in_stock) AS kept"),
            F.expr("count_if(before.in_stock AND NOT in_stock) AS removed"),
        )
    )
    # For each day, only the transition with the latest `since` can be from the previous snapshot.
    daily_totals_df = transitions_df.groupBy("snapshot_date").agg(
        F.expr("sum(debris) AS debris"),
        F.expr("max(struct(since, kept, removed)) AS flow"),
    )
    date_window = Window.orderBy(
        "snapshot_date"
    )  # Safe without partitioning: one row per day
    if_adjacent_sql = (
        "CASE WHEN flow.since = prev_date THEN {} WHEN prev_date IS NOT NULL THEN 0 END"
    )
    return (
        daily_totals_df.withColumn(
            "prev_date", F.lag("snapshot_date").over(date_window)
        )
        .withColumn("prev_debris", F.lag("debris").over(date_window))
        .withColumn("kept", F.expr(if_adjacent_sql.format("flow.kept")))
        .withColumn("removed", F.expr(if_adjacent_sql.format("flow.removed")))
        .selectExpr(
            "snapshot_date",
            "prev_date",
            "debris",
            "debris - kept AS added",
            "removed",
            "prev_debris - kept - removed AS unlisted",
        )
    )
