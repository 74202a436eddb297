"""Data quality checks. Most return the failing rows, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.frames import newest_per_key, scalar_subquery

# Inclusive bounds on the physically possible values of an element set. Perigee altitude can be
# slightly negative just before re-entry.
ELEMENT_BOUNDS = {
    "eccentricity": (0, 0.9999),
    "inclination": (0, 180),
    "mean_motion": (0.05, 17.5),
    "perigee_km": (-200, 500_000),
}

# Minimum row count for a catalogue snapshot to be considered complete.
MIN_CATALOGUE_ROWS = 60_000

# The element group monitored for row count drops: all operational satellites.
MONITORED_GROUP = "active"


def is_out_of_range(column: str, low: float, high: float) -> Column:
    """Test whether a value is outside the inclusive bounds. Nulls yield null, not a violation."""
    return ~F.col(column).between(low, high)


def is_unaccepted(column: str, accepted_values: Sequence[str]) -> Column:
    """Test whether a value is not in ``accepted_values``. Nulls yield null, not a violation."""
    return ~F.col(column).isin(*accepted_values)


def is_inverted() -> Column:
    """Test whether the perigee is more than one metre above the apogee."""
    return F.expr("perigee_km > apogee_km + 0.001d")


def find_out_of_range(
    rows: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return one row per value outside its ``bounds``, adding ``column_name`` and ``bad_value``."""
    violations = [
        F.when(
            is_out_of_range(name, *column_bounds),
            F.expr(f"struct('{name}' AS column_name, double({name}) AS bad_value)"),
        )
        for name, column_bounds in bounds.items()
    ]
    return rows.select("*", F.inline(F.array(*violations))).filter(
        "column_name IS NOT NULL"
    )


def find_null_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.filter(F.isnull(column))


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the rows where ``column`` has a non-null value that is not in ``accepted_values``."""
    return rows.filter(is_unaccepted(column, accepted_values))


def find_inverted_orbits(rows: DataFrame) -> DataFrame:
    """Return the rows whose perigee is above their apogee."""
    return rows.filter(is_inverted())


def duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, each with its row count ``n``."""
    return rows.groupBy(*key).agg(F.expr("count(*) AS n")).filter("n > 1")


def find_duplicate_variants(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`duplicate_keys`, but also count the distinct rows per key as ``variants``."""
    return (
        rows.groupBy(*rows.columns)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(*key)
        .agg(F.expr("sum(_copies) AS n"), F.expr("count(*) AS variants"))
        .filter("n > 1")
    )


def daily_null_counts(snapshots: DataFrame) -> DataFrame:
    """Count rows and nulls per UTC day and column in a single scan."""
    null_counts_sql = ", ".join(
        f"'{name}', count(*) - count({name})" for name in snapshots.columns
    )
    return (
        snapshots.groupBy(utc.day_of("snapshot_at").alias("snapshot_date"))
        .agg(
            F.expr("count(*) AS row_count"), F.expr(f"map({null_counts_sql}) AS nulls")
        )
        .selectExpr("*", "explode(nulls) AS (column_name, null_count)")
        .select("snapshot_date", "column_name", "row_count", "null_count")
    )


def get_latest_values(snapshots: DataFrame, column: str) -> DataFrame:
    """Return each object's latest value of a catalogue column and when it was first seen."""
    value_history_df = snapshots.groupBy("norad_cat_id", column).agg(
        F.min("snapshot_at").alias("first_seen_at"),
        F.max("snapshot_at").alias("last_seen_at"),
    )
    return newest_per_key(value_history_df, ["norad_cat_id"], "last_seen_at").drop(
        "last_seen_at"
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Return versions that don't end exactly where the next starts, with the ``fault`` type."""
    next_versions_df = history.selectExpr(
        "norad_cat_id", "version - 1 AS version", "valid_from AS next_valid_from"
    )
    fault_type = (
        F.when(F.isnull("valid_to"), "open")
        .when(F.col("valid_to") > F.col("next_valid_from"), "overlap")
        .otherwise("gap")
    )
    return (
        history.join(next_versions_df, ["norad_cat_id", "version"])
        .filter("valid_to IS DISTINCT FROM next_valid_from")
        .select(
            "norad_cat_id",
            "version",
            "valid_to",
            "next_valid_from",
            fault_type.alias("fault"),
        )
    )


def catalogue_completeness(
    snapshots: DataFrame, min_rows: int = MIN_CATALOGUE_ROWS
) -> DataFrame:
    """Return the row count of each catalogue snapshot and whether it reaches ``min_rows``."""
    latest_snapshot_at = scalar_subquery(snapshots, F.max("snapshot_at"))
    return (
        snapshots.groupBy("snapshot_at")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("norad_cat_id").alias("objects"),
        )
        .withColumn("passed", F.col("row_count") >= min_rows)
        .withColumn("is_latest", F.col("snapshot_at") == latest_snapshot_at)
    )


def latest_catalogue_row_count(snapshots: DataFrame) -> DataFrame:
    """Return one row with the latest catalogue snapshot's ``row_count``, null if there is none."""
    row_counts_df = snapshots.groupBy("snapshot_at").count()
    return row_counts_df.agg(F.max_by("count", "snapshot_at").alias("row_count"))


def combine_daily_volumes(volumes: DataFrame) -> DataFrame:
    """Combine each day's latest download of every catalogue volume into one daily snapshot."""
    snapshot_date = utc.day_of("snapshot_at")
    is_latest = (
        F.rank().over(
            Window.partitionBy("name", snapshot_date).orderBy(F.desc("snapshot_at"))
        )
        == 1
    )
    downloads_df = (
        volumes.select("name", "snapshot_at").distinct().withColumn("newest", is_latest)
    )
    join_key = F.struct("name", "snapshot_at").alias("download")
    return (
        volumes.select("*", join_key)
        .join(downloads_df.filter("newest").select(join_key), "download", "left_semi")
        .select("norad_cat_id", utc.start_of_day("snapshot_at").alias("snapshot_at"))
    )


def incomplete_catalogue(
    snapshots: DataFrame, min_rows: int = MIN_CATALOGUE_ROWS
) -> DataFrame:
    """Return one row if the latest catalogue snapshot has too few rows or there is none."""
    return latest_catalogue_row_count(snapshots).filter(
        f"(row_count >= {min_rows}) IS NOT TRUE"
    )


def check_row_count_drops(snapshots: DataFrame, max_drop_pct: int = 10) -> DataFrame:
    """Compare each element snapshot's row count with that of its group's previous snapshot.

    Real satellite counts do not fall sharply, so a drop of ``max_drop_pct`` or more is treated as
    a truncated download.
    """
    group_window = Window.partitionBy("source_group").orderBy("snapshot_at")
    return (
        snapshots.groupBy("source_group", "snapshot_at")
        .agg(F.count("*").alias("latest"))
        .withColumns(
            {
                "previous": F.lag("latest").over(group_window),
                "is_latest": F.isnull(F.lead("latest").over(group_window)),
            }
        )
        .selectExpr(
            "source_group",
            "snapshot_at",
            "previous",
            "latest",
            "100 * (latest - previous) / previous AS change_pct",
            f"(100 * (previous - latest) < {max_drop_pct} * previous) IS NOT FALSE AS passed",
            "is_latest",
        )
    )


def shrunken_download(snapshots: DataFrame, group: str = MONITORED_GROUP) -> DataFrame:
    """Return one row if the latest download of ``group`` appears truncated."""
    checks_df = check_row_count_drops(snapshots.filter(F.col("source_group") == group))
    return checks_df.filter("is_latest AND NOT passed")


def snapshot_check_metrics(
    elements: DataFrame, catalogue: DataFrame, min_rows: int = MIN_CATALOGUE_ROWS
) -> DataFrame:
    """Return one row with the results of both snapshot checks and their underlying metrics."""
    checks_df = check_row_count_drops(
        elements.filter(F.col("source_group") == MONITORED_GROUP)
    )
    catalogue_row_count = latest_catalogue_row_count(catalogue).scalar()
    return (
        checks_df.filter("is_latest")
        .agg(
            *(F.max(name).alias(name) for name in ("previous", "latest", "change_pct")),
            F.expr("bool_and(passed) IS NOT FALSE AS group_stable"),
        )
        .withColumn("catalogue_rows", F.coalesce(catalogue_row_count, F.lit(0)))
        .withColumn("catalogue_complete", F.col("catalogue_rows") >= max(min_rows, 1))
    )
