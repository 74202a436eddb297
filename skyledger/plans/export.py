"""Export the two JSON documents that a web page needs from a warehouse."""

from __future__ import annotations

import logging
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import names
from skyledger.functions import utc
from skyledger.operators import reports
from skyledger.session import run_concurrently
from skyledger.sources import documents
from skyledger.sources.locations import Location
from skyledger.sources.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

ORBITS_FILE = "orbits.json"
STATS_FILE = "stats.json"
FEED_JSON_KEY = "objects"


class ExportResult(NamedTuple):
    """Counts of the objects in the feed and the close approaches in the warehouse."""

    objects: int
    approaches: int


def _feed(version: Version) -> DataFrame:
    return reports.orbit_feed(version[names.ELEMENT_SETS], version[names.OBJECTS])


def _write_orbits(version: Version, output_dir: Location) -> ExportResult:
    approaches = version[names.NAMED_APPROACHES]
    counts_df = reports.headline_counts(
        version[names.OBJECTS], approaches, version[names.ELEMENT_SETS]
    )
    closest_df = reports.closest(approaches, 12).selectExpr(
        "unix_millis(screened_at)",
        "unix_millis(tca)",
        "miss_km",
        "relative_speed_kms",
        *(f"{prefix}_{side}" for side in "ab" for prefix in ("norad", "object")),
    )
    summary, closest_rows = run_concurrently(
        output_dir.spark,
        counts_df.withColumn("micros", F.unix_micros("snapshot_at")).first,
        closest_df.collect,
    )
    feed_df = _feed(version)
    snapshot_at = utc.from_micros(summary.micros)
    document = {
        "snapshot": str(snapshot_at.date()),
        "snapshot_at": snapshot_at.isoformat(),
        "in_orbit": [
            summary.objects,
            summary.payloads,
            summary.debris,
            summary.rocket_bodies,
        ],
        "pairs_5km": summary.pairs_5km,
        "closest": closest_rows,
        "types": reports.FEED_TYPES,
        "fields": feed_df.columns,
    }
    object_count = documents.write_table_document(
        output_dir, ORBITS_FILE, document, FEED_JSON_KEY, feed_df, "norad"
    )
    log.info(
        "exported %d objects and %d close approaches", object_count, summary.pairs_5km
    )
    return ExportResult(object_count, summary.pairs_5km)


def _collect_records(section: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict() for row in section.drop("place").collect()]


def _write_stats(version: Version, output_dir: Location) -> None:
    element_sets = version[names.ELEMENT_SETS]
    last_week_changes = version[names.ORBIT_CHANGES].filter(
        F.col("epoch") >= reports.last_week_start(element_sets)
    )
    # Safe to collect: each section is a top-k list, or has one row per year or change type.
    sections = {
        "snapshot_at": element_sets.agg(
            F.unix_micros(reports.latest_download_time()).alias("micros")
        ),
        "close_approaches": reports.closest_approaches(version[names.NAMED_APPROACHES]),
        "reentries": reports.recent_reentries(version[names.REENTRIES]),
        "reentry_watch": reports.lowest_perigees(version[names.REENTRY_WATCH]),
        "by_type": reports.change_counts(last_week_changes),
        "largest": reports.largest_changes(last_week_changes),
        "launches_by_year": reports.launch_series(version[names.LAUNCHES]),
        "owners": reports.top_owners(version[names.OWNERS]),
    }
    section_records = run_concurrently(
        output_dir.spark, *(partial(_collect_records, df) for df in sections.values())
    )
    document = dict(zip(sections, section_records, strict=True))
    document["snapshot_at"] = utc.from_micros(
        document["snapshot_at"][0]["micros"]
    ).isoformat()
    document["orbit_changes"] = {
        "by_type": dict(sorted(tuple(row.values()) for row in document.pop("by_type"))),
        "largest": document.pop("largest"),
    }
    documents.write_document(output_dir, STATS_FILE, document)


def export_orbits(
    spark: SparkSession, warehouse_path: str, output_path: str
) -> ExportResult:
    """Write ``orbits.json``: summary counts, closest approaches and each object's latest orbit."""
    return _write_orbits(
        Warehouse(spark, warehouse_path).current(), Location(spark, output_path)
    )


def export_stats(spark: SparkSession, warehouse_path: str, output_path: str) -> None:
    """Write ``stats.json``: approaches, re-entries, manoeuvres, launches and owners."""
    _write_stats(
        Warehouse(spark, warehouse_path).current(), Location(spark, output_path)
    )


def export_site(
    spark: SparkSession, warehouse_path: str, output_path: str
) -> ExportResult:
    """Write both documents from the same warehouse version."""
    version = Warehouse(spark, warehouse_path).current()
    output_dir = Location(spark, output_path)
    result, _ = run_concurrently(
        spark,
        lambda: _write_orbits(version, output_dir),
        lambda: _write_stats(version, output_dir),
    )
    return result


def export_feed(spark: SparkSession, warehouse_path: str, output_path: str) -> None:
    """Write the orbit feed as a new folder of JSON Lines files, for when one file is too large."""
    _feed(Warehouse(spark, warehouse_path).current()).write.json(
        output_path, ignoreNullFields=False
    )
