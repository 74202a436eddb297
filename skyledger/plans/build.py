"""Build the warehouse: four incrementally loaded tables and the tables derived from them.

A full rebuild runs the same load on an empty draft, so both always produce the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from skyledger import names
from skyledger.operators import decay, objects
from skyledger.operators.catalogue import object_history
from skyledger.operators.encounters import enrich_approaches
from skyledger.operators.frames import union_with_label
from skyledger.operators.manoeuvres import Thresholds
from skyledger.plans import incremental, progress
from skyledger.plans.compaction import compact_small_folders
from skyledger.session import run_concurrently
from skyledger.sources.lake import Lake
from skyledger.sources.responses import CATALOGUE, ELEMENTS
from skyledger.sources.warehouse import Draft, Version


def get_days_to_load(
    version: Version, lake: Lake, today: date | None = None
) -> dict[str, list[date]]:
    """Return the date partitions per source that the next load must read, using folder names only.

    These are the days with new batches, plus all catalogue days from the first day to reprocess.
    """
    if not all(map(version.is_intact, names.LOADED_TABLES)):
        version = Version(version.root)
    last_batches = {
        source: store.last_batches() for source, store in lake.snapshots.items()
    }
    days = {
        name: progress.get_unprocessed_days(version.state, name, last_batches[name])
        for name in last_batches
    }
    first_unloaded_days = (
        incremental.first_unloaded_day(version, table)
        for table in incremental.DAILY_TABLES
    )
    start_day = min(
        [
            *days[CATALOGUE],
            *first_unloaded_days,
            today or max(last_batches[CATALOGUE], default=date.max),
        ]
    )
    lake.require_days_from(start_day)
    return days | {
        CATALOGUE: sorted(day for day in last_batches[CATALOGUE] if day >= start_day)
    }


def read_pending_snapshots(
    version: Version, lake: Lake, today: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read only the element and catalogue snapshot partitions that the next load needs."""
    days = get_days_to_load(version, lake, today)
    return lake.elements.read(days[ELEMENTS]), lake.catalogue.read(days[CATALOGUE])


def _load_elements(draft: Draft, snapshots: DataFrame) -> None:
    new_snapshots, days = progress.consume_new_snapshots(
        draft.state, ELEMENTS, snapshots
    )
    if days or names.ELEMENT_SETS not in draft:
        incremental.upsert_element_sets(draft, new_snapshots)


def _load_catalogue(draft: Draft, snapshots: DataFrame, today: date | None) -> None:
    new_snapshots, days = progress.consume_new_snapshots(
        draft.state, CATALOGUE, snapshots
    )
    latest_day = max(
        [date.fromisoformat(draft.state.get("catalogue.last_day", "1970-01-01")), *days]
    )
    draft.state["catalogue.last_day"] = latest_day.isoformat()
    today = today or latest_day

    def load_daily_tables() -> None:
        incremental.truncate_from_day(draft, min([today, *days]))
        incremental.append_days(draft, snapshots, today)
        compact_small_folders(draft, incremental.DAILY_TABLES)

    tasks = [load_daily_tables]
    if days or names.LATEST_CATALOGUE not in draft:
        tasks.append(partial(incremental.upsert_latest_catalogue, draft, new_snapshots))
    run_concurrently(draft.root.spark, *tasks)


def load(
    draft: Draft, elements: DataFrame, catalogue: DataFrame, today: date | None = None
) -> bool:
    """Update the four loaded tables from the snapshots and return whether any changed.

    Days before ``today``, by default the day of the latest catalogue, count as complete. If any
    of the tables is missing, all are rebuilt from every snapshot.
    """
    if not all(map(draft.is_intact, names.LOADED_TABLES)):
        draft.tables.clear()
        draft.state.clear()
    tables_before = dict(draft.tables)
    run_concurrently(
        draft.root.spark,
        partial(_load_elements, draft, elements),
        partial(_load_catalogue, draft, catalogue, today),
    )
    return draft.tables != tables_before


def build_derived_tables(draft: Draft, thresholds: Thresholds = Thresholds()) -> None:
    """Rebuild the seven derived tables from the loaded tables, without reading any snapshots."""
    element_sets = draft[names.ELEMENT_SETS]
    latest = draft[names.LATEST_CATALOGUE]
    changes = draft[names.CATALOGUE_CHANGES]

    def build_objects_and_reentry_watch() -> None:
        draft.replace(names.OBJECTS, objects.current_objects(latest, element_sets))
        draft.replace(names.REENTRY_WATCH, decay.reentry_watch(draft[names.OBJECTS]))

    run_concurrently(
        draft.root.spark,
        build_objects_and_reentry_watch,
        lambda: incremental.rebuild_orbit_changes(draft, thresholds),
        lambda: draft.replace(names.HISTORY, object_history(changes)),
        lambda: draft.replace(names.REENTRIES, decay.reentries(latest, changes)),
        lambda: draft.replace(names.LAUNCHES, objects.launches_by_year(latest)),
        lambda: draft.replace(names.OWNERS, objects.owners_in_orbit(latest)),
    )


def update_tables(
    draft: Draft,
    elements: DataFrame,
    catalogue: DataFrame,
    today: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> bool:
    """Update the loaded and derived tables. Return False without writing if already up to date."""
    is_outdated = (
        load(draft, elements, catalogue, today)
        or not incremental.has_orbit_changes(draft, thresholds)
        or not all(map(draft.is_intact, names.DERIVED_TABLES))
    )
    if is_outdated:
        build_derived_tables(draft, thresholds)
    return is_outdated


def write_enriched_approaches(draft: Draft, approaches: DataFrame) -> None:
    """Write screened approaches enriched with the catalogue details of both objects."""
    enriched = enrich_approaches(approaches, draft[names.LATEST_CATALOGUE])
    draft.replace(names.NAMED_APPROACHES, enriched)


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, if it has ``norad_cat_id``, its distinct object count."""

    def compute_counts(table: DataFrame) -> DataFrame:
        count_expr = (
            "count(DISTINCT norad_cat_id)"
            if "norad_cat_id" in table.columns
            else "bigint(NULL)"
        )
        return table.selectExpr("count(*) AS row_count", f"{count_expr} AS objects")

    return union_with_label(
        "table_name", {name: compute_counts(table) for name, table in tables.items()}
    )
