"""Incremental updates of element sets and manoeuvres, with a change data feed.

Each table has a change log (:mod:`skyledger.plans.change_log`). The folder that a run appends to
the log is also added to the feed, so the two stay consistent and changes are written only once.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators import elements
from skyledger.operators.frames import lookup, union_all
from skyledger.operators.manoeuvres import (
    Thresholds,
    orbit_changes,
    recompute_outdated_changes,
)
from skyledger.plans import change_log, progress
from skyledger.plans.change_log import read_current_rows
from skyledger.plans.compaction import compact_small_folders
from skyledger.session import materialized
from skyledger.sources.lake import Lake
from skyledger.sources.responses import ELEMENTS
from skyledger.sources.warehouse import Draft, Version, Warehouse

_KEY_COLUMNS = list(elements.KEY_COLUMNS)

# The value columns that the feed exposes for each table.
_FEED_COLUMNS = {
    names.ELEMENT_SETS: ("last_seen_at",),
    names.ORBIT_CHANGES: ("prev_epoch", "change_type", "delta_semi_major_axis_km"),
}


def _feed(table: str) -> str:
    return f"{table}_feed"


def feed(version: Version) -> DataFrame:
    """Return the change feed: every row inserted, updated or deleted in either table."""
    common_columns = ("run", "table_name", *_KEY_COLUMNS, "action")
    table_feeds = (
        version[_feed(name)]
        .withColumn("table_name", F.lit(name))
        .select(*common_columns, *value_columns)
        for name, value_columns in _FEED_COLUMNS.items()
    )
    return union_all(table_feeds, fill_missing=True)


def _initialise_tables(
    draft: Draft, snapshots: DataFrame, thresholds: Thresholds
) -> None:
    # Sort by epoch so that later runs can skip old element sets using Parquet statistics.
    element_sets = elements.element_sets(snapshots).sortWithinPartitions("epoch")
    draft.replace(names.ELEMENT_SETS, element_sets)
    draft.replace(
        names.ORBIT_CHANGES, orbit_changes(draft[names.ELEMENT_SETS], thresholds)
    )
    for table in _FEED_COLUMNS:
        draft.define(_feed(table), change_log.empty_change_log(draft[table]).schema, [])
        change_log.init_change_log(draft, table)
    draft.state["thresholds"] = asdict(thresholds)


def _record_changes(
    draft: Draft, table: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Append the row-level diff to a table's change log and feed, and return the written rows."""
    folder = change_log.record(draft, table, before, after, draft.state["run"])
    feed_table = _feed(table)
    changes = draft.read(feed_table, [folder])
    draft.define(feed_table, changes.schema, [*draft.folders(feed_table), folder])
    return changes


def _update_element_sets(draft: Draft, snapshots: DataFrame) -> DataFrame:
    """Upsert the snapshots and return each object's earliest new or revised epoch."""
    min_epoch_micros = snapshots.agg(F.unix_micros(F.min("epoch"))).first()[0]
    existing = read_current_rows(draft, names.ELEMENT_SETS)
    candidates = existing.filter(
        F.col("epoch") >= F.timestamp_micros(F.lit(min_epoch_micros).cast("long"))
    )
    before = materialized(
        candidates.join(
            snapshots.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "semi"
        )
    )
    after = elements.merge_element_sets(before, snapshots)
    changes = _record_changes(draft, names.ELEMENT_SETS, before, after)
    revised = changes.join(
        elements.to_observations(snapshots, ()),
        [*_KEY_COLUMNS, "first_seen_at"],
        "semi",
    )
    return materialized(
        revised.groupBy("norad_cat_id").agg(F.min("epoch").alias("since"))
    )


def _update_manoeuvres(draft: Draft, outdated: DataFrame) -> None:
    existing = lookup(
        read_current_rows(draft, names.ORBIT_CHANGES), outdated, "norad_cat_id"
    )
    before = materialized(existing.filter("epoch >= since").drop("since"))
    element_sets = read_current_rows(draft, names.ELEMENT_SETS)
    thresholds = Thresholds(**draft.state["thresholds"])
    _record_changes(
        draft,
        names.ORBIT_CHANGES,
        before,
        recompute_outdated_changes(before, element_sets, outdated, thresholds),
    )


def _run(
    draft: Draft, run_number: int, snapshots: DataFrame, thresholds: Thresholds
) -> None:
    is_first_run, draft.state["run"] = "run" not in draft.state, run_number
    if is_first_run:
        _initialise_tables(draft, snapshots, thresholds)
        return
    _update_manoeuvres(draft, _update_element_sets(draft, snapshots))
    for table in _FEED_COLUMNS:
        change_log.fold(draft, table)
    compact_small_folders(draft, draft)


def apply_snapshots(
    warehouse: Warehouse,
    run_number: int,
    snapshots: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> None:
    """Apply new ``snapshots`` as run ``run_number``, unless that or a later run is committed.

    The first run creates both tables, persists the ``thresholds`` and adds nothing to the feed.
    Both tables, the feed and the run number commit atomically, so an interrupted run has no effect.
    """
    with warehouse.transaction() as draft:
        last_run = draft.state.get("run")
        if last_run is None or run_number > last_run:
            _run(draft, run_number, snapshots, thresholds)


def sync_from_lake(
    warehouse: Warehouse, lake: Lake, thresholds: Thresholds = Thresholds()
) -> None:
    """Ingest the snapshots that have landed in the data lake since the last run, as a new run."""
    with warehouse.transaction() as draft:
        last_run = draft.state.get("run", 0)
        unprocessed_days = progress.get_unprocessed_days(
            draft.state, ELEMENTS, lake.elements.last_batches()
        )
        if not last_run:
            lake.require_days_from(date.min)
        if unprocessed_days or not last_run:
            new_snapshots, _ = progress.consume_new_snapshots(
                draft.state, ELEMENTS, lake.elements.read(unprocessed_days)
            )
            _run(draft, last_run + 1, new_snapshots, thresholds)


def fold(warehouse: Warehouse) -> None:
    """Compact the change logs into their base tables regardless of size. The feed is preserved."""
    with warehouse.transaction() as draft:
        for table in _FEED_COLUMNS:
            change_log.fold(draft, table, share=0)
