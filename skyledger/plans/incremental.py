"""Incremental load steps that update a table without rereading snapshots already processed.

Each step operates on a warehouse draft, so no changes are visible, and no progress is recorded,
until the caller commits it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import names
from skyledger.functions import utc
from skyledger.operators import catalogue, elements
from skyledger.operators.manoeuvres import (
    Thresholds,
    orbit_changes,
    recompute_outdated_changes,
)
from skyledger.operators.population import INPUT_COLUMNS, orbit_population
from skyledger.plans import change_log
from skyledger.plans.compaction import compact_small_folders
from skyledger.session import run_concurrently, materialized
from skyledger.sources.warehouse import Draft, Version

_BEFORE_ANY_SNAPSHOT = "1900-01-01"

# Target row count for a folder of element sets. Consecutive days share a folder to reach it.
_FOLDER_ROWS = 10_000_000
_UNGATHERED_FOLDERS = 8

# The source resends an element set until it is superseded, so recently seen sets tend to recur.
_RECENT, _RECENT_FOR = "recent", utc.DAY

# The table that tracks each object's earliest epoch loaded since manoeuvre detection last ran, and
# the state key for the thresholds used in that run.
_UNCOMPARED = f"{names.ORBIT_CHANGES}_outdated"
_THRESHOLDS = f"{names.ORBIT_CHANGES}.thresholds"

DAILY_TABLES = (names.CATALOGUE_CHANGES, names.POPULATION)


def filter_after_watermark(
    snapshots: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return the rows downloaded strictly after ``watermark``, or all rows if it is ``None``.

    Partitioned input is also filtered on ``snapshot_date`` to enable partition pruning.
    """
    if watermark is None:
        return snapshots
    if "snapshot_date" in snapshots.columns:
        first_day = (watermark + utc.MICROSECOND).astimezone(UTC).date()
        snapshots = snapshots.filter(F.col("snapshot_date") >= first_day)
    return snapshots.filter(F.col("snapshot_at") > watermark)


def filter_from_day(snapshots: DataFrame, day: date) -> DataFrame:
    """Return the rows downloaded on or after a UTC day."""
    return filter_after_watermark(
        snapshots, datetime.combine(day, time(), UTC) - utc.MICROSECOND
    )


def filter_through_day(snapshots: DataFrame, day: date) -> DataFrame:
    """Return the rows downloaded on or before a UTC day."""
    if "snapshot_date" in snapshots.columns:
        return snapshots.filter(F.col("snapshot_date") <= day)
    return snapshots.filter(
        F.col("snapshot_at") < datetime.combine(day + utc.DAY, time(), UTC)
    )


def _epoch_week() -> Column:
    """Return ``epoch`` in weeks since 1970, clamping invalid epochs before 1956 or after 2100."""
    return F.least(
        F.greatest(utc.period_number("epoch", utc.WEEK), F.lit(-730)), F.lit(6835)
    )


def _folders_to_merge(draft: Draft, snapshots: DataFrame) -> list[str]:
    """Return the latest element set folder and any others with keys that match the snapshots."""
    table = names.ELEMENT_SETS
    key_columns = list(elements.KEY_COLUMNS)
    latest_folders = draft.folders(table)[-1:]
    unmatched_keys = snapshots.select(*key_columns).join(
        draft.read(table, latest_folders), key_columns, "anti"
    )
    # Nearly all unmatched keys are new, so Parquet statistics let the scan skip most stored files.
    min_epoch_micros, weeks = unmatched_keys.agg(
        F.unix_micros(F.min("epoch")), F.collect_set(_epoch_week())
    ).first()
    if not weeks:
        return latest_folders
    epoch_filter = (
        F.col("epoch") >= F.timestamp_micros(F.lit(min_epoch_micros))
    ) & _epoch_week().isin(weeks)
    matching_folders = draft.folders_with(
        table,
        lambda df: df.filter(epoch_filter).join(unmatched_keys, key_columns, "semi"),
    )
    return [*matching_folders, *latest_folders]


def _track_changed_sets(
    draft: Draft, written_sets: DataFrame, snapshots: DataFrame
) -> None:
    """Track each object's earliest epoch among the element sets these snapshots added or revised."""
    observations = elements.to_observations(snapshots, ())
    changed_sets = written_sets.join(
        observations, [*elements.KEY_COLUMNS, "first_seen_at"], "semi"
    )
    changed_epochs = changed_sets.selectExpr("norad_cat_id", "epoch AS since")
    if _UNCOMPARED in draft:
        changed_epochs = changed_epochs.unionByName(draft[_UNCOMPARED])
    draft.replace(
        _UNCOMPARED,
        changed_epochs.groupBy("norad_cat_id").agg(F.min("since").alias("since")),
    )


def upsert_element_sets(draft: Draft, snapshots: DataFrame) -> None:
    """Upsert snapshots into the element sets by rewriting the folders that contain matching keys.

    Element sets are partitioned into folders by last-seen day. The last day's sets form the latest
    folder, which is usually the only one rewritten, so copy-on-write stays cheap.
    """
    table = names.ELEMENT_SETS
    previous_version = Version(draft.root, tables=dict(draft.tables))
    seen_times = snapshots.selectExpr("snapshot_at AS time", "true AS is_new")
    folders = []
    element_sets = elements.element_sets(snapshots)
    if table in draft:
        existing = draft.read(table, folders := _folders_to_merge(draft, snapshots))
        seen_times = seen_times.union(existing.selectExpr("last_seen_at", "false"))
        element_sets = elements.merge_element_sets(existing, snapshots)
    time_bounds = (
        F.coalesce(F.unix_micros(agg_func("time")), F.lit(0))
        for agg_func in (F.min, F.max)
    )
    row_count, new_row_count, *time_bounds = seen_times.agg(
        F.count("*"), F.count_if("is_new"), *time_bounds
    ).first()
    if table in draft and not new_row_count:
        return

    min_time, max_time = map(utc.from_micros, time_bounds)
    num_days = (max_time - min_time).days + 1
    days_per_folder = math.ceil(num_days * _FOLDER_ROWS / max(row_count, 1))
    period = F.floor(
        utc.elapsed(F.lit(min_time), "last_seen_at", utc.DAY) / days_per_folder
    ).cast("string")
    partition_key = F.when(
        F.col("last_seen_at") >= max_time - _RECENT_FOR, _RECENT
    ).otherwise(period)
    if num_days > days_per_folder * _UNGATHERED_FOLDERS:
        # Each task writes one file per folder, so rebalance by folder to avoid many small files.
        element_sets = (
            element_sets.withColumn("folder", partition_key)
            .hint("rebalance", "folder")
            .drop("folder")
        )
    draft.rewrite(table, folders, element_sets, partition_key)
    if names.ORBIT_CHANGES in draft:
        _track_changed_sets(
            draft, draft.written_since(previous_version, table), snapshots
        )
    compact_small_folders(draft, [table])


def has_orbit_changes(draft: Draft, thresholds: Thresholds) -> bool:
    """Return whether the manoeuvres table is intact and was computed with these thresholds."""
    return draft.is_intact(names.ORBIT_CHANGES) and draft.state.get(
        _THRESHOLDS
    ) == asdict(thresholds)


def rebuild_orbit_changes(draft: Draft, thresholds: Thresholds) -> None:
    """Rebuild the manoeuvres table. Rows before an object's earliest changed epoch remain valid."""
    element_sets = draft[names.ELEMENT_SETS]
    if not has_orbit_changes(draft, thresholds):
        draft.replace(names.ORBIT_CHANGES, orbit_changes(element_sets, thresholds))
        draft.state[_THRESHOLDS] = asdict(thresholds)
    elif _UNCOMPARED in draft:
        recomputed = recompute_outdated_changes(
            draft[names.ORBIT_CHANGES], element_sets, draft[_UNCOMPARED], thresholds
        )
        draft.replace(names.ORBIT_CHANGES, recomputed)
    draft.tables.pop(_UNCOMPARED, None)


def upsert_latest_catalogue(draft: Draft, snapshots: DataFrame) -> None:
    """Upsert snapshots into the table of each object's latest catalogue row."""
    if names.LATEST_CATALOGUE in draft:
        latest = catalogue.merge_latest_catalogue(
            draft[names.LATEST_CATALOGUE], snapshots
        )
    else:
        latest = catalogue.latest_catalogue(snapshots)
    draft.replace(names.LATEST_CATALOGUE, latest)


def first_unloaded_day(version: Version, table: str) -> date:
    """Return the first day not yet loaded into a daily table.

    This comes from the state rather than the table, because a loaded day may produce no rows.
    """
    return date.fromisoformat(
        version.state.get(f"{table}.open_from", _BEFORE_ANY_SNAPSHOT)
    )


def _build_daily_rows(draft: Draft, table: str, daily_df: DataFrame) -> DataFrame:
    if table == names.POPULATION:
        return orbit_population(daily_df)
    return catalogue.catalogue_changes(
        daily_df, stored=draft.get(names.CATALOGUE_CHANGES)
    )


def append_days(
    draft: Draft,
    snapshots: DataFrame,
    today: date,
    tables: Sequence[str] = DAILY_TABLES,
) -> None:
    """Load daily tables through the day before ``today``, deduplicating each day's rows only once."""
    start_days = {table: first_unloaded_day(draft, table) for table in tables}
    start_days = {
        table: day
        for table, day in start_days.items()
        if day < today or table not in draft
    }
    if not start_days:
        return
    daily_df = catalogue.daily_catalogue(
        filter_from_day(snapshots, min(start_days.values())), today
    )
    if len(start_days) > 1:
        required_columns = dict.fromkeys([*catalogue.TRACKED_COLUMNS, *INPUT_COLUMNS])
        daily_df = materialized(
            daily_df.select("norad_cat_id", "snapshot_date", *required_columns)
        )

    def append_to_table(table: str, first: date) -> None:
        draft.append(
            table,
            _build_daily_rows(
                draft, table, daily_df.filter(F.col("snapshot_date") >= first)
            ),
        )
        draft.state[f"{table}.open_from"] = max(first, today).isoformat()

    run_concurrently(
        draft.root.spark,
        *(partial(append_to_table, *table_start) for table_start in start_days.items()),
    )


def append_catalogue_changes(draft: Draft, snapshots: DataFrame, today: date) -> None:
    """Append catalogue changes through the day before ``today``, resuming from the stored states."""
    append_days(draft, snapshots, today, [names.CATALOGUE_CHANGES])


def append_orbit_population(draft: Draft, snapshots: DataFrame, today: date) -> None:
    """Append to the population time series through the day before ``today``."""
    append_days(draft, snapshots, today, [names.POPULATION])


def truncate_from_day(
    draft: Draft, first: date, tables: Sequence[str] = DAILY_TABLES
) -> None:
    """Delete the days from ``first`` onwards from daily tables, so the next append reloads them."""
    is_retained = F.col("snapshot_date") < first
    for table in tables:
        if first < first_unloaded_day(draft, table):
            if folders := draft.folders_with(table, lambda df: df.filter(~is_retained)):
                draft.rewrite(
                    table, folders, draft.read(table, folders).filter(is_retained)
                )
            draft.state[f"{table}.open_from"] = first.isoformat()


def update_history(
    draft: Draft, snapshots: DataFrame, today: date, late_since: date | None = None
) -> None:
    """Update the catalogue changes and the SCD Type 2 history up to ``today``.

    ``late_since`` is the earliest already loaded day with late-arriving data, if any. Days before
    it keep their stored changes and their snapshots are not read.
    """
    if late_since is not None:
        truncate_from_day(draft, late_since)
    append_catalogue_changes(draft, snapshots, today)
    draft.replace(
        names.HISTORY, catalogue.object_history(draft[names.CATALOGUE_CHANGES])
    )


def merge_history(draft: Draft, since: date) -> None:
    """Merge the catalogue changes from ``since`` onwards into the SCD Type 2 history.

    Only changed versions are written, to a change log. Read the table with
    ``change_log.read_current_rows``.
    """
    table = names.HISTORY
    changes = draft[names.CATALOGUE_CHANGES]
    if not change_log.has_table(draft, table):
        draft.replace(table, catalogue.object_history(changes))
        change_log.init_change_log(draft, table)
        return
    existing = change_log.read_current_rows(draft, table)
    new_changes = changes.filter(F.col("snapshot_date") >= since)
    before = materialized(catalogue.affected_versions(existing, new_changes, since))
    run_number = draft.state[f"{table}.run"] = draft.state.get(f"{table}.run", 0) + 1
    change_log.record(
        draft,
        table,
        before,
        catalogue.rebuild_affected_versions(before, new_changes, since),
        run_number,
    )
    change_log.fold(draft, table)
