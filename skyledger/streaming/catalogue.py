"""Incrementally update tables from a stream of catalogue snapshots.

A day is finalized once a snapshot arrives that is at least ``lateness`` past its end. Late data is
never dropped: a buffer table retains the latest row per object per day, so a late download triggers
a recompute from that day and the result always matches the batch job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger import names
from skyledger.functions import utc
from skyledger.operators.catalogue import TRACKED_COLUMNS
from skyledger.operators.frames import repartition_for_window, latest_per_key_two_phase
from skyledger.operators.population import INPUT_COLUMNS
from skyledger.plans import incremental
from skyledger.sources.warehouse import Draft, Warehouse
from skyledger.streaming.commits import create_warehouse_writer

log = logging.getLogger(__name__)


def maintain_latest_catalogue(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each object's latest row after each batch, regardless of arrival order."""
    upsert = incremental.upsert_latest_catalogue
    return create_warehouse_writer(snapshots, warehouse, "latest_catalogue", upsert)


def _buffer_latest_rows(
    draft: Draft, buffer_table: str, batch: DataFrame, days: Sequence[date]
) -> None:
    day = utc.day_of("snapshot_at")

    def filter_affected_days(rows: DataFrame) -> DataFrame:
        return incremental.filter_from_day(rows, min(days)).filter(day.isin(days))

    if buffer_table not in draft:
        draft.define(buffer_table, batch.schema, [])
    folders = draft.folders_with(buffer_table, filter_affected_days) if days else []
    combined_rows = (
        draft.read(buffer_table, folders).unionByName(batch).withColumn("day", day)
    )
    latest_rows = latest_per_key_two_phase(
        combined_rows, ["norad_cat_id", "day"], "snapshot_at", combined_rows.count()
    )
    draft.rewrite(buffer_table, folders, latest_rows.drop("day"), day)


def _finalize_closed_days(
    draft: Draft,
    table: str,
    batch: DataFrame,
    columns: Sequence[str],
    lateness: timedelta,
) -> date:
    """Load a daily table through the latest closed day, recomputing days affected by late rows.

    Returns the first day that was not yet loaded or had to be recomputed.
    """
    buffer_table = f"{table}_days"
    rows = batch.select("norad_cat_id", "snapshot_at", *columns)
    batch_stats = rows.agg(
        F.collect_set(utc.day_of("snapshot_at")), F.unix_micros(F.max("snapshot_at"))
    )
    days, latest_micros = batch_stats.first()
    latest_micros = draft.state[f"{buffer_table}.newest"] = max(
        latest_micros or 0, draft.state.get(f"{buffer_table}.newest", 0)
    )
    watermark_day = (utc.from_micros(latest_micros) - lateness).date()
    _buffer_latest_rows(draft, buffer_table, rows, days)
    if days and min(days) < incremental.first_unloaded_day(draft, table):
        log.warning(
            "rows of a closed day arrived: redoing %s from %s", table, min(days)
        )
        incremental.truncate_from_day(draft, min(days), [table])
    start_day = incremental.first_unloaded_day(draft, table)
    # The buffer has one row per object per day, so there are no hot keys.
    pending_rows = incremental.filter_from_day(draft[buffer_table], start_day)
    pending_rows = repartition_for_window(
        pending_rows, ["norad_cat_id"], pending_rows.count()
    )
    incremental.append_days(draft, pending_rows, watermark_day, [table])
    return start_day


def maintain_object_history(
    snapshots: DataFrame, warehouse: Warehouse, lateness: timedelta = timedelta()
) -> DataStreamWriter:
    """Append to the change log and update the SCD Type 2 history as days are finalized.

    Only changed versions are written. Read the history with ``change_log.read_current_rows``.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        previous_folders = draft.folders(names.CATALOGUE_CHANGES)
        start_day = _finalize_closed_days(
            draft, names.CATALOGUE_CHANGES, batch, TRACKED_COLUMNS, lateness
        )
        if draft.folders(names.CATALOGUE_CHANGES) != previous_folders:
            incremental.merge_history(draft, start_day)

    return create_warehouse_writer(
        snapshots, warehouse, "object_history", process_batch
    )


def maintain_orbit_population(
    snapshots: DataFrame, warehouse: Warehouse, lateness: timedelta = timedelta()
) -> DataStreamWriter:
    """Append each finalized day to the population time series."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _finalize_closed_days(draft, names.POPULATION, batch, INPUT_COLUMNS, lateness)

    return create_warehouse_writer(
        snapshots, warehouse, "orbit_population", process_batch
    )
