"""Watermarks for incremental snapshot processing, persisted in the warehouse state.

A snapshot store numbers each day's batches in arrival order, so there is one watermark per day. A
late-arriving download is always above its own day's watermark, however old that day is. A run that
stops at a given day leaves later days' watermarks unchanged, even if their rows arrived together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.plans.incremental import filter_after_watermark

_BY_DAY, _BY_TIME = ".batches", ".snapshot_at"


def get_watermarks(state: Mapping[str, Any], source: str) -> dict[date, int]:
    """Return the last processed batch number for each day."""
    return {
        date.fromisoformat(day): batch
        for day, batch in state.get(source + _BY_DAY, {}).items()
    }


def get_unprocessed_days(
    state: Mapping[str, Any], source: str, latest_batches: Mapping[date, int]
) -> list[date]:
    """Return the days whose latest stored batch has not been processed."""
    watermarks = get_watermarks(state, source)
    return sorted(
        day for day, batch in latest_batches.items() if batch > watermarks.get(day, 0)
    )


def without_watermarks(state: Mapping[str, Any]) -> dict[str, Any]:
    """Return the state without batch watermarks, for a store with different batch numbers."""
    return {key: value for key, value in state.items() if not key.endswith(_BY_DAY)}


def _is_processed(watermarks: Mapping[date, int]) -> Column:
    """Match processed batches using only partition columns, which allows partition pruning."""
    days_by_batch = defaultdict(list)
    for day, batch in watermarks.items():
        days_by_batch[batch].append(f"DATE '{day}'")
    predicates = (
        f"(batch <= {batch} AND snapshot_date IN ({', '.join(days_by_batch[batch])}))"
        for batch in days_by_batch
    )
    return F.expr(" OR ".join(predicates) or "false")


def consume_new_snapshots(
    state: dict[str, Any], source: str, snapshots: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return unprocessed snapshots and their sorted dates, advancing the watermarks in ``state``.

    Snapshots from outside a store have no batch numbers, so they use a timestamp watermark.
    """
    if "batch" in snapshots.columns:
        watermarks = get_watermarks(state, source)
        new_snapshots = snapshots.filter(~_is_processed(watermarks))
        new_watermarks = dict(
            new_snapshots.groupBy("snapshot_date").agg(F.max("batch")).collect()
        )
        state[source + _BY_DAY] = {
            str(day): batch for day, batch in (watermarks | new_watermarks).items()
        }
    else:
        watermark = state.get(source + _BY_TIME)
        new_snapshots = filter_after_watermark(
            snapshots, None if watermark is None else utc.from_micros(watermark)
        )
        by_day = new_snapshots.groupBy(utc.day_of("snapshot_at"))
        if new_watermarks := dict(
            by_day.agg(F.unix_micros(F.max("snapshot_at"))).collect()
        ):
            state[source + _BY_TIME] = max(new_watermarks.values())
    return new_snapshots, sorted(new_watermarks)
