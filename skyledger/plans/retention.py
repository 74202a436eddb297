"""Daily refreshes that expire old versions to reclaim storage and keep a persistent run log."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.plans import build
from skyledger.plans.compaction import compact_small_folders
from skyledger.plans.incremental import filter_through_day
from skyledger.sources.warehouse import Warehouse

_RUN_LOG = "run_log"


@dataclass(frozen=True)
class RetentionResult:
    """Storage freed by a run, and remaining storage that no retained version references."""

    run_date: date
    unused_files: int
    unused_bytes: int
    bytes_freed: int


def _open_run_log(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, (warehouse.root / _RUN_LOG).path)


def run_log(warehouse: Warehouse) -> DataFrame:
    """Return each run's date and version, with the metrics and results of both snapshot checks."""
    return _open_run_log(warehouse).current()[_RUN_LOG]


def _log_run(warehouse: Warehouse, run_date: date, metrics: DataFrame) -> None:
    version_number = warehouse.current().number
    with _open_run_log(warehouse).transaction() as log_draft:
        if version_number > log_draft.state.get("version", 0):
            run_columns = F.lit(run_date).alias("run_date"), F.lit(
                version_number
            ).alias("version")
            log_draft.append(_RUN_LOG, metrics.select(*run_columns, "*"))
            log_draft.state["version"] = version_number
            compact_small_folders(log_draft, [_RUN_LOG])


def refresh_daily(
    path: str,
    elements: DataFrame,
    catalogue: DataFrame,
    days: Iterable[date],
    retain_versions: int = 2,
    min_catalogue_rows: int = quality.MIN_CATALOGUE_ROWS,
) -> list[RetentionResult]:
    """Refresh the warehouse at ``path`` for each of ``days`` on or after its last run date.

    If the inputs come from a snapshot store, each run also loads late-arriving data for earlier
    days. A run commits a version regardless of its check results, logs them, and only then expires
    all but the latest ``retain_versions`` versions, so an interruption leaves those intact. Only
    files written by this call are deleted: files from earlier jobs are counted as unused but kept.
    """
    warehouse = Warehouse(elements.sparkSession, path)
    results = []
    last_run_date = warehouse.current().state.get("run_date", "")
    for run_date in sorted(day for day in days if day.isoformat() >= last_run_date):
        snapshots = filter_through_day(elements, run_date), filter_through_day(
            catalogue, run_date
        )
        with warehouse.transaction() as draft:
            build.update_tables(draft, *snapshots, run_date)
            draft.state["run_date"] = run_date.isoformat()
        _log_run(
            warehouse,
            run_date,
            quality.snapshot_check_metrics(*snapshots, min_catalogue_rows),
        )
        bytes_freed = warehouse.retire(retain_versions)
        results.append(
            RetentionResult(
                run_date, *warehouse.left_behind(retain_versions), bytes_freed
            )
        )
    return results
