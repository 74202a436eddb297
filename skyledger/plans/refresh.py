"""End-to-end jobs: refresh a data folder, and reconcile or rebuild a warehouse."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators.encounters import Screening
from skyledger.operators.manoeuvres import Thresholds
from skyledger.operators.quality import MIN_CATALOGUE_ROWS, MONITORED_GROUP
from skyledger.operators.screening import screen_states
from skyledger.plans import build, checks, ingest
from skyledger.plans.compaction import compact
from skyledger.plans.conjunctions import screen_warehouse
from skyledger.session import run_concurrently, materialized, scratch_space
from skyledger.sources import tables
from skyledger.sources.lake import Lake
from skyledger.sources.locations import Usage
from skyledger.sources.warehouse import Draft, Version, Warehouse


@dataclass(frozen=True)
class Settings:
    """Processing parameters and publishing requirements for a refresh.

    ``today`` and ``screening_start`` default to the times of the latest snapshots.
    """

    today: date | None = None
    screening_start: datetime | None = None
    screening_hours: float = 24.0
    screening: Screening = Screening()
    thresholds: Thresholds = Thresholds()
    min_catalogue_rows: int = MIN_CATALOGUE_ROWS
    catalogue_in_volumes: bool = True
    allow_warnings: bool = False


@dataclass(frozen=True)
class RefreshResult:
    """The built version, whether it passed and is published, and whether any download failed.

    ``left_behind`` is the storage used only by old versions of the warehouse and its published copy.
    """

    version: Version
    published: bool
    downloads_failed: bool
    left_behind: Usage


def _build_next_version(lake: Lake, settings: Settings, full_refresh: bool) -> Version:
    draft = lake.warehouse.draft(from_scratch=full_refresh)
    changed = build.load(
        draft,
        *build.read_pending_snapshots(draft, lake, settings.today),
        settings.today,
    )
    is_complete = all(
        map(draft.is_intact, (*names.TABLES, names.APPROACHES, names.CHECK_RESULTS))
    )
    if is_complete and not changed and draft.state.get("settings") == repr(settings):
        return lake.warehouse.current()

    screening_window = settings.screening_start, settings.screening_hours
    recent_elements, recent_catalogue, *_ = run_concurrently(
        lake.spark,
        lambda: lake.elements.read_recent(2, F.col("source_group") == MONITORED_GROUP),
        lambda: lake.catalogue.read_recent(1),
        lambda: screen_warehouse(draft, *screening_window, settings.screening),
        lambda: build.build_derived_tables(draft, settings.thresholds),
    )
    check_args = settings.min_catalogue_rows, settings.catalogue_in_volumes
    report = checks.check_warehouse(
        draft, recent_elements, recent_catalogue, *check_args
    )
    draft.replace(names.CHECK_RESULTS, report)
    draft.state.update(settings=repr(settings), build=uuid.uuid4().hex)
    return draft.commit()


def refresh(
    spark: SparkSession,
    folder: str,
    responses: DataFrame | None = None,
    settings: Settings = Settings(),
    full_refresh: bool = False,
) -> RefreshResult:
    """Ingest ``responses``, update the warehouse, run screening, and publish if the checks pass.

    Snapshots are stored first and kept even if a later stage fails, because they can't be
    downloaded again. Each stage persists its progress, so the next run resumes an interrupted one.
    """
    lake = Lake(spark, folder)
    with scratch_space(spark):
        ingest_results = [] if responses is None else ingest.ingest_all(responses, lake)
        version = _build_next_version(lake, settings, full_refresh)
    passed = checks.all_passed(version[names.CHECK_RESULTS], settings.allow_warnings)
    if passed and lake.published.current().state.get("build") != version.state["build"]:
        compact(spark, lake.warehouse.root.path, lake.published.root.path)
    unused = zip(
        lake.warehouse.left_behind(1), lake.published.left_behind(1), strict=True
    )
    return RefreshResult(
        version,
        passed,
        any(result.failed for result in ingest_results),
        Usage(*map(sum, unused)),
    )


def reconcile(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    today: date | None = None,
    thresholds: Thresholds = Thresholds(),
) -> Version:
    """Load every download in a data folder that the warehouse lacks, including late arrivals.

    Previously loaded days are reprocessed from the earliest affected day, along with dependent
    tables. All eleven tables are updated in one commit and then match a full rebuild. Nothing is
    committed if there is no new data.
    """
    lake = Lake(spark, folder)
    target = Warehouse(spark, warehouse_path)
    with scratch_space(spark), target.transaction() as draft:
        build.update_tables(
            draft, *build.read_pending_snapshots(draft, lake, today), today, thresholds
        )
    return target.current()


def build_from_tables(
    spark: SparkSession, input_path: str, warehouse_path: str
) -> Draft:
    """Build all twelve tables, uncommitted, from a folder of input tables with state vectors."""
    draft = Warehouse(spark, warehouse_path).draft(from_scratch=True)
    elements = tables.read_element_snapshots(spark, input_path)
    catalogue = tables.read_catalogue_snapshots(spark, input_path)
    approaches, _ = run_concurrently(
        spark,
        lambda: materialized(
            screen_states(tables.state_vectors(spark, input_path)).approaches
        ),
        lambda: build.update_tables(draft, elements, catalogue),
    )
    build.write_enriched_approaches(draft, approaches)
    return draft


def rebuild(spark: SparkSession, input_path: str, warehouse_path: str) -> Version:
    """Rebuild a warehouse from a folder of input tables and store its check results.

    The new tables are registered in the session so they can be queried by name in Spark SQL.
    """
    draft = build_from_tables(spark, input_path, warehouse_path)
    draft.replace(
        names.CHECK_RESULTS, checks.run_checks(draft, checks.standard_checks())
    )
    version = draft.commit()
    version.register()
    return version
