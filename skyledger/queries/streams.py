"""Streaming queries that replay the stored history in micro-batches and run to completion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators.catalogue import TRACKED_COLUMNS
from skyledger.operators.objects import ORBIT_COLUMNS
from skyledger.operators.population import INPUT_COLUMNS
from skyledger.plans import change_log, ingest
from skyledger.queries.manoeuvres import COMPARED_SETS_SQL
from skyledger.queries.orbits import ELEMENT_SETS_SQL
from skyledger.session import new_work_dir
from skyledger.sources import tables
from skyledger.sources.lake import Lake
from skyledger.sources.responses import ELEMENTS
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import approaches, catalogue, elements, reentry
from skyledger.streaming.ingest import ingest_responses
from skyledger.streaming.replay import StreamReplay, run_until_complete


def _replay_by_download(
    snapshots: DataFrame, columns: Sequence[str] | None = None
) -> StreamReplay:
    """Replay whole downloads in order, selecting only the keys and ``columns`` if given."""
    df = (
        snapshots.select("norad_cat_id", "snapshot_at", *columns)
        if columns
        else snapshots
    )
    return StreamReplay(df, F.unix_micros("snapshot_at"))


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each streamed element response exactly once and summarise the results per group."""
    replay = StreamReplay(
        tables.download_responses(spark, folder), F.unix_micros("fetched_at")
    )
    lake = Lake(spark, new_work_dir(spark, "lake"))
    run_until_complete(ingest_responses(replay.stream, lake), replay)
    ingest_log = lake.ingest_logs[ELEMENTS].read()
    return ingest.summarise_by_group(
        ingest.build_element_report(ingest_log, lake.elements.read())
    )


def stream_element_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated element sets, upserted per micro-batch."""
    replay = _replay_by_download(tables.read_element_snapshots(spark, folder))
    warehouse = _create_warehouse(spark)
    run_until_complete(elements.maintain_element_sets(replay.stream, warehouse), replay)
    return warehouse.current()[names.ELEMENT_SETS]


def stream_manoeuvre_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per manoeuvre, emitted for the first download in which it is detected."""
    columns = ("epoch", *elements.COMPARED_COLUMNS)
    warehouse = _create_warehouse(spark)
    replay = _replay_by_download(tables.read_element_snapshots(spark, folder), columns)
    run_until_complete(
        elements.raise_manoeuvre_alerts(replay.stream, warehouse), replay
    )
    return warehouse.current()[elements.ALERTS_TABLE]


MANOEUVRE_ALERTS_SQL = f"""
WITH sets AS (
    SELECT * FROM ({ELEMENT_SETS_SQL})
    QUALIFY first_seen_at = min(first_seen_at) OVER (PARTITION BY norad_cat_id ORDER BY epoch DESC)
)
SELECT norad_cat_id, epoch, prev_epoch, first_seen_at AS alerted_at, change_type,
       delta_semi_major_axis_km, delta_inclination_deg
FROM ({COMPARED_SETS_SQL}) WHERE change_type IS NOT NULL
"""


def stream_latest_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest catalogue row for each object, upserted per micro-batch."""
    replay = _replay_by_download(tables.read_catalogue_snapshots(spark, folder))
    warehouse = _create_warehouse(spark)
    run_until_complete(
        catalogue.maintain_latest_catalogue(replay.stream, warehouse), replay
    )
    return warehouse.current()[names.LATEST_CATALOGUE]


def stream_object_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 object history, opening and closing versions at the end of each day."""
    replay = _replay_by_download(
        tables.read_catalogue_snapshots(spark, folder), TRACKED_COLUMNS
    )
    warehouse = _create_warehouse(spark)
    run_until_complete(
        catalogue.maintain_object_history(replay.stream, warehouse), replay
    )
    return change_log.read_current_rows(warehouse.current(), names.HISTORY)


def stream_orbit_population(spark: SparkSession, folder: str) -> DataFrame:
    """Build the population time series, appending each day once a later day's data arrives."""
    replay = _replay_by_download(
        tables.read_catalogue_snapshots(spark, folder), INPUT_COLUMNS
    )
    warehouse = _create_warehouse(spark)
    run_until_complete(
        catalogue.maintain_orbit_population(replay.stream, warehouse), replay
    )
    return warehouse.current()[names.POPULATION]


def stream_reentry_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the re-entry watch list, maintained from the element and catalogue streams."""
    element_replay = _replay_by_download(
        tables.read_element_snapshots(spark, folder), ("epoch", *ORBIT_COLUMNS)
    )
    catalogue_replay = _replay_by_download(
        tables.read_catalogue_snapshots(spark, folder), reentry.CATALOGUE_COLUMNS
    )
    warehouse = _create_warehouse(spark)
    run_until_complete(
        reentry.maintain_reentry_watch(
            element_replay.stream, catalogue_replay.stream, warehouse
        ),
        element_replay,
        catalogue_replay,
    )
    return warehouse.current()[names.REENTRY_WATCH]


def stream_close_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each object pair's closest approach, updated as state vector time steps arrive."""
    replay = StreamReplay(tables.state_vectors(spark, folder), F.col("step"))
    warehouse = _create_warehouse(spark)
    run_until_complete(
        approaches.maintain_close_approaches(replay.stream, warehouse), replay
    )
    return approaches.read_current_approaches(warehouse)
