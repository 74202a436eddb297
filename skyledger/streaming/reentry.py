"""Incrementally update the re-entry watch list from the element and catalogue streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger import names, schemas
from skyledger.functions import utc
from skyledger.operators import decay, elements, objects
from skyledger.sources.warehouse import Draft, Warehouse
from skyledger.streaming.commits import create_warehouse_writer

# Catalogue columns required by the watch list. The rest are excluded from the streaming state.
CATALOGUE_COLUMNS = (
    "object_name",
    "object_type",
    "owner",
    "decay_date",
    "perigee_km",
    "apogee_km",
)


def _aggregate_latest_state(
    element_stream: DataFrame, catalogue_stream: DataFrame
) -> DataFrame:
    """Return each object's latest element set (``tracked``) and catalogue row (``listed``).

    Both use ``max``, so the state is one row per object and is independent of arrival order.
    """
    orbit_columns = ", ".join(objects.ORBIT_COLUMNS)
    element_rows = element_stream.selectExpr(
        "norad_cat_id",
        f"struct(epoch, -unix_micros(snapshot_at) AS earliness, snapshot_at, {orbit_columns}) AS tracked",
    )
    catalogue_rows = catalogue_stream.select(
        "norad_cat_id", F.struct("snapshot_at", *CATALOGUE_COLUMNS).alias("listed")
    )
    return (
        element_rows.unionByName(catalogue_rows, allowMissingColumns=True)
        .groupBy("norad_cat_id")
        .agg(F.max("tracked").alias("tracked"), F.max("listed").alias("listed"))
    )


def maintain_reentry_watch(
    element_stream: DataFrame,
    catalogue_stream: DataFrame,
    warehouse: Warehouse,
    max_perigee_km: float = decay.WATCH_PERIGEE_KM,
) -> DataStreamWriter:
    """Re-evaluate objects updated by either stream, and upsert or delete their watch list rows."""

    def process_batch(draft: Draft, updates: DataFrame) -> None:
        complete_rows = updates.dropna()
        catalogue_rows = complete_rows.select("norad_cat_id", "listed.*").to(
            schemas.CATALOGUE_SNAPSHOTS
        )
        catalogue = catalogue_rows.withColumn(
            "snapshot_date", utc.day_of("snapshot_at")
        )
        element_sets = elements.to_observations(
            complete_rows.select("norad_cat_id", "tracked.*"), objects.ORBIT_COLUMNS
        )
        watch_list = decay.reentry_watch(
            objects.current_objects(catalogue, element_sets), max_perigee_km
        )
        if names.REENTRY_WATCH in draft:
            unchanged_rows = draft[names.REENTRY_WATCH].join(
                updates, "norad_cat_id", "left_anti"
            )
            watch_list = watch_list.unionByName(unchanged_rows)
        draft.replace(names.REENTRY_WATCH, watch_list)

    latest_state = _aggregate_latest_state(element_stream, catalogue_stream)
    writer = create_warehouse_writer(
        latest_state, warehouse, "reentry_watch", process_batch, stateful=True
    )
    return writer.outputMode("update")
