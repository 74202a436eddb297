"""Incrementally update tables from a stream of element snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions import utc
from skyledger.operators import elements, manoeuvres
from skyledger.operators.manoeuvres import Thresholds
from skyledger.plans.incremental import upsert_element_sets
from skyledger.session import run_concurrently, materialized
from skyledger.sources.warehouse import Draft, Warehouse
from skyledger.streaming.commits import create_warehouse_writer

ALERTS_TABLE = "manoeuvre_alerts"
_BASELINES_TABLE = "manoeuvre_baselines"
COMPARED_COLUMNS = (*elements.SHAPE_COLUMNS, "inclination")


def maintain_element_sets(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert element sets after each batch. There is no watermark, so late rows are not dropped."""
    return create_warehouse_writer(
        snapshots, warehouse, "element_sets", upsert_element_sets
    )


def raise_manoeuvre_alerts(
    snapshots: DataFrame, warehouse: Warehouse, limits: Thresholds = Thresholds()
) -> DataStreamWriter:
    """Append an alert as each manoeuvre is detected. Downloads must arrive complete and in order.

    Alerts are never retracted, so an element set that arrives after a newer one is ignored. The
    only state is each object's latest element set.
    """

    def process_batch(draft: Draft, observations: DataFrame) -> None:
        if _BASELINES_TABLE in draft:
            # Backdate baselines to before any download so that older element sets are flagged late.
            baselines = draft[_BASELINES_TABLE].withColumn(
                "first_seen_at", F.lit(utc.UNIX_EPOCH)
            )
            observations = observations.unionByName(baselines)
        element_sets = materialized(elements.deduplicate_observations(observations))
        on_time_sets = elements.with_late_arrival_flag(element_sets).filter(
            "NOT arrived_late"
        )
        alerts = manoeuvres.detect_manoeuvres(
            elements.with_geometry(on_time_sets), limits
        ).selectExpr(
            *elements.KEY_COLUMNS,
            "prev_epoch",
            "first_seen_at AS alerted_at",
            "change_type",
            "delta_semi_major_axis_km",
            "delta_inclination_deg",
        )
        run_concurrently(
            warehouse.spark,
            lambda: draft.append(ALERTS_TABLE, alerts),
            lambda: draft.replace(
                _BASELINES_TABLE,
                elements.get_latest_elements(element_sets, COMPARED_COLUMNS),
            ),
        )

    return create_warehouse_writer(
        elements.to_observations(snapshots, COMPARED_COLUMNS),
        warehouse,
        ALERTS_TABLE,
        process_batch,
    )
