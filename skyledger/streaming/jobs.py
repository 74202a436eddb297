"""Registry of streaming jobs that read a data folder's snapshot store, keyed by target table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import catalogue, elements, reentry

StreamJob = Callable[..., DataStreamWriter]

# Jobs that accept a ``lateness`` threshold to wait for before finalizing each day.
DAILY_JOBS = ("object_history", "orbit_population")


def _make_stream_job(
    create_writer: Callable[..., DataStreamWriter], *stores: str
) -> StreamJob:
    def job(lake: Lake, warehouse: Warehouse, **options) -> DataStreamWriter:
        streams = (getattr(lake, store).read_stream() for store in stores)
        return create_writer(*streams, warehouse, **options)

    return job


STREAM_JOBS: dict[str, StreamJob] = {
    "element_sets": _make_stream_job(elements.maintain_element_sets, "elements"),
    "manoeuvre_alerts": _make_stream_job(elements.raise_manoeuvre_alerts, "elements"),
    "latest_catalogue": _make_stream_job(
        catalogue.maintain_latest_catalogue, "catalogue"
    ),
    "object_history": _make_stream_job(catalogue.maintain_object_history, "catalogue"),
    "orbit_population": _make_stream_job(
        catalogue.maintain_orbit_population, "catalogue"
    ),
    "reentry_watch": _make_stream_job(
        reentry.maintain_reentry_watch, "elements", "catalogue"
    ),
}
