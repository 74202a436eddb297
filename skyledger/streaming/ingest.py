"""Streaming ingestion of captured HTTP responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.plans.ingest import store_catalogue, store_elements
from skyledger.session import scratch_space
from skyledger.sources.lake import Lake
from skyledger.sources.responses import CATALOGUE, ELEMENTS


def ingest_responses(
    responses: DataFrame, lake: Lake, source: str = ELEMENTS
) -> DataStreamWriter:
    """Archive, parse and store the responses from one source as they arrive.

    Responses already in the ingestion log are skipped, so replayed batches and late duplicates
    are never stored twice. The stream itself is stateless.
    """
    store = {ELEMENTS: store_elements, CATALOGUE: store_catalogue}[source]

    def store_batch(batch: DataFrame, _: int) -> None:
        with scratch_space(lake.spark):
            store(batch, lake)

    checkpoint = lake.root / f"checkpoints/ingest_{source}"
    writer = responses.filter(F.col("source") == source).writeStream
    return writer.option("checkpointLocation", checkpoint.path).foreachBatch(
        store_batch
    )
