"""Exactly-once streaming writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.plans.compaction import compact_small_folders
from skyledger.session import materialized, scratch_space
from skyledger.sources.warehouse import Draft, Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def create_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    stateful: bool = False,
) -> DataStreamWriter:
    """Create a writer that applies each micro-batch to a draft and commits it as one version.

    The batch ID is committed with the changes, making replays after a restart idempotent. Batches
    from a ``stateful`` stream are materialized first, because the state must be updated exactly
    once even if ``process_batch`` reads the batch several times.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch IDs restart at 0 under a new query ID.
        progress_key = f"{job_name}.{batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"
        with scratch_space(warehouse.spark), warehouse.transaction() as draft:
            if stateful:
                batch = materialized(batch)
            # Process the first batch even if it is empty, so that the job's tables are created.
            skip_empty_batch = (
                stateful and progress_key in draft.state and batch.isEmpty()
            )
            if batch_id > draft.state.get(progress_key, -1) and not skip_empty_batch:
                process_batch(draft, batch)
                compact_small_folders(draft, draft)
                draft.state[progress_key] = batch_id

    checkpoint = warehouse.root / f"checkpoints/{job_name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(commit_batch)
