"""Replay historical data through a streaming job in batches, for backfills or testing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.session import run_concurrently, new_work_dir
from skyledger.sources.locations import Location


class StreamReplay:
    """Replay a table as a file ``stream``, batched by equal ranges of the integer ``order_key``.

    Rows with the same key share a batch, so downloads and time steps are never split. The first
    batch, including any rows with a null key, is available immediately. Each call to
    :meth:`deliver` adds the next.
    """

    def __init__(self, rows: DataFrame, order_key: Column, batches: int = 3) -> None:
        spark = rows.sparkSession
        root = Location(spark, new_work_dir(spark, "replay"))
        self._held = root / "held"
        self._inbox = root / "inbox"
        min_key, max_key = rows.agg(F.min(order_key), F.max(order_key)).first()
        batch_col = F.lit(0)
        if min_key is not None:
            batch_col = F.coalesce(
                F.floor((order_key - min_key) / (max_key - min_key + 1) * batches),
                batch_col,
            )
        batch_ids = sorted(rows.agg(F.collect_set(batch_col)).first()[0]) or [0]

        def stage_batch(batch_id: int) -> str:
            name = f"batch={batch_id}"
            rows.filter(batch_col == batch_id).write.parquet((self._held / name).path)
            return name

        # Write batches separately: a single partitioned write would make each task sort its input.
        self._waiting = run_concurrently(
            spark, *(partial(stage_batch, batch_id) for batch_id in batch_ids)
        )
        self.deliver()
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._inbox.path)

    def deliver(self) -> bool:
        """Atomically move the next batch to the input folder. Return False if none remain."""
        if not self._waiting:
            return False
        name = self._waiting.pop(0)
        self._inbox.create_folder()
        (self._held / name).move_to(self._inbox / name)
        return True


def run_until_complete(writer: DataStreamWriter, *replays: StreamReplay) -> None:
    """Run a streaming query until it has processed every batch in ``replays``."""
    query = writer.start()
    try:
        query.processAllAvailable()
        while sum(replay.deliver() for replay in replays):
            query.processAllAvailable()
    finally:
        query.stop()
