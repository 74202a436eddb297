"""Tests that per-task sort size in streaming jobs does not grow with batch or input split size."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators import frames
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.catalogue import maintain_orbit_population
from skyledger.streaming.replay import StreamReplay, run_until_complete
from tests.builders import at, day
from tests.compare import values


@pytest.fixture
def writes(monkeypatch, capsys):
    """Capture each Parquet write's plan and its partitionBy columns, which force a per-task sort."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **kwargs):
        writer._df.explain()
        captured_writes.append((capsys.readouterr().out, kwargs.get("partitionBy")))
        original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured_writes


def test_large_batch_has_bounded_sort_size_per_task(spark, tmp_path, writes):
    num_objects = 2_200_000
    warehouse = Warehouse(spark, tmp_path)
    input_df = spark.range(num_objects + 2).select(
        (F.col("id") % num_objects).alias("norad_cat_id"),
        F.when(F.col("id") < num_objects, at(0))
        .when(F.col("id") == num_objects, at(0.5))
        .otherwise(at(1))
        .alias("snapshot_at"),
        F.when(F.col("id") < num_objects, "PAY").otherwise("DEB").alias("object_type"),
        F.lit(None).cast("date").alias("decay_date"),
        *(
            F.lit(500.0).alias(name)
            for name in ("perigee_km", "apogee_km", "period_min")
        ),
    )
    replay = StreamReplay(input_df, F.unix_micros("snapshot_at"), batches=1)
    run_until_complete(maintain_orbit_population(replay.stream, warehouse), replay)
    version = warehouse.current()
    assert values(version[names.POPULATION]) == {
        (day(0), "PAY", "LEO", num_objects - 1),
        (day(0), "DEB", "LEO", 1),
    }
    rows_per_file = (
        version[f"{names.POPULATION}_days"].groupBy("_metadata.file_path").count()
    )
    assert values(rows_per_file, "sum(count)", "max(count) <= 1000000") == {
        (num_objects + 1, True)
    }
    # A rank filter before the shuffle would sort a whole input split.
    plans = "".join(plan for plan, _ in writes)
    assert "row_number(), 1, Final" in plans and "row_number(), 1, Partial" not in plans


def test_hot_key_is_partially_deduplicated_before_final_shuffle(spark, monkeypatch):
    skewed_df = spark.range(200_000).selectExpr(
        "if(id % 4 = 0, id, -1) AS key", "id AS time"
    )
    original_newest_per_key = frames.newest_per_key
    max_partition_sizes = []

    def spy_newest_per_key(df, keys, time):
        partition_sizes = df.groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes.agg(F.max("count")).first()[0])
        return original_newest_per_key(df, keys, time)

    monkeypatch.setattr(frames, "TASK_ROWS", 20_000)
    monkeypatch.setattr(frames, "newest_per_key", spy_newest_per_key)
    latest_df = frames.latest_per_key_two_phase(skewed_df, ["key"], "time", 200_000)
    assert values(latest_df) == {
        (-1, 199_999),
        *((key, key) for key in range(0, 200_000, 4)),
    }
    assert max(max_partition_sizes) < 50_000


def test_replay_splits_input_into_batches_without_sorting(spark, tmp_path, writes):
    df = spark.createDataFrame(
        [(1, 0), (2, 9), (3, 1), (4, 9), (5, 9)], "id long, turn long"
    )
    replay = StreamReplay(df, F.col("turn"))
    batches = []
    assert not any(partition_cols or "Sort" in plan for plan, partition_cols in writes)
    writer = replay.stream.writeStream.option("checkpointLocation", str(tmp_path))
    run_until_complete(
        writer.foreachBatch(lambda batch, _: batches.append(values(batch, "id"))),
        replay,
    )
    assert batches == [{(1,), (3,)}, {(2,), (4,), (5,)}]


@pytest.mark.parametrize("turns", [[], [None], [None, 0, 9]])
def test_replay_preserves_rows_with_null_ordering_key(spark, tmp_path, turns):
    df = spark.createDataFrame([*enumerate(turns)], "id long, turn long")
    actual = []
    replay = StreamReplay(df, F.col("turn"))
    writer = replay.stream.writeStream.option("checkpointLocation", str(tmp_path))
    run_until_complete(
        writer.foreachBatch(lambda batch, _: actual.extend(values(batch))), replay
    )
    assert sorted(actual) == [*enumerate(turns)]
