"""Test that operators that split skewed keys match a single pass over each key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.medians import with_median_input
from skyledger.operators.sequences import with_next, with_previous, with_running_total
from skyledger.session import configure_session
from tests.compare import values

ROW_COUNT = 60_000


def skewed(spark):
    """Return a DataFrame spanning three weeks, with half of its rows on key 0."""
    return spark.range(ROW_COUNT).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS key",
        "timestamp_seconds(id * 30 - 100000) AS time",
        "pmod(hash(id), 1000) AS value",
    )


def test_lag_lead_and_running_total_match_window_partitioned_by_key(spark):
    key_window = Window.partitionBy("key").orderBy("time")
    result_df = with_running_total(skewed(spark), "key", "time", "value", "total")
    result_df = with_next(
        with_previous(result_df, "key", "time", ["value"]), "key", "time", ["value"]
    )
    matches_window = (
        F.col("previous.value").eqNullSafe(F.lag("value").over(key_window))
        & F.col("next.value").eqNullSafe(F.lead("value").over(key_window))
        & (F.col("total") == F.sum("value").over(key_window))
    )
    assert values(
        result_df.select(matches_window.alias("agrees")).groupBy("agrees").count()
    ) == {(True, ROW_COUNT)}


def test_hot_key_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = with_previous(skewed(session), "key", "time", ["value"])
    by_partition = df.groupBy(F.spark_partition_id())
    sizes = [
        size
        for _, size in values(
            by_partition.agg(F.count("previous")).toDF("task", "size")
        )
    ]
    assert max(sizes) < ROW_COUNT / 5


@pytest.mark.parametrize(
    "value", ["hash(time) / 7", "value % 3", "if(value < 500, NULL, value)"]
)
def test_medians_stay_exact_with_few_distinct_values_in_memory(spark, value):
    input_df = skewed(spark).selectExpr("key", f"double({value}) AS value")
    result_df = (
        with_median_input(input_df, "key", "value")
        .groupBy("key")
        .agg(
            F.expr("median(median_input) <=> median(value) AS exact"),
            F.count_distinct("median_input").alias("held"),
        )
    )
    assert values(result_df, "bool_and(exact)", "max(held) < 100") == {(True, True)}


def test_join_with_aggregate_uses_aqe_skew_join(spark, capsys):
    session = configure_session(spark.newSession())
    for setting, value in {
        "shuffle.partitions": 8,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": True,
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    df = with_median_input(skewed(session), "key", "value")
    medians_df = df.groupBy("key").agg(F.median("median_input"))
    assert len(medians_df.collect()) == 997
    medians_df.explain()
    assert "skew=true" in capsys.readouterr().out
