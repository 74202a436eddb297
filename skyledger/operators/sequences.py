"""Skew-resistant window operations that never put all of a key's rows into one task.

A window over an object's whole history is a single sort in a single task, and one closely
tracked object can hold a third of all rows. These operators split each history into time buckets,
compute within each bucket, and then combine the buckets using a row or two from each. Timestamps
must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc

_TIME_BUCKET_SIZE = utc.HOUR


def repartition_by_time_bucket(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Repartition by key and time bucket (``_slice``) so a pre-window step can share the shuffle."""
    return df.withColumn(
        "_slice", utc.period_number(time_col, _TIME_BUCKET_SIZE)
    ).repartition(key, "_slice")


def _with_adjacent_row(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    output_col: str,
    back: int,
) -> DataFrame:
    bucket_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    neighbour = F.lag(F.struct(*columns), back).over(bucket_window)
    bucketed = (
        df if "_slice" in df.columns else repartition_by_time_bucket(df, key, time_col)
    )
    bucketed = bucketed.withColumns(
        {output_col: neighbour, "_opposite": F.lead(time_col, back).over(bucket_window)}
    )
    # Move the first and last rows of a key's buckets into one shared (null) bucket, where each
    # first row directly follows the last row of the previous bucket.
    is_interior = F.isnotnull(output_col) & F.isnotnull("_opposite")
    return (
        bucketed.withColumn("_slice", F.when(is_interior, F.col("_slice")))
        .withColumn(output_col, F.coalesce(output_col, neighbour))
        .drop("_slice", "_opposite")
    )


def with_previous(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null if none."""
    return _with_adjacent_row(df, key, time_col, columns, "previous", back=1)


def with_next(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's following row, or null if none."""
    return _with_adjacent_row(df, key, time_col, columns, "next", back=-1)


def with_running_total(
    df: DataFrame, key: str, time_col: str, value_col: str, total_col: str
) -> DataFrame:
    """Add ``total_col``, the cumulative sum per key of the non-null column ``value_col``."""
    bucketed = df.withColumn("_slice", utc.period_number(time_col, _TIME_BUCKET_SIZE))
    cumulative_sum = F.sum("_sum").over(Window.partitionBy(key).orderBy("_slice"))
    bucket_offsets = (
        bucketed.groupBy(key, "_slice")
        .agg(F.sum(value_col).alias("_sum"))
        .select(key, "_slice", (cumulative_sum - F.col("_sum")).alias("_carried"))
    )
    sum_within_bucket = F.sum(value_col).over(
        Window.partitionBy(key, "_slice").orderBy(time_col)
    )
    return (
        bucketed.join(bucket_offsets, [key, "_slice"])
        .withColumn(total_col, F.col("_carried") + sum_within_bucket)
        .drop("_slice", "_carried")
    )
