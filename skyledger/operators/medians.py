"""Exact medians for groups too large to fit in one task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import lookup


def with_median_input(
    df: DataFrame,
    key: str,
    value_column: str,
    group_size_threshold: int = 10_000,
    accuracy: int = 50_000,
) -> DataFrame:
    """Add ``median_input``, a column with the same exact median per key as ``value_column``.

    Spark's ``median`` keeps every distinct value of a group in memory. For a large group, a
    quantile sketch gives two bounds guaranteed to enclose the middle ranks. Clamping to these
    bounds preserves the median while reducing cardinality to about one distinct value in 3,000.
    """
    margin = 2 / accuracy + 1 / group_size_threshold
    median_bounds = F.percentile_approx(
        value_column, [0.5 - margin, 0.5 + margin], accuracy
    )
    bounds_df = (
        df.groupBy(key)
        .agg(F.count(value_column).alias("_values"), median_bounds.alias("_middle"))
        .filter(F.col("_values") > group_size_threshold)
        .drop("_values")
    )
    clamped = F.least(
        F.greatest(value_column, F.col("_middle")[0]), F.col("_middle")[1]
    )
    return (
        lookup(df, bounds_df, key, "left")
        .withColumn("median_input", F.when(F.col(value_column).isNotNull(), clamped))
        .drop("_middle")
    )
