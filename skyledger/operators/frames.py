"""Generic DataFrame helpers shared by the domain operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions import utc

# Target number of rows per sort task, and the block size used to salt hot keys.
TASK_ROWS = 1_000_000
_BLOCK_ROWS = 10_000


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(tables: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the tables by column name, optionally filling missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), tables)


def union_with_label(column: str, tables: Mapping[Any, DataFrame]) -> DataFrame:
    """Union the tables, prepending ``column`` with the mapping key of each row's source table."""
    return union_all(
        df.select(F.lit(label).alias(column), "*") for label, df in tables.items()
    )


def scalar_subquery(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in any other DataFrame's plan."""
    return rows.agg(aggregate).scalar()


def get_max_timestamp(rows: DataFrame, column: str = "snapshot_at") -> datetime:
    """Eagerly compute the maximum of a timestamp column, or the Unix epoch if there are no rows."""
    return utc.from_micros(rows.agg(F.unix_micros(F.max(column))).first()[0] or 0)


def newest_per_key(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the row with the latest ``time`` for each key.

    Spark applies the rank filter both before and after the shuffle, so each input partition
    shuffles only one row per key, and unused columns are pruned.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(time)))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def repartition_for_window(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition ``count`` rows for a window over ``keys``, unless they fit in one sort task.

    Spark sizes tasks by compressed bytes, which are a poor estimate of sort memory. This derives
    the partition count from the row count instead, and the window reuses the same shuffle.
    """
    if count <= TASK_ROWS:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(count / TASK_ROWS), parallelism), *keys)


def latest_per_key_two_phase(
    rows: DataFrame, keys: Sequence[str], time: str, count: int
) -> DataFrame:
    """Apply ``newest_per_key`` to ``count`` rows, sorting at most about ``TASK_ROWS`` per task.

    The first phase salts the keys by input block, so that hot keys are also split across tasks.
    """
    if count > TASK_ROWS:
        block_id = F.floor(F.monotonically_increasing_id() / _BLOCK_ROWS)
        salted_df = repartition_for_window(
            rows.withColumn("_block", block_id), [*keys, "_block"], count
        )
        rows = newest_per_key(salted_df, [*keys, "_block"], time).drop("_block")
    return newest_per_key(repartition_for_window(rows, keys, count), keys, time)


def top(rows: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. The global window sees only those rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).withColumn("place", rank)


def lookup(
    rows: DataFrame, details: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to ``details``, which has few rows per key."""
    return rows.join(repartition_for_skew_join(details, key), key, how)


def repartition_for_skew_join(details: DataFrame, key: str) -> DataFrame:
    """Force a shuffle of ``details`` in a later join, so Spark can handle skew on the other side.

    AQE splits a skewed partition only if both join sides come directly from a shuffle, and a table
    already grouped by the key needs none. Exploding the key hides that existing partitioning.
    """
    return details.withColumn(key, F.explode(F.array(key)))


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that later filters reuse their values instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, but it never
    pushes a filter on generated columns below the generator.
    """
    columns_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))
