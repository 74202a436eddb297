"""Exact union cardinality for many lists of sets, computed without enumerating the members.

Sets are stored as bitmaps in 64-bit words. Lists with a common prefix form a ``class``, and each
class tracks only the members that its prefix does not yet cover. Each pass doubles the prefix
length. The number of classes grows, but if the largest sets come first and overlap heavily, few
members are still missing by then. The cost therefore stays near linear rather than quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import lookup
from skyledger.session import materialized


def assign_bitmap_positions(
    members: DataFrame, weight_col: str, *order_by: str
) -> DataFrame:
    """Assign each member a ``word`` and a one-bit mask (``bits``), and materialize the result.

    Each row counts as ``weight_col`` members. Members that are adjacent in ``order_by`` share words,
    so the ordering should keep members of the same sets together.
    """
    numbered = members.orderBy(*order_by).withColumn(
        "_number", F.monotonically_increasing_id()
    )
    word = f"struct({weight_col} AS weight, _number div 64 AS number) AS word"
    bits = "shiftleft(1L, int(_number % 64)) AS bits"
    return materialized(numbered.selectExpr(*members.columns, word, bits))


def size() -> Column:
    """Return an aggregate for the weighted member count. Input rows must have distinct words."""
    return F.sum(F.col("word.weight") * F.bit_count("bits"))


def _prefix_hash(depth: int) -> Column:
    return F.md5(F.slice("sets", 1, max(depth, 1)).cast("string"))


def _refine_missing_bits(
    missing: DataFrame, set_lists: DataFrame, bitmaps: DataFrame, known: int, depth: int
) -> DataFrame:
    """Given the bits missing after the first ``known`` sets, return those missing after ``depth``."""
    next_set = F.explode_outer(F.slice("sets", known + 1, depth - known)).alias("set")
    extensions = set_lists.select(
        _prefix_hash(known).alias("parent"),
        _prefix_hash(depth).alias("class"),
        next_set,
    )
    return (
        extensions.distinct()
        .join(missing.toDF("parent", "word", "missed"), "parent")
        .join(bitmaps, ["set", "word"], "left")
        .groupBy("class", "word")
        .agg(F.expr("bit_and(missed & ~coalesce(bits, 0)) AS bits"))
        .filter("bits != 0")
    )


def with_union_size(set_lists: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the ``union_size`` of each row's ``sets``, which should be sorted by descending size.

    Both inputs should be materialized. ``bitmaps`` has the ``bits`` of each ``set`` and ``word``.
    """
    class_sets = set_lists.select(
        _prefix_hash(1).alias("class"), F.explode("sets").alias("set")
    ).distinct()
    reachable = class_sets.join(bitmaps, "set").groupBy("class", "word")
    missing = reachable = materialized(reachable.agg(F.bit_or("bits").alias("bits")))
    known = 0
    max_length = set_lists.agg(F.max(F.size("sets"))).first()[0] or 0
    while known < max_length and not missing.isEmpty():
        depth = max(2 * known, 2)
        missing = materialized(
            _refine_missing_bits(missing, set_lists, bitmaps, known, depth)
        )
        known = depth

    result = set_lists
    for name, words, depth in (("in_reach", reachable, 1), ("missed", missing, known)):
        sizes = words.groupBy("class").agg(size().alias(name))
        result = lookup(
            result.withColumn("class", _prefix_hash(depth)), sizes, "class", "left"
        )
    return result.selectExpr(
        *set_lists.columns, "in_reach - coalesce(missed, 0) AS union_size"
    )
