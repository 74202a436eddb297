"""Deduplication of objects with identical trajectories, such as vehicles docked to one station.

Comparing duplicates with each other would produce every pair of them at every step, only to find
that they are co-moving. So only the one with the lowest id, their representative (``leader``), is
included in a search, and its results apply to all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import lookup


def with_representative(
    objects: DataFrame, trajectory_cols: Sequence[str]
) -> DataFrame:
    """Group by ``trajectory_cols`` and add each group's lowest id (``leader``) and size (``twins``)."""
    keyed = objects.withColumn("_path", F.struct(*trajectory_cols))
    groups = keyed.groupBy("_path").agg(
        F.min("norad_cat_id").alias("leader"), F.count("*").alias("twins")
    )
    return lookup(keyed, groups, "_path").drop("_path")


def filter_representatives(objects: DataFrame) -> DataFrame:
    """Return one representative object per trajectory."""
    return objects.filter("norad_cat_id = leader")


def filter_duplicates(objects: DataFrame) -> DataFrame:
    """Return the objects that share a trajectory. There are usually few enough to broadcast."""
    return objects.filter("twins > 1").select("norad_cat_id", "leader", "twins")


def with_duplicate_counts(pairs: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``twins_a`` and ``twins_b`` to pairs. ``objects`` only needs to contain duplicates."""
    for side in "ab":
        join_key = f"norad_{side}"
        count_col = f"twins_{side}"
        counts = objects.select("norad_cat_id", "twins").toDF(join_key, count_col)
        pairs = pairs.join(counts, join_key, "left").fillna(1, count_col)
    return pairs


def expand_duplicate_pairs(pairs: DataFrame, objects: DataFrame) -> DataFrame:
    """Expand each pair of representatives into the cross product of their duplicate groups.

    Pairs are reordered to put the lower id first; ``swapped`` flags those that changed sides.
    ``objects`` only needs to contain the output of :func:`filter_duplicates`.
    """
    for side in "ab":
        join_key = f"norad_{side}"
        member_col = f"twin_{side}"
        members = objects.select("leader", "norad_cat_id").toDF(join_key, member_col)
        pairs = pairs.join(members, join_key, "left").withColumn(
            member_col, F.coalesce(member_col, join_key)
        )
    return pairs.selectExpr(
        "least(twin_a, twin_b) AS norad_a",
        "greatest(twin_a, twin_b) AS norad_b",
        "twin_a > twin_b AS swapped",
        "* EXCEPT (norad_a, norad_b, twin_a, twin_b)",
    )
