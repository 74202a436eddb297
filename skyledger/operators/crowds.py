"""Deduplicate *clusters*: large groups of objects that report an identical state at a step.

Trajectory-level deduplication only catches docked vehicles if each reports every step. When rows
are missing their trajectories differ, and a search would again compare every pair. So at each step
only a cluster's representative (``host``) is searched, and its results apply to all members.
Co-moving objects are stored as clusters and links between clusters, which supports counts and
lookups without enumerating the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.vectors import STATE
from skyledger.operators import encounters, twins, unions
from skyledger.operators.encounters import PAIR_KEY
from skyledger.operators.frames import lookup
from skyledger.session import materialized

# Up to this many co-located objects are cheaper to compare pairwise than to deduplicate and expand.
_FEW = 8


def may_have_clusters(states: DataFrame) -> bool:
    """Cheaply check raw states for clusters. May give false positives, but never false negatives."""
    return (
        not states.groupBy("step", "x")
        .count()
        .filter(f"count > {_FEW} AND x - x = 0")
        .isEmpty()
    )


def find_clusters(states: DataFrame, cutoffs: DataFrame) -> DataFrame | None:
    """Materialize one row per ``step``, ``host`` and cluster member, or return None if there are none."""
    labelled_states = twins.with_representative(
        encounters.filter_valid_states(states, cutoffs), ("step", "ts", *STATE)
    )
    members = labelled_states.filter(F.col("twins") > _FEW)
    clusters = materialized(
        members.selectExpr("step", "leader AS host", "norad_cat_id")
    )
    return None if clusters.isEmpty() else clusters


@dataclass(frozen=True)
class CoMovingClusters:
    """A graph of co-moving clusters: at a ``step``, members of ``host`` move with those of ``other``.

    ``links`` are symmetric and include a self-loop for each host. Each host is one of its own
    ``members``, and a co-moving object outside any cluster forms a single-member cluster.
    """

    members: DataFrame
    links: DataFrame

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized ``pairs`` to those whose objects were never co-moving."""
        co_moving_pairs = (
            pairs.select(*PAIR_KEY)
            .join(self.members.toDF("step", "host", "norad_a"), "norad_a")
            .join(self.members.toDF("step", "other", "norad_b"), ["step", "norad_b"])
            .join(self.links, ["step", "host", "other"], "semi")
        )
        return pairs.join(co_moving_pairs.select(*PAIR_KEY), list(PAIR_KEY), "anti")

    def spanning_pairs(self) -> DataFrame:
        """Return a small set of pairs with the same connected components as all co-moving pairs."""
        edges = self.links.union(self.members).filter("host != other")
        return (
            edges.selectExpr("least(host, other)", "greatest(host, other)")
            .toDF(*PAIR_KEY)
            .distinct()
        )

    def partners(self, objects: DataFrame) -> DataFrame:
        """Return each representative's duplicate group size (``twins``) and ``partners`` count.

        Partners are the objects outside its duplicate group that it ever moves with. A host's
        neighbour set holds the members of all linked clusters, so partners are counted from the
        union of the neighbour sets a representative belongs to.
        """
        min_hosts = self.members.groupBy("norad_cat_id").agg(
            F.min("host").alias("home")
        )
        representatives = min_hosts.join(
            objects.select("norad_cat_id", "twins"), "norad_cat_id"
        )
        bit_positions = unions.assign_bitmap_positions(
            representatives, "twins", "home", "twins", "norad_cat_id"
        )
        set_key = F.struct("step", "host").alias("set")
        bitmap_union = F.bit_or("bits").alias("bits")
        member_bits = self.members.join(bit_positions, "norad_cat_id")
        cluster_bitmaps = member_bits.groupBy(
            "step", F.col("host").alias("other"), "word"
        ).agg(bitmap_union)
        linked_bitmaps = self.links.join(cluster_bitmaps, ["step", "other"])
        neighbour_sets = materialized(
            linked_bitmaps.groupBy(set_key, "word").agg(bitmap_union)
        )

        set_sizes = neighbour_sets.groupBy("set").agg(unions.size().alias("size"))
        sets_by_size_desc = F.sort_array(
            F.collect_list(F.struct("size", "set")), asc=False
        )
        memberships = lookup(
            member_bits.select("norad_cat_id", "twins", set_key), set_sizes, "set"
        )
        sets_per_object = memberships.groupBy("norad_cat_id", "twins").agg(
            sets_by_size_desc["set"].alias("sets")
        )
        union_sizes = unions.with_union_size(
            materialized(sets_per_object), neighbour_sets
        )
        return union_sizes.selectExpr(
            "norad_cat_id", "twins", "union_size - twins AS partners"
        )


def search_cluster_representatives(
    states: DataFrame, clusters: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, CoMovingClusters]:
    """Run ``search_fn`` with each cluster reduced to its host, then expand the results to all members.

    ``search_fn`` must return rows per step and pair. Return the rows that are not ``co_moving``,
    and the ``CoMovingClusters`` built from the remaining rows.
    """
    non_hosts = clusters.filter("norad_cat_id != host")
    results = materialized(
        search_fn(states.join(non_hosts, ["step", "norad_cat_id"], "left_anti"))
    )
    symmetric_links_sql = (
        "stack(2, norad_a, norad_b, norad_b, norad_a) AS (host, other)"
    )
    links = results.filter("co_moving").selectExpr("step", symmetric_links_sql)
    members = materialized(
        clusters.union(links.select("step", "host", "host")).distinct()
    )
    co_moving_clusters = CoMovingClusters(
        members, links.union(members.filter("norad_cat_id = host"))
    )

    passes = results.filter("NOT co_moving")
    for side in "ab":
        side_members = clusters.toDF("step", f"norad_{side}", f"member_{side}")
        passes = passes.join(side_members, ["step", f"norad_{side}"], "left")
        passes = passes.withColumn(side, F.coalesce(f"member_{side}", f"norad_{side}"))
    column_overrides = {"norad_a": "least(a, b)", "norad_b": "greatest(a, b)"}
    column_overrides |= {
        "tca": "if(a < b, tca, tca_b)",
        "tca_b": "if(a < b, tca_b, tca)",
    }
    select_exprs = (
        f"{column_overrides.get(name, name)} AS {name}" for name in results.columns
    )
    return passes.selectExpr(*select_exprs), co_moving_clusters
