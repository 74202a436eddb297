"""Graph algorithms for docked complexes, docking chains and centrality among near passes.

Each algorithm iterates joins and aggregations until convergence, materializing its state in the
shared directory after every pass. None of them limits the path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import lookup
from skyledger.session import materialized

# Number of PageRank iterations chained into one query plan between materializations.
_ITERATIONS_PER_PASS = 5

# Approximate maximum adjacency list length, so that high-degree nodes are split across tasks.
_HUB_LINKS = 100_000


def _to_bidirectional_edges(pairs: DataFrame, first: str, second: str) -> DataFrame:
    return pairs.selectExpr(
        f"stack(2, {first}, {second}, {second}, {first}) AS (node, other)"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined_df = lookup(edges, min_neighbours, "low", "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = lookup(edges, min_neighbours, "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    edges_by_node = _to_bidirectional_edges(edges, "high", "low").groupBy("node")
    node_flags = edges_by_node.agg(
        F.expr("count(*) > 1 AND bool_or(other < node) AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``high > low`` to one edge from each node to its component's minimum id.

    Alternates the large-star and small-star steps of Kiveris et al., *Connected Components in
    MapReduce and Beyond* (2014), which halve the length of a chain with each pass.
    """
    while True:
        edges = materialized(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each object in the distinct ``pairs`` with its component's minimum id and size."""
    edges = build_star_forest(pairs.selectExpr("norad_b AS high", "norad_a AS low"))
    component_sizes = edges.groupBy("low").agg(F.expr("count(*) + 1 AS group_size"))
    members = lookup(edges, component_sizes, "low").unionByName(
        component_sizes.withColumn("high", F.col("low"))
    )
    return members.selectExpr("high AS norad_cat_id", "low AS group_id", "group_size")


def _weighted_degrees(edges: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute each representative's degree, weighting neighbours by their duplicate group size."""
    weights = objects.selectExpr("norad_cat_id AS other", "twins")
    return (
        edges.join(weights, "other").groupBy("node").agg(F.sum("twins").alias("degree"))
    )


def co_moving_groups(
    pairs: DataFrame, objects: DataFrame, degrees: DataFrame | None = None
) -> DataFrame:
    """Return each co-moving object with its group and its number of direct ``partners``.

    ``pairs`` contains only representatives. Objects with identical trajectories are all partners
    of each other, but one edge from each to its representative is enough to connect them. If
    ``degrees`` gives each ``node``'s ``degree``, ``pairs`` also only needs to preserve connectivity.
    """
    pairs = materialized(pairs.select("norad_a", "norad_b"))
    valid_objects = objects.filter("flew")
    duplicate_edges = valid_objects.filter("norad_cat_id != leader").select(
        "leader", "norad_cat_id"
    )
    if degrees is None:
        degrees = _weighted_degrees(
            _to_bidirectional_edges(pairs, "norad_a", "norad_b"), valid_objects
        )
    return (
        connected_components(pairs.union(duplicate_edges))
        .join(valid_objects, "norad_cat_id")
        .join(degrees, F.expr("leader = node"), "left")
        .selectExpr(
            "norad_cat_id",
            "group_id",
            "group_size",
            "twins - 1 + coalesce(degree, 0) AS partners",
        )
    )


def _build_adjacency_lists(pairs: DataFrame, objects: int) -> DataFrame:
    """Build adjacency lists from distinct pairs, salted according to the node count ``objects``."""
    salt = F.pmod(F.hash("other"), F.lit(objects // _HUB_LINKS + 1))
    return (
        _to_bidirectional_edges(pairs, "norad_a", "norad_b")
        .withColumn("part", salt)
        .repartition("node", "part")
        .groupBy("node", "part")
        .agg(F.collect_list("other").alias("others"))
        .drop("part")
    )


def _send_messages(adjacency_lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Emit each node's values to its neighbours, without shuffling or sorting individual edges."""
    joined_df = adjacency_lists.join(nodes.hint("shuffle_hash"), "node")
    return joined_df.select(*nodes.columns, F.explode("others").alias("other"))


def _page_rank_step(
    ranks: DataFrame, adjacency_lists: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration: compute the ``plain`` rank, then extrapolate by the Chebyshev ``weight``.

    A self-loop carries each node's own values, which avoids a join. The ranks keep the previous
    iteration's partitioning, which avoids a shuffle.
    """
    messages = _send_messages(adjacency_lists, ranks)
    self_loop_expr = "max(if(node = other, {0}, NULL)) AS {0}".format
    contributions_expr = "sum(if(node = other, 0, rank * share))"
    return (
        messages.groupBy("other")
        .agg(
            F.expr(f"{1 - damping}d + {damping}d * {contributions_expr} AS plain"),
            *(
                F.expr(self_loop_expr(name))
                for name in ("share", "rank", "before", "weight")
            ),
        )
        .withColumn("weight", F.expr(f"1 / (1 - {damping**2}d * weight / 4)"))
        .selectExpr(
            "other AS node",
            "share",
            "plain",
            "coalesce(before + weight * (plain - before), plain) AS rank",
            "rank AS before",
            "coalesce(weight, 2) AS weight",
        )
    )


def page_rank(
    pairs: DataFrame, objects: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each object's degree and PageRank from distinct ``pairs`` of representatives.

    An edge between two representatives connects all members of their two duplicate groups.

    An undirected graph has a real spectrum, so Chebyshev acceleration applies and needs a third
    of the unaccelerated iterations. Once no rank changes by more than ``tolerance`` times the
    teleport probability, the relative error of every rank is provably at most ``tolerance``.
    """
    adjacency_lists = materialized(_build_adjacency_lists(pairs, objects.count()))
    nodes = materialized(
        _send_messages(
            adjacency_lists, objects.selectExpr("norad_cat_id AS node", "twins")
        )
        .groupBy(F.col("other").alias("node"))
        .agg(F.sum("twins").alias("degree"))
        .join(objects, F.expr("node = leader"))
        .select("norad_cat_id", "node", "twins", "degree")
    )
    ranks = nodes.filter("norad_cat_id = node").selectExpr(
        "node",
        "twins / degree AS share",
        "1d AS rank",
        "1d AS before",
        "double(NULL) AS weight",
    )
    adjacency_with_self_loops = adjacency_lists.union(
        ranks.select("node", F.array("node"))
    )
    node_count = nodes.count()
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            ranks = _page_rank_step(ranks, adjacency_with_self_loops, damping)
        ranks = materialized(ranks)
        if ranks.filter(
            F.expr("abs(plain - before)") > tolerance * (1 - damping)
        ).isEmpty():
            break
    score = F.col("plain") / max(node_count, 1)
    return nodes.join(ranks, "node").select(
        "norad_cat_id", "degree", score.alias("score")
    )


def find_docking_roots(catalogue: DataFrame) -> DataFrame:
    """Find the root host of each docked object in the latest catalogue.

    A docked object has its host's id as its orbit centre. Roots are resolved by pointer jumping:
    each pass extends every unresolved path with the path of the object it has reached, doubling
    its length. If a pass resolves no paths, all remaining paths end in a cycle.
    """
    paths = materialized(
        catalogue.filter(F.col("orbit_center").rlike(r"^[0-9]{1,18}\z")).selectExpr(
            "norad_cat_id",
            "try_cast(orbit_center AS bigint) AS host_id",
            "host_id AS reached",
            "1L AS depth",
            "false AS done",
        )
    )
    unresolved_count = paths.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_paths = paths.selectExpr(
            "norad_cat_id AS via", "struct(reached, depth, done) AS rest"
        )
        extended_paths = (
            paths.filter("NOT done")
            .join(next_paths, F.expr("reached = via"), "left")
            .selectExpr(
                "norad_cat_id",
                "host_id",
                "coalesce(rest.reached, reached) AS reached",
                "depth + coalesce(rest.depth, 0) AS depth",
                "coalesce(rest.done, true) AS done",
            )
        )
        paths = materialized(paths.filter("done").unionByName(extended_paths))
        unresolved_count, previous_count = (
            paths.filter("NOT done").count(),
            unresolved_count,
        )
    object_names = catalogue.selectExpr("norad_cat_id AS reached", "object_name")
    return lookup(paths, object_names, "reached", "left").selectExpr(
        "norad_cat_id",
        "host_id",
        "if(done, reached, NULL) AS root_id",
        "if(done, depth, NULL) AS depth",
        "if(done, object_name, NULL) AS root_name",
        "NOT done AS in_cycle",
    )
