"""Test iterative graph algorithms against closed-form and linear algebra solutions."""

import random

import numpy as np
import pytest

from skyledger.operators import graphs
from skyledger.operators.frames import create_small_dataframe
from skyledger.queries import approaches
from skyledger.session import materialized
from tests.awkward import write_edge_case_tables
from tests.builders import catalogue_table, listing
from tests.compare import query_duckdb, records, values


def create_pairs_df(spark, pairs):
    return create_small_dataframe(
        spark, map(sorted, pairs), "norad_a long, norad_b long"
    )


def assert_page_rank(ranks_df, pairs):
    nodes = sorted({node for pair in pairs for node in pair})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = 1
    degrees = adjacency.sum(axis=0)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / degrees, teleport
    )
    rows = records(ranks_df.orderBy("norad_cat_id"))
    assert [(row["norad_cat_id"], row["degree"]) for row in rows] == list(
        zip(nodes, degrees)
    )
    assert [row["score"] for row in rows] == pytest.approx(expected_scores, rel=1e-3)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    pairs = [*zip(chain, chain[1:]), (1, 2), (2, 3), (1, 3), (-5, 7)]
    components = [chain, [1, 2, 3], [-5, 7]]
    assert values(graphs.connected_components(create_pairs_df(spark, pairs))) == {
        (norad, min(component), len(component))
        for component in components
        for norad in component
    }


def test_page_rank_on_star_chain_and_isolated_pair(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_HUB_LINKS", 100)
    star = [(0, leaf) for leaf in range(1, 200)]
    chain = [(n, n + 1) for n in range(199, 240)]
    pairs = [*star, *chain, (300, 301)]
    objects_df = spark.range(302).selectExpr(
        "id AS norad_cat_id", "id AS leader", "1L AS twins"
    )
    assert_page_rank(graphs.page_rank(create_pairs_df(spark, pairs), objects_df), pairs)


def test_page_rank_on_dense_graph_does_not_materialize_one_row_per_edge(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialized_spy(df):
        materialized_dfs.append(materialized(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialized", materialized_spy)
    pairs = [(a, b) for a in range(60) for b in range(a) if (a * b) % 7 < 5]
    objects_df = spark.range(60).selectExpr(
        "id AS norad_cat_id", "id AS leader", "1L AS twins"
    )
    assert_page_rank(graphs.page_rank(create_pairs_df(spark, pairs), objects_df), pairs)
    assert max(df.count() for df in materialized_dfs) == 60


@pytest.mark.parametrize("world", ["sample", "awkward"])
def test_centrality_matches_page_rank_over_proximity_pairs(
    spark, sample_tables, tmp_path, world
):
    folder = sample_tables if world == "sample" else write_edge_case_tables(tmp_path)
    edges = query_duckdb(
        folder,
        f"""SELECT norad_a, norad_b FROM ({approaches.PROXIMITY_PAIRS_SQL})
            EXCEPT SELECT norad_a, norad_b FROM ({approaches.CO_MOVING_PAIRS_SQL})""",
    )
    pairs = [tuple(edge.values()) for edge in edges]
    assert_page_rank(approaches.conjunction_centrality(spark, folder), pairs)


def test_find_docking_roots_handles_chains_cycles_and_unknown_hosts(spark):
    hosts = {norad: str(norad - 1) for norad in range(1, 40)}
    hosts |= {
        0: "EA",
        50: "50",
        51: "52",
        52: "53",
        53: "51",
        54: "51",
        60: "0999",
        61: "60\n",
    }
    catalogue_df = catalogue_table(
        spark, (listing(n, orbit_center=host) for n, host in hosts.items())
    )
    assert values(graphs.find_docking_roots(catalogue_df)) == {
        *((norad, norad - 1, 0, norad, "OBJECT 0", False) for norad in range(1, 40)),
        *(
            (norad, int(hosts[norad]), None, None, None, True)
            for norad in range(50, 55)
        ),
        (60, 999, 999, 1, None, False),
    }
