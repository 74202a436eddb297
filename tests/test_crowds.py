"""Test exact counts and groups for docked complexes with missing rows, without enumerating pairs."""

import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import crowds, graphs, screening, unions
from skyledger.operators.frames import create_small_dataframe
from skyledger.queries import approaches
from skyledger.session import materialized
from tests.compare import query_duckdb, values
from tests.test_graphs import assert_page_rank
from tests.test_screening import build_docked_states


def test_union_sizes_match_python_sets(spark):
    rng = random.Random(0)
    weights = [rng.choice([1, 1, 1, 5]) for _ in range(300)]
    sets = [
        set(rng.sample(range(300), rng.choice([1, 10, 150, 290]))) for _ in range(30)
    ]
    set_id_lists = [rng.sample(range(30), rng.randint(1, 11)) for _ in range(200)]
    members = create_small_dataframe(
        spark, enumerate(weights), "member long, weight long"
    )
    memberships = (
        (set_id, member) for set_id, ids in enumerate(sets) for member in ids
    )
    bitmaps = (
        create_small_dataframe(spark, memberships, "set int, member long")
        .join(unions.assign_bitmap_positions(members, "weight", "member"), "member")
        .groupBy("set", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    input_df = create_small_dataframe(
        spark, enumerate(set_id_lists), "id long, sets array<int>"
    )
    expected_unions = (
        reduce(set.union, (sets[set_id] for set_id in ids)) for ids in set_id_lists
    )
    assert values(
        unions.with_union_size(input_df, materialized(bitmaps)), "id", "union_size"
    ) == {
        (i, sum(weights[member] for member in union))
        for i, union in enumerate(expected_unions)
    }


@pytest.mark.parametrize(("world", "name"), [("crowded", "conjunction_centrality")])
def test_centrality_excludes_exactly_the_co_moving_pairs(
    spark, results, folders, world, name
):
    proximity_sql = approaches.PROXIMITY_PAIRS_SQL
    co_moving_sql = approaches.CO_MOVING_PAIRS_SQL
    selects = (
        f"SELECT norad_a, norad_b FROM ({sql})"
        for sql in (proximity_sql, co_moving_sql)
    )
    edges = [
        tuple(edge.values())
        for edge in query_duckdb(folders[world], " EXCEPT ".join(selects))
    ]
    actual = map(dict.values, results[world, name].result())
    ranks = create_small_dataframe(
        spark, actual, "norad_cat_id long, degree long, score double"
    )
    assert_page_rank(ranks, edges)


def test_large_complex_is_counted_and_grouped_without_row_explosion(
    adaptive_spark, monkeypatch
):
    size, steps, row_counts = 4000, 14, []
    docked = build_docked_states(adaptive_spark, size, steps)
    states = docked.filter("pmod(hash(norad_cat_id, step), 10) > 2")

    def materialize_and_record_count(df):
        row_counts.append((materialized_df := materialized(df)).count())
        return materialized_df

    for module in (crowds, graphs, screening, unions):
        monkeypatch.setattr(module, "materialized", materialize_and_record_count)
    presence = np.zeros((size + 10, steps), np.float32)
    presence[tuple(zip(*values(states, "norad_cat_id", "step"), strict=True))] = 1
    partner_counts = (presence @ presence.T > 0).sum(axis=1) - 1
    actual = values(screening.co_moving_groups(states), "norad_cat_id", "partners")
    assert actual == {
        (norad, count) for norad, count in enumerate(partner_counts) if count > 0
    }
    assert screening.centrality(states).isEmpty() and max(row_counts) <= size * steps
