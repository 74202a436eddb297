"""Tests for orbit and state vector screening against a brute-force check of all pairs and steps."""

import math
import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import elements, encounters, grid, screening
from skyledger.operators.encounters import PAIR_KEY, Screening
from skyledger.session import materialized
from skyledger.sources import tables
from tests.builders import START, at, element, element_table, state, state_table
from tests.compare import records, values

EQUATORIAL = element(1, inclination=0.0001)
POLAR = element(2, inclination=90.0)


def run_screening(spark, rows, hours, **settings):
    observations_df = elements.to_observations(element_table(spark, rows))
    return screening.screen(observations_df, START, hours, Screening(**settings))


def assert_same_approaches(actual, expected, check_speed=True):
    by_pair = {(row["norad_a"], row["norad_b"]): row for row in actual}
    assert len(by_pair) == len(actual)
    assert by_pair.keys() == expected.keys()
    for pair, (tca, miss_km, speed) in expected.items():
        assert abs((by_pair[pair]["tca"] - tca).total_seconds()) < 1e-3
        assert by_pair[pair]["miss_km"] == pytest.approx(miss_km, abs=6e-4)
        if check_speed:
            assert by_pair[pair]["relative_speed_kms"] == pytest.approx(speed, abs=6e-4)


def generate_dense_orbits(seed):
    """Generate synthetic edge-case orbits, most of them in one narrow altitude band."""
    uniform = random.Random(seed).uniform
    orbit_types = {
        "circular": (
            90,
            lambda: dict(height_km=uniform(195, 205), eccentricity=uniform(0, 1e-3)),
        ),
        "decaying": (
            40,
            lambda: dict(height_km=uniform(190, 230), bstar=10 ** uniform(-3, -0.5)),
        ),
        "rising": (
            5,
            lambda: dict(height_km=uniform(225, 240), bstar=-(10 ** uniform(-1, 0.5))),
        ),
        "grazing": (
            20,
            lambda: dict(height_km=205.0, eccentricity=uniform(0.02, 0.033)),
        ),
        "transfer": (
            20,
            lambda: dict(mean_motion=6.0, eccentricity=uniform(0.485, 0.488)),
        ),
        "stationary": (
            8,
            lambda: dict(
                mean_motion=1.0027, inclination=uniform(0, 1), **clustered_angles()
            ),
        ),
        "train": (
            6,
            lambda: dict(height_km=200.0, inclination=50.0, **clustered_angles()),
        ),
    }

    def clustered_angles():
        return dict(
            ra_of_asc_node=0.0, arg_of_pericenter=0.0, mean_anomaly=uniform(-30.1, -30)
        )

    def random_angles():
        angles = ("ra_of_asc_node", "arg_of_pericenter", "mean_anomaly")
        return {name: uniform(0, 360) for name in angles} | {
            "inclination": uniform(0, 180)
        }

    orbits = [
        random_angles() | factory()
        for count, factory in orbit_types.values()
        for _ in range(count)
    ]
    docked = orbits[:10] * 2 + orbits[90:130:4]
    return [
        element(norad, at(hours=-1), **orbit)
        for norad, orbit in enumerate(orbits + docked)
    ]


def test_each_state_is_propagated_once_and_reused_across_pairs(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialized(df, *args):
        materialized_dfs.append(materialized(df, *args))
        return materialized_dfs[-1]

    monkeypatch.setattr(screening, "materialized", spy_materialized)
    run_screening(
        spark,
        [element(n, inclination=float(n)) for n in range(1, 41)],
        0.01,
        threshold_km=25,
    )
    *_, pairs_df, states_df, _ = materialized_dfs
    assert pairs_df.columns == [*PAIR_KEY, "step"]
    assert 10 * len(values(states_df, "norad_cat_id", "step")) < pairs_df.count()


def test_elliptical_orbit_can_exceed_closing_speed_of_two_circular_orbits(spark):
    head_on = dict(inclination=90.0, ra_of_asc_node=180.0, arg_of_pericenter=180.0)
    elliptical = element(9, height_km=9000.0, eccentricity=0.5495, **head_on)
    summary = records(
        run_screening(spark, [POLAR, elliptical], hours=0.2, threshold_km=25).summary
    )[0]
    assert 16 < summary["fastest_kms"] < encounters.MAX_CLOSING_KMS
    assert [summary[name] for name in ("fastest_a", "fastest_b", "too_fast")] == [
        2,
        9,
        False,
    ]


def test_encounter_detection_at_boundary_values(spark):
    zero_velocity = (0.0, 0.0, 0.0)
    cases = [
        ((4.999, 50, 0), (0, -10, 0), (5.0, 4.999, False)),
        ((5.0, 50, 0), (0, -10, 0), None),
        ((0, 104, 0), (0, -10, 0), (10.0, 4.0, False)),
        ((0, 104, 0), (0, 10, 0), (-10.0, 4.0, False)),
        ((0, 225, 0), (0, -1e6, 0), (0.000225, 0.0, False)),
        ((0, 225.001, 0), (0, -1e6, 0), None),
        ((0, 0, 1), (0, 0, -0.0099), (0.0, 1.0, True)),
        ((0, 0, 1), (0, 0, -0.01), (10.0, 0.9, False)),
    ]
    rows = [state(1, 0, (1e300, -1e300, 0.0), (1e300, 0.0, 0.0))]
    for step, (offset, velocity, _) in enumerate(cases):
        # Place the first object of each pair on a grid cell corner.
        rows += [
            state(2, step, (-6750.0, 0.0, 0.0), zero_velocity),
            state(3, step, (-6750.0 + offset[0], *offset[1:]), velocity),
        ]
    actual = {
        row["step"]: (
            (row["tca"] - at(seconds=20 * row["step"])).total_seconds(),
            round(row["miss_km"], 6),
            row["co_moving"],
        )
        for row in records(encounters.encounters(state_table(spark, rows)))
    }
    assert [actual.get(step) for step in range(len(cases))] == [
        case[-1] for case in cases
    ]


def build_docked_states(spark, num_objects, num_steps):
    df = state_table(spark, [state(0, step) for step in range(num_steps)])
    return df.withColumn(
        "norad_cat_id", F.explode(F.expr(f"sequence(10L, {num_objects + 9}L)"))
    )


def test_docked_objects_with_missing_rows_are_not_paired_with_each_other(spark):
    docked_df = build_docked_states(spark, 1000, 25).filter(
        "pmod(hash(norad_cat_id, step), 10) > 0"
    )
    # Two objects fly by at step 1. The second was docked with every object present at step 0.
    flybys = [
        state(norad, 1, (7001.0, 0.0, 0.0), (0.0, -7.5, 0.0)) for norad in (5000, 5001)
    ]
    flyby_df = state_table(spark, [*flybys, state(5001)])
    result = screening.screen_states(
        docked_df.union(docked_df.filter("step = 7")).union(flyby_df)
    )
    step0_ids, step1_ids = (
        values(docked_df.filter(f"step = {step}"), "norad_cat_id") for step in (0, 1)
    )
    expected = {(*key, 5000) for key in step1_ids} | {
        (*key, 5001) for key in step1_ids - step0_ids
    }
    assert result.pairs.count() <= len(expected)
    assert values(result.approaches, *PAIR_KEY) == expected
    assert values(result.summary, "co_moving_pairs") == {
        (math.comb(1000, 2) + len(step0_ids) + 1,)
    }


def test_large_docked_group_is_screened_as_one_object_despite_duplicate_rows(spark):
    docked_df = build_docked_states(spark, 30_000, 2)
    duplicates_df = docked_df.filter("pmod(hash(norad_cat_id, step), 10) = 0")
    flyby_df = state_table(spark, [state(5, 1, (7001.0, 0.0, 0.0), (0.0, -7.5, 0.0))])
    result = screening.screen_states(docked_df.union(duplicates_df).union(flyby_df))
    assert result.pairs.count() == 1
    assert values(result.approaches, *PAIR_KEY) == {
        (5, norad) for norad in range(10, 30_010)
    }
    assert values(result.summary) == {
        (30_001, 0, math.comb(30_000, 2), 30_000, 1.0, 15.0, 5, 10, False)
    }


def test_pairs_are_not_shuffled_when_few_objects_share_a_trajectory(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    flyby = state(2, 0, (7001.0, 0.0, 0.0), (0.0, -7.5, 0.0))
    distant = (state(n, 0, (8000.0 + 500 * n, 0.0, 0.0)) for n in range(4, 20_000))
    result = screening.screen_states(
        state_table(session, [state(1), flyby, state(3), *distant])
    )
    materialized_result = replace(result, pairs=materialized(result.pairs), start=START)
    materialized_result.approaches.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert values(materialized_result.approaches, *PAIR_KEY) == {(1, 2), (2, 3)}
    assert values(
        materialized_result.summary, "co_moving_pairs", "close_approaches"
    ) == {(1, 2)}


def test_tca_for_each_docked_object_uses_timestamp_of_lower_id_in_pair(spark):
    flyby = state(2, 0, (7001.0, 0.0, 0.0), (0.0, -7.5, 0.0)) | {"ts": at(seconds=3)}
    result = screening.screen_states(state_table(spark, [state(1), flyby, state(3)]))
    assert values(result.approaches, *PAIR_KEY, "tca") == {
        (1, 2, START),
        (2, 3, at(seconds=3)),
    }


def test_splitting_skewed_cells_does_not_drop_or_duplicate_pairs(spark):
    uniform = random.Random(3).uniform
    positions = [
        uniform(-1, 1) if norad < 150 else uniform(-60, 60) for norad in range(250)
    ]
    states_df = state_table(
        spark, (state(n, n % 2, (x, 0.0, 0.0)) for n, x in enumerate(positions))
    )
    x_span = grid.linear_span(F.col("x"), 2.0, 10.0)
    spatial_grid = grid.Grid("norad_cat_id", "step", [x_span], block_rows=16)
    skewed_cells = spatial_grid.crowded_cells(states_df)
    pairs_df = spatial_grid.neighbours(states_df, skewed_cells).filter(
        "abs(a.x - b.x) <= 4"
    )
    assert values(pairs_df, "a.norad_cat_id AS first", "b.norad_cat_id AS second") == {
        (a, b)
        for a, b in combinations(range(250), 2)
        if a % 2 == b % 2 and abs(positions[a] - positions[b]) <= 4
    }
    assert pairs_df.groupBy("a._cell").count().agg(F.max("count")).first()[0] < 30 * 30
