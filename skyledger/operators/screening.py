"""Whole screenings, of supplied state vectors or of orbital elements.

From elements, the result equals that of building the full ephemeris and screening its states,
but shuffles far less: it joins coarse arcs (:mod:`skyledger.operators.arcs`), propagates each
object again to the few steps at which it is a candidate, and refines those as any other states.
A sky too full for long arcs is searched by bands of height (:mod:`skyledger.operators.bands`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.functions import sgp4, utc, vectors
from skyledger.operators import bands, crowds, encounters, graphs, twins
from skyledger.operators.arcs import (
    TimeWindows,
    find_candidate_pairs,
    compute_orbit_arcs,
)
from skyledger.operators.encounters import MAX_CLOSING_KMS, PAIR_KEY, Screening
from skyledger.operators.ephemeris import (
    MAX_ELEMENT_AGE,
    Horizon,
    blocks,
    spread,
    with_eligibility,
)
from skyledger.operators.frames import lookup, scalar_subquery
from skyledger.operators.orbit_model import ORBIT, orbit_models
from skyledger.session import run_concurrently, materialized

# An object's model is sent to Python once for its candidate steps among this many.
_STEPS_PER_REQUEST = 1024

# Beyond this, arcs and their candidates outgrow the orbits, and bands shuffle far less.
_MOST_ORBITS_AS_ARCS = 10_000

# What a task that verifies approaches gets: about so many pairs, and the models of two groups.
_FEWEST_PAIRS_PER_TILE = 2_000
_MOST_PAIRS_PER_TILE = 1_000_000
_MODELS_PER_GROUP = 100_000


@dataclass(frozen=True)
class ScreeningResult:
    """The closest encounter of each pair of leaders, and the objects that they stand for.

    Each of the ``objects`` has its ``leader`` and number of ``twins``, and says whether it ever
    ``flew`` and whether it was ``skipped`` from the start or after an error. A screening
    of elements also gives each screened object's SGP4 model. If there are crowds, co-moving
    leaders have no row among the ``pairs``, and are known from the ``company`` instead.
    """

    start: Column | datetime
    pairs: DataFrame
    objects: DataFrame
    models: DataFrame | None = None
    company: crowds.CoMovingClusters | None = None

    @cached_property
    def _twinned(self) -> DataFrame:
        """Stored, their size is known, and the pairs are not shuffled just to meet these few."""
        return materialized(twins.filter_duplicates(self.objects))

    @property
    def approaches(self) -> DataFrame:
        """One row per pair of objects that passes close, led by ``screened_at``."""
        pairs = twins.expand_duplicate_pairs(
            self.pairs.filter("NOT co_moving"), self._twinned
        )
        timed = pairs.withColumn("tca", F.expr("if(swapped, tca_b, tca)"))
        screened_at = F.lit(self.start).alias("screened_at")
        return encounters.close_approaches(timed).select(screened_at, "*")

    @property
    def summary(self) -> DataFrame:
        """One row on the run. Pairs of objects are counted from the leaders, not listed."""
        covered = self.objects.selectExpr(
            "skipped",
            "true AS co_moving",
            "if(flew AND norad_cat_id = leader, twins * (twins - 1) div 2, 0) AS pairs",
        )
        if self.company:
            ends = self.company.partners(self.objects).selectExpr(
                "sum(twins * partners) AS ends"
            )
            covered = covered.union(ends.selectExpr("NULL", "true", "ends div 2"))
        found = twins.with_duplicate_counts(self.pairs, self._twinned).selectExpr(
            "co_moving",
            "twins_a * twins_b AS pairs",
            "if(co_moving, NULL, round(miss_km, 3)) AS miss_km",
            "-round(relative_speed_kms, 3) AS slowness",
            "if(co_moving, NULL, struct(slowness, norad_a, norad_b)) AS speed",
        )
        return covered.unionByName(found, allowMissingColumns=True).selectExpr(
            "count_if(NOT skipped) AS objects_screened",
            "count_if(skipped) AS objects_skipped",
            "coalesce(sum(pairs) FILTER (WHERE co_moving), 0) AS co_moving_pairs",
            "coalesce(sum(pairs) FILTER (WHERE NOT co_moving), 0) AS close_approaches",
            "min(miss_km) AS closest_km",
            "-min(speed).slowness AS fastest_kms",
            "min(speed).norad_a AS fastest_a",
            "min(speed).norad_b AS fastest_b",
            f"-min(speed).slowness > {MAX_CLOSING_KMS} AS too_fast",
        )


def _find_objects_and_clusters(
    states: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The tracked objects, the cutoffs that leave only their leaders, and any crowds of those."""
    objects, crowded = run_concurrently(
        states.sparkSession,
        lambda: encounters.summarise_tracked_objects(states),
        lambda: crowds.may_have_clusters(states),
    )
    cutoffs = encounters.representative_cutoffs(objects)
    return objects, cutoffs, crowds.find_clusters(states, cutoffs) if crowded else None


def screen_states(
    states: DataFrame, screening: Screening = Screening()
) -> ScreeningResult:
    """Find the close approaches in a raw table of state vectors."""
    objects, cutoffs, members = _find_objects_and_clusters(states)
    start = scalar_subquery(objects, F.min("first_ts"))
    search = partial(encounters.encounters, screening=screening, cutoffs=cutoffs)
    if members is None:
        return ScreeningResult(
            start, encounters.closest_per_pair(search(states)), objects
        )
    passing, company = crowds.search_cluster_representatives(states, members, search)
    pairs = company.apart(materialized(encounters.closest_per_pair(passing)))
    return ScreeningResult(start, pairs, objects, company=company)


def co_moving_groups(
    states: DataFrame, screening: Screening = Screening()
) -> DataFrame:
    """Each object that moves with another: its group, and its number of direct partners."""
    objects, cutoffs, members = _find_objects_and_clusters(states)
    if members is None:
        pairs = encounters.co_moving_pairs(states, screening, cutoffs)
        return graphs.co_moving_groups(pairs, objects)
    search = partial(encounters.encounters, screening=screening, cutoffs=cutoffs)
    _, company = crowds.search_cluster_representatives(states, members, search)
    degrees = company.partners(objects).selectExpr(
        "norad_cat_id AS node", "partners AS degree"
    )
    return graphs.co_moving_groups(company.spanning_pairs(), objects, degrees)


def centrality(states: DataFrame, screening: Screening = Screening()) -> DataFrame:
    """Degree and PageRank among the pairs that come near each other but never move together."""
    objects, cutoffs, members = _find_objects_and_clusters(states)
    search = partial(encounters.near_steps, screening=screening, cutoffs=cutoffs)
    if members is None:
        pairs = (
            search(states)
            .groupBy(*PAIR_KEY)
            .agg(F.bool_or("co_moving").alias("co_moving"))
        )
        return graphs.page_rank(pairs.filter("NOT co_moving"), objects)
    passing, company = crowds.search_cluster_representatives(states, members, search)
    return graphs.page_rank(
        company.apart(materialized(passing.select(*PAIR_KEY).distinct())), objects
    )


def _propagate_pair_states(
    pairs: DataFrame, models: DataFrame, horizon: Horizon
) -> DataFrame:
    """The timed ``state`` of each object at each step, once for all the ``pairs`` that need it."""
    requests = (
        pairs.select(F.explode(F.array(*PAIR_KEY)).alias("norad_cat_id"), "step")
        .groupBy("norad_cat_id", F.expr(f"step div {_STEPS_PER_REQUEST}"))
        .agg(F.collect_set("step").alias("steps"))
    )
    states = sgp4.states_at(
        "model", F.transform("steps", lambda step: horizon.micros(step))
    )
    ts = F.timestamp_micros(horizon.micros(F.col("step")))
    return (
        requests.join(models, "norad_cat_id")
        .withColumn("states", states)
        .selectExpr(
            "norad_cat_id", "inline(arrays_zip(steps, states)) AS (step, state)"
        )
        .withColumn("state", F.col("state").withField("ts", ts))
    )


def _find_encounters(
    arcs: DataFrame, models: DataFrame, windows: TimeWindows, orbits: int
) -> DataFrame:
    steps = find_candidate_pairs(arcs, windows, orbits).select(
        *PAIR_KEY, F.explode("steps").alias("step")
    )
    pairs = materialized(steps)
    states = materialized(_propagate_pair_states(pairs, models, windows.horizon))
    for side, column in zip("ab", PAIR_KEY, strict=True):
        pairs = pairs.join(states.toDF(column, "step", side), [column, "step"])
    return encounters.refine_encounters(pairs, windows.screening)


def _search_arcs(
    models: DataFrame, orbits: int, horizon: Horizon, screening: Screening
) -> tuple[DataFrame, DataFrame]:
    """Encounters, and for each ``leader`` whether it ``flew`` and whether it ``failed``."""
    windows = TimeWindows.suited_to(orbits, horizon, screening)
    arcs = compute_orbit_arcs(spread(models, orbits, horizon), windows)
    arcs = materialized(
        arcs, {"parquet.enable.dictionary": False}
    )  # no two values are alike
    fates = arcs.groupBy(F.col("norad_cat_id").alias("leader")).agg(
        F.expr("bool_or(error = 0) AS flew"), F.expr("bool_or(error != 0) AS failed")
    )
    return _find_encounters(arcs, models, windows, orbits), fates


def _search_bands(
    models: DataFrame, orbits: int, horizon: Horizon, screening: Screening
) -> tuple[DataFrame, DataFrame]:
    """The same fates as by arcs, and encounters that give the same closest one for each pair."""
    extents = materialized(
        bands.with_radial_extent(spread(models, orbits, horizon), horizon, screening)
    )
    near = bands.candidates(
        bands.partition_into_tiles(extents, orbits, horizon), horizon, screening
    )
    failed = f"end_step < {horizon.steps} AS failed"
    fates = extents.selectExpr("norad_cat_id AS leader", "flew", failed)
    return encounters.refine_encounters(near, screening), fates


def screen(
    sightings: DataFrame,
    start: datetime,
    hours: float = 24.0,
    screening: Screening = Screening(),
    max_age: timedelta = MAX_ELEMENT_AGE,
) -> ScreeningResult:
    """Find the close approaches of all objects' latest orbits in the ``hours`` from ``start``.

    Docked vehicles are published with their station's elements, which makes them its twins.
    """
    latest = with_eligibility(sightings, start, max_age).select(
        "norad_cat_id", "eligible", *ORBIT
    )
    objects = materialized(twins.with_representative(latest, ORBIT))
    models = materialized(
        orbit_models(twins.filter_representatives(objects).filter("eligible"))
    )
    orbits = models.count()
    horizon = Horizon(start, hours, screening.step_s)
    search = _search_arcs if orbits <= _MOST_ORBITS_AS_ARCS else _search_bands
    found, fates = search(models, orbits, horizon, screening)
    pairs = materialized(encounters.closest_per_pair(found))
    followed = lookup(objects, fates, "leader", "left").withColumn(
        "skipped", F.expr("NOT eligible OR failed IS TRUE")
    )
    shared = objects.join(models.withColumnRenamed("norad_cat_id", "leader"), "leader")
    return ScreeningResult(
        start, pairs, followed, shared.select("norad_cat_id", "model")
    )


def compare_screenings(forecast: DataFrame, hindsight: DataFrame) -> DataFrame:
    """Per pair found by either screening of one period: confirmed, a false alarm, or missed."""
    verdict = (
        F.when(F.isnull("forecast_miss_km"), "missed")
        .when(F.isnull("hindsight_miss_km"), "false_alarm")
        .otherwise("confirmed")
    )
    return (
        forecast.selectExpr(*PAIR_KEY, "miss_km AS forecast_miss_km")
        .join(
            hindsight.selectExpr(*PAIR_KEY, "miss_km AS hindsight_miss_km"),
            list(PAIR_KEY),
            "full",
        )
        .withColumn("verdict", verdict)
    )


def _compute_min_distance(
    block: pa.RecordBatch, models: pa.StructArray, seconds: int
) -> tuple[pa.Array, pa.Array]:
    """For the models ``a`` and ``b``: how far into the interval, and how close, they pass."""
    around = np.arange(-seconds, seconds + 1) * 1_000_000
    times = block["tca"].cast("int64").to_numpy()[:, None] + around
    (a, a_errors), (b, b_errors) = (
        sgp4.propagate(models.take(block[s]), times) for s in "ab"
    )
    with np.errstate(all="ignore"):
        path = b - a
        here, stride = path[:3, :, :-1], np.diff(path[:3])
        part = np.nan_to_num(
            -vectors.dot(here, stride) / vectors.dot(stride, stride)
        ).clip(0, 1)
        nearest = here + stride * part
        square = vectors.dot(nearest, nearest)
    failed = (a_errors | b_errors).any(axis=1) | ~np.isfinite(path).all(axis=(0, 2))
    least = np.arange(len(block)), square.argmin(axis=1)
    at = least[1] + part[least]
    distance = np.sqrt(square[least])
    return pa.array(at, mask=failed), pa.array(distance, mask=failed)


def _propagate_approaches(claims: pa.Table, known: pa.Table, seconds: int) -> pa.Table:
    """The claims on ``known`` objects, with the time ``at`` which they have their true miss."""
    ids, models = (known[name].combine_chunks() for name in ("norad_cat_id", "model"))
    for side, column in zip("ab", PAIR_KEY, strict=True):
        claims = claims.append_column(side, pc.index_in(claims[column], ids))
    claims = claims.filter(pc.and_(claims["a"].is_valid(), claims["b"].is_valid()))
    parts = blocks(claims.to_batches(), 2 * seconds + 1)
    found = [_compute_min_distance(block, models, seconds) for block in parts]
    for place, name in enumerate(("at", "true_miss_km")):
        values = pa.chunked_array([part[place] for part in found], pa.float64())
        claims = claims.append_column(name, values)
    return claims.drop_columns(["tile", "a", "b"])


def _group_by_tile(
    claims: DataFrame, models: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Objects are dealt into groups, and a ``tile`` has the pairs and the models of two of those.

    So a model is shuffled once for each group, however many pairs it is in.
    """
    pairs = claims.count()
    cores = claims.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        pairs / _MOST_PAIRS_PER_TILE, min(pairs / _FEWEST_PAIRS_PER_TILE, 2 * cores)
    )
    groups = math.ceil(max(math.sqrt(2 * tasks), models.count() / _MODELS_PER_GROUP, 1))

    def tile(one: str, other: str) -> Column:
        high = f"greatest({one}, {other})"
        low = f"least({one}, {other})"
        return F.expr(f"int({high} * ({high} + 1) div 2 + {low})")

    group_of = f"pmod(hash(bigint({{}})), {groups})".format
    copies = models.withColumn("other", F.expr(f"explode(sequence(0, {groups - 1}))"))
    copies = copies.withColumn("tile", tile(group_of("norad_cat_id"), "other")).drop(
        "other"
    )
    placed = claims.withColumn("tile", tile(*map(group_of, PAIR_KEY)))
    tiles = math.comb(groups + 1, 2)
    return tuple(
        side.repartitionById(tiles, "tile").groupBy("tile") for side in (placed, copies)
    )


def verify_approaches(
    approaches: DataFrame,
    models: DataFrame,
    seconds: int = 20,
    tolerance_km: float = 0.05,
) -> DataFrame:
    """Each approach with the least distance of the two propagated orbits around its ``tca``.

    Both are propagated to every second within ``seconds`` of it, and their offset is interpolated
    in between. No velocity is used, and for objects this close the interpolation is good to
    millimetres. The true values are null if either object fails in the interval.
    """
    claims = approaches.select(*PAIR_KEY, "tca", "miss_km")
    schema = (
        claims.schema.toNullable().add("at", "double").add("true_miss_km", "double")
    )
    earliest = utc.add_duration(F.col("tca"), timedelta(seconds=-seconds))
    pairs, copies = _group_by_tile(claims, models)
    return (
        pairs.cogroup(copies)
        .applyInArrow(
            lambda some, known: _propagate_approaches(some, known, seconds), schema
        )
        .select(
            *claims.columns,
            utc.add_seconds(earliest, F.col("at")).alias("true_tca"),
            "true_miss_km",
            (F.expr("abs(true_miss_km - miss_km)") <= tolerance_km).alias("confirmed"),
        )
    )
