"""Screen very large sets of orbits by partitioning them into tiles by altitude band and time range.

As the orbit count grows, arcs must get shorter, until there are about as many arcs as states. This
module therefore shuffles only the models, and keeps a tile's states in the task that computes them.

An orbit is a *resident* of its home band, which contains its lowest point, and a *visitor* in each
higher band it reaches. Two orbits that can meet are therefore both in the higher of their two home
bands. Bands have equal numbers of residents, and their visitors are hashed into groups of a target
size, so tile size does not grow with the orbit count. Tiles are searched using interpolated states
and a widened threshold, and the resulting candidates are then propagated exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import sgp4
from skyledger.functions.vectors import STATE, dot
from skyledger.operators.encounters import PAIR_KEY, Screening
from skyledger.operators.ephemeris import Horizon, blocks
from skyledger.operators.sketches import SLACK_KM, PolynomialInterpolator

_ORBITS_PER_BAND = 100_000
_TASKS_PER_CORE = 8

# Per-task limits on states held in memory, states sorted at once, and buffered encounters.
_STATES_HELD = 4_000_000
_STATES_SORTED = 50_000
_ENCOUNTERS_HELD = 200_000

# Bit widths in the packed sort key, which holds the step, the cell on each axis, then the radius.
_AXIS_BITS, _HEIGHT_BITS = 10, 24

# Two rows are compared only if the bitwise OR of their flags has every bit set. The lowest three
# bits mark the axes on which a bounding box starts in this cell, which deduplicates pairs across
# cells. _NEW is set for visitors in every group of a band but for residents only in the first,
# which deduplicates pairs across tiles.
_STARTS, _RESIDENT, _NEW = 7, 8, 16

# Sorting by this groups models that have the same components and need the same iteration count.
_PROPAGATION_COST_SQL = (
    "int(model.sun IS NOT NULL) + int(model.resonance IS NOT NULL) + model.earth.e"
)

_EXTENT_COLUMN_TYPES = {
    "end_step": "long",
    "flew": "boolean",
    "inner_km": "double",
    "outer_km": "double",
}


def _widen_threshold(screening: Screening) -> Screening:
    return replace(screening, threshold_km=screening.threshold_km + SLACK_KM)


def _radial_bounds(
    states: np.ndarray, screening: Screening
) -> tuple[np.ndarray, np.ndarray]:
    """Return the radial bounds of each state's linear path over its step, padded by half the threshold.

    The range is capped at the search radius, since any match lies within it regardless of speed.
    """
    position = states[:3]
    displacement = states[3:] * (screening.step_s / 2)
    radius_sq = dot(position, position)
    radial_term = np.abs(dot(position, displacement))
    radius = np.sqrt(radius_sq)
    margin = screening.threshold_km / 2
    inner = radius - np.fmin(radial_term / radius, screening.search_km)
    outer = np.fmin(
        np.sqrt(radius_sq + 2 * radial_term + dot(displacement, displacement)),
        radius + screening.search_km,
    )
    return np.maximum(inner - margin, 0), outer + margin


def _compute_exact_extent(
    block: pa.RecordBatch, horizon: Horizon, screening: Screening
) -> tuple:
    steps = np.arange(horizon.steps)
    states, errors = sgp4.propagate(block["model"], horizon.micros(steps))
    end_step = np.where(errors != 0, steps, horizon.steps).min(axis=1)
    is_valid = (steps < end_step[:, None]) & np.isfinite(states).all(axis=0)
    inner, outer = _radial_bounds(states, screening)
    radii = inner.min(1, where=is_valid, initial=np.inf), outer.max(
        1, where=is_valid, initial=0
    )
    return end_step, is_valid.any(axis=1), *radii


def _estimate_extent(
    block: pa.RecordBatch, interpolator: PolynomialInterpolator, screening: Screening
) -> tuple:
    """Estimate extents by interpolation, propagating exactly if an orbit fits poorly or may fail."""
    horizon = interpolator.horizon
    models = block["model"]
    coeffs, needs_exact = interpolator.fit(
        models, np.arange(0, horizon.steps, interpolator.size)
    )
    inner, outer = np.empty((2, len(block)))
    for row in range(len(block)):
        low, high = _radial_bounds(coeffs[:, row] @ interpolator.basis.T, screening)
        inner[row], outer[row] = low.min(), high.max()
    needs_exact |= sgp4.may_fail_aloft(
        models, horizon.micros(np.array([0, horizon.steps]))
    )
    extent = np.full(len(block), horizon.steps), np.ones(len(block), bool), inner, outer
    if (fallback_rows := np.flatnonzero(needs_exact | (inner <= sgp4.RADIUS_KM))).size:
        chunks = blocks([block.take(fallback_rows)], horizon.steps)
        exact_extents = (
            _compute_exact_extent(chunk, horizon, screening) for chunk in chunks
        )
        for column, *values in zip(extent, *exact_extents, strict=True):
            column[fallback_rows] = np.concatenate(values)
    return extent


def _generate_extent_batches(
    horizon: Horizon, screening: Screening, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    interpolator = PolynomialInterpolator(horizon)
    for block in blocks(
        batches,
        math.ceil(horizon.steps / interpolator.size) * interpolator.basis.shape[1],
    ):
        with np.errstate(all="ignore"):
            extent = _estimate_extent(block, interpolator, _widen_threshold(screening))
        yield pa.record_batch(
            [*block.columns, *extent], [*block.column_names, *_EXTENT_COLUMN_TYPES]
        )


def with_radial_extent(
    models: DataFrame, horizon: Horizon, screening: Screening
) -> DataFrame:
    """Add each orbit's radial bounds before ``end_step``, and whether it has a valid state (``flew``).

    ``end_step`` is the step of the first propagation error, or the step count if there is none.
    """
    schema = ", ".join(
        [models.schema.toDDL(), *map(" ".join, _EXTENT_COLUMN_TYPES.items())]
    )
    sorted_models = models.sortWithinPartitions(F.expr(_PROPAGATION_COST_SQL))
    return sorted_models.mapInArrow(
        partial(_generate_extent_batches, horizon, screening), schema
    )


def _quantise_radius(radius: np.ndarray) -> np.ndarray:
    """Map a radius to an order-preserving integer, using the leading bits of its float32 form."""
    return radius.astype(np.float32).view(np.int32) >> (31 - _HEIGHT_BITS)


def _find_neighbour_pairs(
    states, step, flags, inner, outer, screening: Screening
) -> Iterator[tuple]:
    """Yield same-step row pairs whose bounding boxes share a cell and whose radial ranges overlap.

    Rows are replicated per cell and sorted by cell and inner radius, so a row's matches directly
    follow it. Each yielded chunk has at most as many pairs as there are replicated rows.
    """
    margin = screening.threshold_km / 2
    origin_cell = 1 << (_AXIS_BITS - 1)
    half_width = (
        np.minimum(np.abs(states[3:]) * (screening.step_s / 2), screening.search_km)
        + margin
    )
    cell_km = 2 * (
        screening.search_km + screening.threshold_km
    )  # wider than any bounding box
    first_cell, last_cell = (
        (edge / cell_km + origin_cell).clip(0, 2 * origin_cell - 1).astype(np.int64)
        for edge in (states[:3] - half_width, states[:3] + half_width)
    )
    key_strides = 1 << (_HEIGHT_BITS + _AXIS_BITS * np.arange(4))
    rows = np.arange(len(step))
    flags = flags | _STARTS
    key = dot([*first_cell, step], key_strides) + _quantise_radius(inner)
    for axis, crosses_boundary in enumerate(last_cell > first_cell):
        to_replicate = np.flatnonzero(crosses_boundary[rows])
        rows = np.append(rows, rows[to_replicate])
        key = np.append(key, key[to_replicate] + key_strides[axis])
        flags = np.append(flags, flags[to_replicate] ^ (1 << axis))
    order = key.argsort()
    rows = rows[order]
    flags = flags[order]
    key = np.append(key[order], np.iinfo(np.int64).max)
    max_key = key[:-1] + (_quantise_radius(outer) - _quantise_radius(inner))[rows]
    active_rows = np.arange(len(rows))
    for offset in count(1):
        active_rows = active_rows.compress(
            key[offset:][active_rows] <= max_key[active_rows]
        )
        if not active_rows.size:
            return
        should_compare = (
            flags[active_rows] | flags[offset:][active_rows]
        ) == _STARTS | _RESIDENT | _NEW
        if (matches := active_rows.compress(should_compare)).size:
            yield rows[matches], rows[offset:][matches]


def _interpolate_tile_states(
    tile: pa.RecordBatch, interpolator: PolynomialInterpolator
) -> Iterator[tuple]:
    """Yield chunks of the tile's steps with their interpolated states (6 x steps x orbits)."""
    steps = np.arange(*tile["steps"][0].as_py())
    num_nodes = interpolator.basis.shape[1]
    steps_per_chunk, steps_per_sort = (
        max(limit // len(tile), 1) for limit in (_STATES_HELD, _STATES_SORTED)
    )
    coeffs = np.empty((6, num_nodes, len(tile)))
    needs_exact = np.empty(len(tile), bool)
    tile = tile.select(["model"]).append_column("row", pa.array(np.arange(len(tile))))
    for segment in np.split(
        steps, range(interpolator.size, len(steps), interpolator.size)
    ):
        for block in blocks([tile], num_nodes):
            rows = slice(first_row := block["row"][0].as_py(), first_row + len(block))
            block_values, needs_exact[rows] = interpolator.fit(
                block["model"], segment[:1]
            )
            coeffs[:, :, rows] = block_values[:, :, 0].transpose(0, 2, 1)
        fallback_orbits = tile.filter(needs_exact)
        for chunk in np.split(
            segment, range(steps_per_chunk, len(segment), steps_per_chunk)
        ):
            states = interpolator.basis[chunk - segment[0]] @ coeffs
            for block in blocks([fallback_orbits], len(chunk)):
                block_values, _ = sgp4.propagate(
                    block["model"], interpolator.horizon.micros(chunk)
                )
                states[:, :, block["row"].to_numpy()] = block_values.transpose(0, 2, 1)
            for start in range(0, len(chunk), steps_per_sort):
                yield chunk[start : start + steps_per_sort], states[
                    :, start : start + steps_per_sort
                ]


def _miss_distance(rel_state: np.ndarray, half_step: float | np.ndarray) -> np.ndarray:
    """Return the minimum separation within ``half_step`` seconds, assuming linear relative motion."""
    rel_position = rel_state[:3]
    rel_velocity = rel_state[3:]
    time_to_closest = np.fmin(
        np.fmax(
            -dot(rel_position, rel_velocity) / dot(rel_velocity, rel_velocity),
            -half_step,
        ),
        half_step,
    )
    separation = [
        pos + vel * time_to_closest
        for pos, vel in zip(rel_position, rel_velocity, strict=True)
    ]
    return np.sqrt(dot(separation, separation))


def _find_close_passes(
    tile: pa.RecordBatch, horizon: Horizon, screening: Screening
) -> Iterator[tuple]:
    """Yield chunks of (row a, row b, step) whose interpolated paths pass within the threshold."""
    end_steps, flags, min_radii = (
        tile[name].to_numpy() for name in ("end_step", "flags", "inner_km")
    )
    band_floor = min_radii.min(where=flags & _RESIDENT > 0, initial=np.inf)
    for steps, states in _interpolate_tile_states(
        tile, PolynomialInterpolator(horizon)
    ):
        inner, outer = _radial_bounds(states, screening)
        is_active = (
            (steps[:, None] < end_steps)
            & (outer >= band_floor)
            & np.isfinite(states).all(axis=0)
        )
        step_idx, orbit_idx = np.nonzero(is_active)
        states = states.reshape(6, -1).compress(is_active.ravel(), axis=1)
        state_rows = states.T.copy()
        radii = (inner[is_active], outer[is_active])
        for a, b in _find_neighbour_pairs(
            states, step_idx, flags[orbit_idx], *radii, screening
        ):
            rel_state = (state_rows.take(b, axis=0) - state_rows.take(a, axis=0)).T
            if (
                is_close := _miss_distance(rel_state, screening.step_s / 2)
                < screening.threshold_km
            ).any():
                a, b = a[is_close], b[is_close]
                yield orbit_idx[a], orbit_idx[b], steps[step_idx[a]]


def _propagate_exact_states(
    models: pa.StructArray, rows: np.ndarray, micros: np.ndarray
) -> np.ndarray:
    states = np.empty((6, len(rows)))
    for chunk in np.array_split(rows.argsort(), len(rows) // _STATES_SORTED + 1):
        states[:, chunk] = sgp4.propagate(
            models.take(rows[chunk]), micros[chunk, None]
        )[0][..., 0]
    return states


def _select_closest_encounters(
    tile: pa.RecordBatch, chunks: list[tuple], horizon: Horizon, screening: Screening
) -> pa.RecordBatch:
    """Keep each pair's closest co-moving and closest other encounter, breaking ties by earliest step."""
    *rows, step = map(np.concatenate, zip(*chunks, strict=True))
    ids = tile["norad_cat_id"].to_numpy()
    rows = np.where(ids[rows[0]] < ids[rows[1]], rows, rows[::-1])
    a, b = (
        _propagate_exact_states(tile["model"], side, horizon.micros(step))
        for side in rows
    )
    rel_position, rel_velocity = np.split(b - a, 2)
    is_co_moving = np.sqrt(dot(rel_velocity, rel_velocity)) < screening.co_moving_kms
    miss_km = _miss_distance(b - a, np.where(is_co_moving, 0, screening.step_s / 2))
    miss_km[np.sqrt(dot(rel_position, rel_position)) > screening.search_km] = np.inf
    group_keys = np.vstack([rows, is_co_moving])
    order = np.lexsort([step, miss_km, *group_keys])
    closest_idx = order[np.diff(group_keys[:, order], prepend=-1).any(axis=0)]
    state_structs = (
        pa.StructArray.from_arrays(side[:, closest_idx], STATE) for side in (a, b)
    )
    return pa.record_batch(
        [*ids[rows[:, closest_idx]], step[closest_idx], *state_structs],
        [*PAIR_KEY, "step", "a", "b"],
    )


def _generate_candidate_batches(
    horizon: Horizon, screening: Screening, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (tile := [batch for batch in batches if len(batch)]):
        return
    tile = pa.concat_batches(tile)
    buffer = []
    num_buffered = 0
    with np.errstate(all="ignore"):
        for chunk in _find_close_passes(tile, horizon, _widen_threshold(screening)):
            buffer.append(chunk)
            if (num_buffered := num_buffered + len(chunk[0])) >= _ENCOUNTERS_HELD:
                yield _select_closest_encounters(tile, buffer, horizon, screening)
                buffer, num_buffered = [], 0
    if buffer:
        yield _select_closest_encounters(tile, buffer, horizon, screening)


def partition_into_tiles(
    extents: DataFrame, num_orbits: int, horizon: Horizon
) -> DataFrame:
    """Replicate orbits across tiles, with one partition per ``tile``.

    ``extents`` should be the materialized output of ``with_radial_extent``.
    """
    valid_orbits = extents.filter("flew")
    num_bands = math.ceil(num_orbits / _ORBITS_PER_BAND)
    probabilities = [band / num_bands for band in range(1, num_bands)]
    lower_bounds = sorted(
        {
            0.0,
            *(
                probabilities
                and valid_orbits.approxQuantile(
                    "inner_km", probabilities, 0.01 / num_bands
                )
            ),
        }
    )

    def get_band_index(radius_col: str) -> Column:
        return (
            F.size(
                F.filter(F.lit(lower_bounds), lambda bound: bound <= F.col(radius_col))
            )
            - 1
        )

    banded = valid_orbits.withColumn("home", get_band_index("inner_km")).withColumn(
        "band", F.explode(F.sequence("home", get_band_index("outer_km")))
    )
    band = F.col("band")
    group = F.col("group")
    time_slice = F.col("stretch")
    is_resident = band == F.col("home")
    visitor_counts = dict(banded.groupBy(band).agg(F.count_if(~is_resident)).collect())
    group_counts = [
        math.ceil(visitor_counts.get(i, 0) / _ORBITS_PER_BAND) or 1
        for i in range(len(lower_bounds))
    ]
    num_cores = extents.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        math.ceil(num_cores * _TASKS_PER_CORE / sum(group_counts)),
        num_cores,
        horizon.steps,
    )

    groups_in_band, group_offset = (
        F.lit(values)[band] for values in (group_counts, [0, *accumulate(group_counts)])
    )
    visitor_group = F.array(F.pmod(F.hash("norad_cat_id"), groups_in_band))
    assigned_groups = F.when(
        is_resident, F.sequence(F.lit(0), groups_in_band - 1)
    ).otherwise(visitor_group)
    flags = (
        F.when(~is_resident, _NEW)
        .when(group == 0, _RESIDENT | _NEW)
        .otherwise(_RESIDENT)
    )
    first_step_sql = f"at * {horizon.steps} div {num_slices}"
    return (
        banded.withColumn("group", F.explode(assigned_groups))
        .withColumn("stretch", F.expr(f"explode(sequence(0L, {num_slices - 1}L))"))
        .select(
            *("norad_cat_id", "model", "end_step", "inner_km"),
            flags.cast("byte").alias("flags"),
            F.expr(
                f"transform(array(stretch, stretch + 1), at -> {first_step_sql}) AS steps"
            ),
            ((group_offset + group) * num_slices + time_slice)
            .cast("int")
            .alias("tile"),
        )
        .repartitionById(sum(group_counts) * num_slices, "tile")
    )


def candidates(tiled: DataFrame, horizon: Horizon, screening: Screening) -> DataFrame:
    """Find candidate encounters in the output of ``partition_into_tiles``.

    Each row has a pair, a ``step`` and the timestamped states ``a`` and ``b``. The result includes
    each pair's closest encounter, and a co-moving encounter if it has any.
    """
    state_type = f"struct<{', '.join(f'{name}: double' for name in STATE)}>"
    schema = f"norad_a long, norad_b long, step long, a {state_type}, b {state_type}"
    ts = F.timestamp_micros(horizon.micros(F.col("step")))
    return (
        tiled.sortWithinPartitions(F.expr(_PROPAGATION_COST_SQL))
        .mapInArrow(partial(_generate_candidate_batches, horizon, screening), schema)
        .withColumns({side: F.col(side).withField("ts", ts) for side in "ab"})
    )
