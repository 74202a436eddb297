"""Find candidate encounters with a spatial join on orbit arcs instead of individual states.

A day at 20-second steps is 4,321 states per object, too many to shuffle. The day is therefore split
into time windows, and each orbit's trajectory through a window becomes one row, an *arc*.

Arcs are compared in a linearised space. At ``t`` seconds from the window's midpoint, every position
is scaled by ``1 / cos(w t)``, where ``w`` is the angular rate of a circular orbit through it. This
maps circular orbits to straight lines and other orbits to nearly straight ones, while nearby points
stay close. An arc is the line ``MIDDLE + DRIFT u``, for a normalised time ``u`` from -1 to 1, plus
a ``reach_km`` that bounds the orbit's deviation from that line.

The bound makes no assumptions about the orbit. The deviation is measured at every step. Within a
step, where screening assumes linear motion, it is bounded by the curvature of the transform.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions import sgp4, vectors
from skyledger.functions.orbit import EARTH_GM, EQUATORIAL_RADIUS_KM
from skyledger.operators import grid
from skyledger.operators.encounters import MAX_CLOSING_KMS, Screening
from skyledger.operators.ephemeris import Horizon, blocks
from skyledger.operators.frames import with_pushdown_barrier

MIDDLE = ("x", "y", "z")
DRIFT = ("dx", "dy", "dz")
_GEOMETRY_COLUMNS = (*MIDDLE, *DRIFT, "reach_km", "inner_km", "outer_km")
_SCHEMA = pa.schema(
    dict.fromkeys(("norad_cat_id", "first_step", "last_step"), pa.int64())
    | {"error": pa.int32()}
    | dict.fromkeys(_GEOMETRY_COLUMNS, pa.float32())
)

# In longer windows, even circular orbits deviate tens of kilometres from their fitted lines.
_MAX_WINDOW_S = 720

_ARCS_PER_TASK = 200_000

# Relative tolerance for the rounding error from storing the geometry in single precision.
_FLOAT_TOLERANCE = 1e-6

# Long after a decay, SGP4 can return unrealistically distant positions. Clamping them to this
# radius keeps nearby points close and limits their rounding error.
_MAX_RADIUS_KM = 1e7


def _angular_rate(radius_km):
    """Return a circular orbit's angular rate in rad/s, clamping the radius to at least Earth's."""
    radius = np.maximum(radius_km, EQUATORIAL_RADIUS_KM)
    return np.sqrt(EARTH_GM / radius) / radius


# Normalised time is exact for orbits at 700 km, the altitude around which most objects orbit.
_REFERENCE_ANGULAR_RATE = float(_angular_rate(EQUATORIAL_RADIUS_KM + 700))
_MAX_ANGULAR_RATE = float(_angular_rate(EQUATORIAL_RADIUS_KM))


@dataclass(frozen=True)
class TimeWindows:
    """A horizon split into windows of ``size`` steps. Each step covers half a step on each side."""

    horizon: Horizon
    screening: Screening
    size: int

    @classmethod
    def suited_to(
        cls, num_orbits: int, horizon: Horizon, screening: Screening
    ) -> TimeWindows:
        """Choose a window size for the given number of orbits.

        Longer windows give fewer rows to shuffle, shorter ones fewer pairs to compare. The pair
        count is quadratic in the number of orbits, so windows shrink as that number grows.
        """
        if horizon.step_s > _MAX_WINDOW_S:
            raise ValueError(
                f"orbits are far from straight over more than {_MAX_WINDOW_S} s"
            )
        window_s = min(_MAX_WINDOW_S, 85_000 / math.sqrt(max(num_orbits, 1)))
        return cls(horizon, screening, max(int(window_s / horizon.step_s), 1))

    @property
    def count(self) -> int:
        """The number of windows. The last one may extend past the horizon."""
        return math.ceil(self.horizon.steps / self.size)

    @property
    def half_s(self) -> float:
        """Half the window duration, in seconds."""
        return self.size * self.horizon.step_s / 2

    @property
    def seconds(self) -> np.ndarray:
        """The offset of each step from the window's midpoint, in seconds."""
        return (np.arange(self.size) - (self.size - 1) / 2) * self.horizon.step_s

    @property
    def stretch(self) -> float:
        """The maximum factor by which linearisation scales a distance."""
        return 1 / math.cos(_MAX_ANGULAR_RATE * self.half_s)

    def clock(self, offsets_s: np.ndarray) -> np.ndarray:
        """Convert offsets from the window's midpoint to normalised time."""
        return np.tan(_REFERENCE_ANGULAR_RATE * offsets_s) / math.tan(
            _REFERENCE_ANGULAR_RATE * self.half_s
        )

    def step_at(self, window: Column, normalised_time: Column) -> Column:
        """Return the step that contains the given normalised time of a window."""
        offset_s = (
            F.atan(normalised_time * math.tan(_REFERENCE_ANGULAR_RATE * self.half_s))
            / _REFERENCE_ANGULAR_RATE
        )
        return window * self.size + F.floor(
            (offset_s + self.half_s) / self.horizon.step_s
        )


def _norm(components: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("a...,a...->...", components, components))


def _linearise_positions(
    positions: np.ndarray, radius: np.ndarray, offsets_s: np.ndarray
) -> np.ndarray:
    return positions / np.cos(_angular_rate(radius) * offsets_s)


def _interpolation_error_bound(
    speed, min_radius, max_radius, drift_norm, windows: TimeWindows
) -> np.ndarray:
    """Bound an arc's additional deviation from its line between samples half a step apart.

    The result is one eighth of the squared interval, times a bound on the second derivative of
    ``(p + v t) / cos(angle) - drift u``, where ``angle`` is the angular rate at ``p + v t`` times t.
    """
    rate = _angular_rate(min_radius)
    turn_rate = speed / min_radius
    half_s = windows.half_s
    # The angular rate is proportional to radius ** -1.5, which gives these two derivatives.
    angle_d1 = rate * (1 + 1.5 * turn_rate * half_s)
    angle_d2 = rate * turn_rate * (3 + 3.75 * turn_rate * half_s)
    secant = 1 / np.cos(rate * half_s)
    tangent = np.tan(rate * half_s)
    secant_d1 = secant * tangent * angle_d1
    secant_d2 = secant * ((2 * secant**2 - 1) * angle_d1**2 + tangent * angle_d2)
    time_d2 = (
        2 * (_REFERENCE_ANGULAR_RATE / math.cos(_REFERENCE_ANGULAR_RATE * half_s)) ** 2
    )
    curvature_bound = (
        2 * speed * secant_d1 + max_radius * secant_d2 + drift_norm * time_d2
    )
    return curvature_bound * (windows.horizon.step_s / 2) ** 2 / 8


def _fit_lines(
    states: np.ndarray, windows: TimeWindows
) -> tuple[np.ndarray, np.ndarray]:
    """Fit lines to states (6 x arcs x steps). Return the geometry (9 x arcs) and a valid-fit mask.

    Screening extrapolates each state along its velocity for half a step in both directions, so the
    deviation from the line is measured at those two points as well.
    """
    half_step = windows.horizon.step_s / 2
    offsets_s = windows.seconds
    displacement = half_step * states[3:]
    points = np.concatenate(
        [states[:3] - displacement, states[:3], states[:3] + displacement], axis=2
    )
    times = np.concatenate([offsets_s - half_step, offsets_s, offsets_s + half_step])
    radius = _norm(points)
    linearised = _linearise_positions(points, radius, times)
    basis = np.stack([np.ones(times.size), windows.clock(times)])
    coeffs = linearised @ np.linalg.pinv(basis)
    max_residual, (midpoint, drift) = _norm(linearised - coeffs @ basis).max(
        axis=1
    ), np.moveaxis(coeffs, 2, 0)

    # On a line segment the radius peaks at an endpoint, and its square dips by a bounded amount.
    speed = _norm(states[3:]).max(axis=1)
    drift_norm = _norm(drift)
    inner = np.sqrt(radius.min(axis=1) ** 2 - (speed * half_step / 2) ** 2)
    outer = radius.max(axis=1)
    margin = windows.screening.threshold_km / 2
    reach = (
        max_residual
        + _interpolation_error_bound(speed, inner, outer, drift_norm, windows)
        + margin * windows.stretch
    )
    is_valid_fit = (
        (reach <= windows.screening.search_km)
        & (inner > EQUATORIAL_RADIUS_KM)
        & (outer <= _MAX_RADIUS_KM)
        & (drift_norm <= MAX_CLOSING_KMS * windows.half_s)
    )
    return (
        np.vstack([midpoint, drift, reach, inner - margin, outer + margin]),
        is_valid_fit,
    )


def _point_geometry(
    positions: np.ndarray, offsets_s: np.ndarray, windows: TimeWindows
) -> np.ndarray:
    """Represent single states as zero-drift arcs. Any match at that step is within the search radius."""
    radius = _norm(positions)
    search_km = windows.screening.search_km
    midpoint = _linearise_positions(positions, radius, offsets_s) * np.minimum(
        _MAX_RADIUS_KM / radius, 1
    )
    reach = np.full_like(radius, search_km * windows.stretch)
    return np.vstack(
        [midpoint, 0 * midpoint, reach, radius - search_km, radius + search_km]
    )


def _build_record_batch(
    ids, first_step, last_step, geometry: np.ndarray, error=0
) -> pa.RecordBatch:
    *line, reach, inner, outer = geometry
    reach = reach + np.minimum(outer, _MAX_RADIUS_KM) * _FLOAT_TOLERANCE
    values = np.float32(
        [*line, reach, inner * (1 - _FLOAT_TOLERANCE), outer * (1 + _FLOAT_TOLERANCE)]
    )
    errors = np.full(len(ids), error, np.int32)
    return pa.record_batch([ids, first_step, last_step, errors, *values], _SCHEMA)


def _compute_block_arcs(
    block: pa.RecordBatch, windows: TimeWindows
) -> Iterator[pa.RecordBatch]:
    horizon = windows.horizon
    window_size = windows.size
    ids = block["norad_cat_id"].to_numpy()
    steps = np.arange(windows.count * window_size)
    states, errors = sgp4.propagate(block["model"], horizon.micros(steps))
    end_step = np.where(errors != 0, steps, horizon.steps).min(
        axis=1, initial=horizon.steps
    )
    failed = np.flatnonzero(end_step < horizon.steps)
    zero_geometry = np.zeros((len(_GEOMETRY_COLUMNS), len(failed)))
    yield _build_record_batch(
        ids[failed],
        end_step[failed],
        end_step[failed],
        zero_geometry,
        errors[failed, end_step[failed]],
    )

    states = states.reshape(6, -1, window_size)
    lines, is_valid_fit = _fit_lines(states, windows)
    orbit_idx, window_idx = np.divmod(np.arange(is_valid_fit.size), windows.count)
    first_step = window_idx * window_size
    last_step = np.minimum((window_idx + 1) * window_size, end_step[orbit_idx]) - 1
    use_line = is_valid_fit & (first_step <= last_step)
    yield _build_record_batch(
        ids[orbit_idx[use_line]],
        first_step[use_line],
        last_step[use_line],
        lines[:, use_line],
    )

    # Fall back to one row per step for arcs without a valid linear fit.
    fallback_arcs = np.flatnonzero(~is_valid_fit)
    is_valid_step = (
        np.arange(window_size) <= (last_step - first_step)[fallback_arcs, None]
    )
    row_idx, step_offset = np.nonzero(
        is_valid_step & np.isfinite(states[:, fallback_arcs]).all(axis=0)
    )
    arc_idx = fallback_arcs[row_idx]
    points = _point_geometry(
        states[:3, arc_idx, step_offset], windows.seconds[step_offset], windows
    )
    yield _build_record_batch(
        ids[orbit_idx[arc_idx]],
        first_step[arc_idx] + step_offset,
        first_step[arc_idx] + step_offset,
        points,
    )


def _generate_arc_batches(
    windows: TimeWindows, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, windows.count * windows.size):
        with np.errstate(all="ignore"):
            arc_batch = pa.concat_batches(_compute_block_arcs(block, windows))
        yield arc_batch


def compute_orbit_arcs(models: DataFrame, windows: TimeWindows) -> DataFrame:
    """Compute each model's arcs up to its first error, which is emitted as a row with ``error`` set."""
    return models.mapInArrow(
        partial(_generate_arc_batches, windows), from_arrow_schema(_SCHEMA)
    )


def _grid_spans(windows: TimeWindows) -> list[grid.Span]:
    cell_km = MAX_CLOSING_KMS * windows.half_s + 4 * windows.screening.threshold_km
    axis_spans = [
        grid.linear_span(
            F.col(midpoint), F.abs(drift).cast("double") + F.col("reach_km"), cell_km
        )
        for midpoint, drift in zip(MIDDLE, DRIFT, strict=True)
    ]
    return [
        *axis_spans,
        grid.shell_span(
            F.col("inner_km"), F.col("outer_km"), windows.screening.shell_km
        ),
    ]


def find_candidate_pairs(
    arcs: DataFrame, windows: TimeWindows, num_orbits: int
) -> DataFrame:
    """Return, per pair and window, the array of ``steps`` at which an encounter is possible."""
    windowed = arcs.where("error = 0").selectExpr(
        "*", f"first_step div {windows.size} AS window"
    )
    spatial_grid = grid.Grid("norad_cat_id", "window", _grid_spans(windows))
    skewed_cells = (
        spatial_grid.crowded_cells(windowed)
        if num_orbits > spatial_grid.block_rows
        else []
    )
    # The join costs far more than its input size suggests, so set the partition count explicitly,
    # as a multiple of the core count.
    num_cores = arcs.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = num_orbits * windows.count // _ARCS_PER_TASK // num_cores + 1
    neighbour_pairs = spatial_grid.neighbours(
        windowed, skewed_cells, partitions=num_cores * tasks_per_core
    )

    # Two arcs can only meet while the distance between their lines is at most their combined
    # ``reach_km``, which holds between the two roots of a quadratic in normalised time.
    rel_position, rel_drift = (
        vectors.offset("a", "b", names) for names in (MIDDLE, DRIFT)
    )
    combined_reach = F.expr("double(a.reach_km) + b.reach_km")
    quadratic = vectors.dot(rel_drift, rel_drift)
    linear = vectors.dot(rel_position, rel_drift)
    discriminant = linear * linear - quadratic * (
        vectors.dot(rel_position, rel_position) - combined_reach * combined_reach
    )
    radii_overlap = F.expr("a.inner_km <= b.outer_km AND b.inner_km <= a.outer_km")
    roots = with_pushdown_barrier(
        neighbour_pairs.where(radii_overlap & (discriminant >= 0)),
        centre=F.coalesce(F.try_divide(-linear, quadratic), F.lit(0.0)),
        spread=F.coalesce(F.try_divide(F.sqrt(discriminant), quadratic), F.lit(1.0))
        + 1e-6,
    )
    earliest_step, latest_step = (
        windows.step_at(F.col("a.window"), F.expr(f"centre {sign} spread"))
        for sign in "-+"
    )
    return (
        roots.select(
            F.col("a.norad_cat_id").alias("norad_a"),
            F.col("b.norad_cat_id").alias("norad_b"),
            F.greatest("a.first_step", "b.first_step", earliest_step).alias(
                "first_step"
            ),
            F.least("a.last_step", "b.last_step", latest_step).alias("last_step"),
        )
        .where("first_step <= last_step")
        .selectExpr("norad_a", "norad_b", "sequence(first_step, last_step) AS steps")
    )
