"""Approximate states at a fraction of SGP4's cost, used to find where exact states are needed.

Over about twenty minutes, a polynomial fits nearly every orbit to within centimetres. Each orbit is
propagated to a few Chebyshev nodes, and the highest-order coefficients estimate the fit error. If
they exceed the tolerance, the orbit is flagged as a poor fit and must be propagated to every step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import chebpts2, chebvander

from skyledger.functions import sgp4
from skyledger.operators.ephemeris import Horizon

_POINTS, _LONGEST_S, _MOST_STEPS = 12, 1600, 128

# Distance margin for searches on interpolated states, and tolerance for the last coefficients.
SLACK_KM, _TAIL_KM = 0.05, 1e-4


@dataclass(frozen=True)
class PolynomialInterpolator:
    """Piecewise Chebyshev interpolation over a horizon, in segments of ``size`` steps."""

    horizon: Horizon

    @property
    def size(self) -> int:
        """The number of steps in a segment."""
        return min(max(int(_LONGEST_S / self.horizon.step_s), _POINTS), _MOST_STEPS)

    @cached_property
    def basis(self) -> np.ndarray:
        """The value of each basis polynomial at each step of a segment (steps x coefficients)."""
        return chebvander(np.linspace(-1, 1, self.size), _POINTS - 1)

    def fit(
        self, models: pa.StructArray, start_steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fit (6 x orbits x segments x coefficients) and a per-orbit poor-fit mask."""
        half_span = (self.horizon.micros(self.size - 1) - self.horizon.micros(0)) / 2
        offsets = np.rint((chebpts2(_POINTS) + 1) * half_span).astype(np.int64)
        inverse_vandermonde = np.linalg.inv(
            chebvander(offsets / half_span - 1, _POINTS - 1)
        )
        times = self.horizon.micros(start_steps)[:, None] + offsets
        states, errors = sgp4.propagate(models, times.ravel())
        coefficients = (states.reshape(-1, _POINTS) @ inverse_vandermonde.T).reshape(
            6, -1, *times.shape
        )
        tail = np.abs(coefficients[..., -1]) + np.abs(coefficients[..., -2])
        tail_km = (tail[:3] + tail[3:] * self.horizon.step_s / 2).sum(axis=0)
        return coefficients, ~(tail_km < _TAIL_KM).all(axis=1) | errors.any(axis=1)
