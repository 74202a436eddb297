"""Vectors stored as one numeric column per component, so their arithmetic can use codegen."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Sequence[Column]

POSITION = ("x", "y", "z")
VELOCITY = ("vx", "vy", "vz")
STATE = POSITION + VELOCITY


def vector(col_names: Sequence[str]) -> Vector:
    """Build a vector from the named columns."""
    return [F.col(name) for name in col_names]


def offset(origin: str, target: str, field_names: Sequence[str]) -> Vector:
    """Return ``target - origin`` over ``field_names``; each side is a struct or a join alias."""
    return [
        F.expr(f"double({target}.{name}) - {origin}.{name}") for name in field_names
    ]


def dot(left: Vector, right: Vector) -> Column:
    """Return the dot product."""
    return reduce(operator.add, map(operator.mul, left, right))


def length(components: Vector) -> Column:
    """Return the Euclidean norm."""
    return F.sqrt(dot(components, components))


def extrapolate_position(position: Vector, velocity: Vector, time: Column) -> Vector:
    """Return the position after ``time``, assuming constant velocity."""
    return [pos + vel * time for pos, vel in zip(position, velocity, strict=True)]


def time_of_closest_approach(
    position: Vector, velocity: Vector, earliest: float, latest: float
) -> Column:
    """Return when linear motion is closest to the origin (0 at rest), clamped to the bounds."""
    unclamped = F.coalesce(
        F.try_divide(-dot(position, velocity), dot(velocity, velocity)), F.lit(0.0)
    )
    return F.least(F.greatest(unclamped, F.lit(earliest)), F.lit(latest))


def all_finite(col_names: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.expr(" AND ".join(f"abs({name}) < double('inf')" for name in col_names))
