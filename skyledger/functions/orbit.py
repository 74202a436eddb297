"""Column expressions for orbit size, orbit regime and object size."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Earth's gravitational parameter (km^3/s^2) and equatorial radius (km) in WGS-84.
EARTH_GM = 398600.4418
EQUATORIAL_RADIUS_KM = 6378.137

REGIMES = ("LEO", "MEO", "GEO", "HEO", "OTHER")


def semi_major_axis_km(mean_motion: Column) -> Column:
    """Compute the semi-major axis by Kepler's third law; null if mean motion (rev/day) is 0."""
    rad_per_s = mean_motion * math.tau / 86400.0
    return F.pow(F.try_divide(F.lit(EARTH_GM), rad_per_s * rad_per_s), 1 / 3)


def period_min(mean_motion: Column) -> Column:
    """Return the orbital period in minutes, or null if the mean motion is 0."""
    return F.try_divide(F.lit(1440.0), mean_motion)


def perigee_km(axis_km: Column, eccentricity: Column) -> Column:
    """Return the perigee altitude above the Earth's equatorial radius."""
    return axis_km * (1 - eccentricity) - EQUATORIAL_RADIUS_KM


def apogee_km(axis_km: Column, eccentricity: Column) -> Column:
    """Return the apogee altitude above the Earth's equatorial radius."""
    return axis_km * (1 + eccentricity) - EQUATORIAL_RADIUS_KM


def orbit_regime(
    perigee: Column, apogee: Column, period: Column, eccentricity: Column
) -> Column:
    """Classify an orbit as HEO, LEO, GEO, MEO or OTHER. Never returns null."""
    return (
        F.when(eccentricity >= 0.25, "HEO")
        .when(apogee < 2000, "LEO")
        .when(period.between(1400, 1480) & (eccentricity < 0.01), "GEO")
        .when((perigee >= 2000) & (apogee < 35586), "MEO")
        .otherwise("OTHER")
    )


def catalogue_regime() -> Column:
    """Classify a catalogue row's orbit, assumed circular as the catalogue has no eccentricity."""
    return orbit_regime(
        F.col("perigee_km"), F.col("apogee_km"), F.col("period_min"), F.lit(0.0)
    )


def size_class(rcs_m2: Column) -> Column:
    """Classify an object as small, medium or large by radar cross-section, or unknown if null."""
    return (
        F.when(rcs_m2 >= 1.0, "large")
        .when(rcs_m2 >= 0.1, "medium")
        .when(rcs_m2.isNotNull(), "small")
        .otherwise("unknown")
    )


def extract_launch_id(designator: Column | str) -> Column:
    """Extract the launch id (``YYYY-NNN``) from an international designator, without the piece."""
    return F.substring(designator, 1, 8)
