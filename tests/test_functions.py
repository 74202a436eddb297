"""Boundary-value tests for column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from skyledger.functions import orbit, strict, utc
from skyledger.operators.frames import create_small_dataframe
from tests.compare import records


def evaluate(spark, schema, inputs, function):
    input_df = create_small_dataframe(spark, inputs, schema)
    result_df = input_df.select(function(*map(F.col, input_df.columns)).alias("result"))
    return [row["result"] for row in records(result_df)]


def test_one_revolution_per_sidereal_day_gives_geostationary_radius(spark):
    mean_motions = [(1.0027379,), (-1.0027379,), (0.0,)]
    semi_major_axes = evaluate(
        spark, "n double", mean_motions, orbit.semi_major_axis_km
    )
    assert semi_major_axes == [pytest.approx(42_164.17, abs=0.01)] * 2 + [None]


def test_orbit_regime_boundaries(spark):
    regimes = {
        (500, 1999.9, 100, 0.2499): "LEO",
        (500, 1999.9, 100, 0.25): "HEO",
        (500, 2000, 100, 0.1): "OTHER",
        (2000, 2000, 127, 0): "MEO",
        (2000, 35585.9, 700, 0.2): "MEO",
        (2000, 35586, 700, 0.2): "OTHER",
        (35000, 35100, 1400, 0.0099): "GEO",
        (36600, 36700, 1480, 0): "GEO",
        (36600, 36700, 1480.1, 0): "OTHER",
        (35300, 36200, 1436, 0.01): "OTHER",
        (None, None, None, None): "OTHER",
    }
    schema = "perigee double, apogee double, period double, e double"
    assert evaluate(spark, schema, regimes, orbit.orbit_regime) == list(
        regimes.values()
    )


def test_size_class_boundaries(spark):
    sizes = {
        None: "unknown",
        0.099: "small",
        0.1: "medium",
        0.999: "medium",
        1: "large",
    }
    assert evaluate(spark, "rcs double", zip(sizes), orbit.size_class) == list(
        sizes.values()
    )


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            LongType(),
            {" -12 ": -12, "+007": 7},
            ["", "1.5", "1e3", "12L", "9" * 20, "1 2"],
        ),
        (
            DoubleType(),
            {"1.": 1, ".5": 0.5, "-1E-2": -0.01},
            ["", ".", "1d", "2f", "0x1p3", "1e"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3", "2025-3-1"],
        ),
        (
            TimestampType(),
            {"2025-03-01T02:03:04.5": datetime(2025, 3, 1, 2, 3, 4, 500_000, UTC)},
            [
                "2025-03-01",
                "2025-03-01T24:00:00",
                "2025-03-01T02:03:04Z",
                "2025-03-01T02:03:04\n",
            ],
        ),
    ],
)
def test_strict_parsing_returns_null_for_malformed_values(
    spark, kind, accepted, refused
):
    inputs = [(text,) for text in (*accepted, *refused)]
    parsed = evaluate(
        spark, "text string", inputs, lambda column: strict.parse_as(column, kind)
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_day_of_returns_utc_date_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 3, 1, 23, tzinfo=UTC),
    ]
    dates = evaluate(session, "time timestamp", zip(times), utc.day_of)
    assert dates == [time.date() for time in times]
