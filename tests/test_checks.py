"""Test that each data quality check passes on valid tables and detects an injected violation."""

from skyledger import names
from skyledger.operators import quality
from skyledger.operators.frames import create_small_dataframe
from skyledger.plans import checks, publish
from skyledger.sources.warehouse import Warehouse
from tests.builders import at, catalogue_table, day, element, element_table, listing
from tests.compare import values

# Includes every column the checks read, so one DataFrame can substitute for all tables.
SCHEMA = """norad_cat_id long, epoch timestamp, snapshot_date date, version long, valid_from date,
    valid_to date, object_type string, orbit_regime string, change_type string, eccentricity double,
    inclination double, mean_motion double, perigee_km double, apogee_km double, miss_km double,
    relative_speed_kms double"""
BOUNDARY_ROWS = [
    (
        1,
        at(0),
        day(0),
        1,
        day(0),
        None,
        "UNK",
        "LEO",
        "raise",
        0,
        0,
        0.05,
        -200,
        -200,
        0,
        0,
    ),
    (
        2,
        at(0),
        day(0),
        1,
        day(0),
        None,
        None,
        None,
        "lower",
        0.9999,
        180,
        17.5,
        5e5,
        None,
        50,
        22,
    ),
]
INVALID_ROWS = [
    (
        norad,
        None,
        None,
        version,
        None,
        day(1),
        "pay",
        "XEO",
        change,
        1,
        -1,
        0,
        -201,
        -202,
        51,
        23,
    )
    for norad, version, change in [
        (1, 1, None),
        (1, 2, "up"),
        (None, 1, "up"),
        (None, 1, "up"),
    ]
]


def downloads(spark, *sizes):
    rows = (
        element(n, at(0), at(days))
        for days, size in enumerate(sizes)
        for n in range(size)
    )
    return element_table(spark, rows)


def report(spark, rows, active_sizes, catalogue_size):
    tables = dict.fromkeys(names.TABLES, create_small_dataframe(spark, rows, SCHEMA))
    catalogue = catalogue_table(spark, map(listing, range(catalogue_size)))
    return checks.check_warehouse(tables, downloads(spark, *active_sizes), catalogue, 3)


def test_valid_tables_pass_all_checks(spark):
    results = report(
        spark, BOUNDARY_ROWS, active_sizes=(500, 100, 91), catalogue_size=3
    )
    assert (
        len(values(results.filter("passed AND violations = 0"), "check_kind", "target"))
        == 26
    )
    assert checks.all_passed(results)


def test_invalid_tables_fail_all_checks(spark):
    results = report(spark, INVALID_ROWS, active_sizes=(100, 90), catalogue_size=0)
    assert values(results, "count(*)", "bool_or(passed)") == {(26, False)}
    assert values(
        results.filter("check_kind = 'range'").select("violations").distinct()
    ) == {(4,)}
    assert not checks.all_passed(results, allow_warnings=True)
    warnings_df = results.filter("severity = 'warn'")
    assert values(warnings_df, "check_kind") == {("stable",)}
    assert [checks.all_passed(warnings_df, allowed) for allowed in (False, True)] == [
        False,
        True,
    ]


def test_reports_row_count_drop_for_truncated_download(spark):
    actual = quality.check_row_count_drops(downloads(spark, 23, 5))
    assert values(
        actual, "previous", "latest", "round(change_pct, 2)", "passed", "is_latest"
    ) == {
        (None, 23, None, True, False),
        (23, 5, -78.26, False, True),
    }


def test_classifies_history_gaps_overlaps_and_open_intervals(spark):
    end_dates = [day(10), day(19), day(31), None, day(99)]
    rows = [(1, i + 1, day(10 * i), valid_to) for i, valid_to in enumerate(end_dates)]
    schema = "norad_cat_id long, version long, valid_from date, valid_to date"
    history = create_small_dataframe(spark, rows, schema)
    violations = values(quality.history_gaps(history), "version", "fault")
    assert violations == {(2, "gap"), (3, "overlap"), (4, "open")}
    assert values(quality.find_null_values(history, "valid_to"), "version") == {(4,)}


def test_last_valid_version_stays_published_when_source_is_invalid(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    elements = downloads(spark, 1)
    catalogue_rows = [listing(1), listing(1, at(1), object_type="PAYLOAD")]
    for day_offset, invalid_type_count in enumerate([0, 1]):
        catalogue = catalogue_table(spark, catalogue_rows[: day_offset + 1])
        metrics = publish.publish_if_valid(
            warehouse, elements, catalogue, day(day_offset), 1
        )
        assert metrics == publish.SourceQualityMetrics(0, invalid_type_count, 1, True)
        assert values(warehouse.current()[names.OBJECTS], "object_type") == {("PAY",)}
