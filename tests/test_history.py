"""Test element sets, manoeuvres, object history and re-entries against hand-computed results."""

from datetime import date

import pytest

from skyledger.operators import catalogue, decay, elements, manoeuvres, objects
from skyledger.operators.frames import create_small_dataframe
from tests.builders import at, catalogue_table, day, element, element_table, listing
from tests.compare import records, values


def test_element_set_keeps_first_seen_values_including_nulls(spark):
    snapshots_df = element_table(
        spark,
        [
            element(1, at(0), at(2), object_name="REVISED", inclination=60.0),
            element(1, at(0), at(1), object_name=None, source_group="stations"),
            element(1, at(-5), at(3)),
        ],
    )
    expected = (at(0), None, "stations", 53.0, at(1), at(2))
    columns = (
        "epoch",
        "object_name",
        "source_group",
        "inclination",
        *elements.SEEN_AT_COLUMNS,
    )
    assert expected in values(elements.element_sets(snapshots_df), *columns)
    assert expected[3:] in values(
        elements.element_sets(snapshots_df, ["inclination"]), *columns[3:]
    )
    assert values(
        elements.get_latest_elements(elements.to_observations(snapshots_df)), *columns
    ) == {expected}


def test_manoeuvre_detection_threshold_boundaries(spark):
    cases = [
        (0.5, 0.0, 500, at(1), None),
        (0.501, 0.0, 500, at(1), "raise"),
        (1.0, 1.0, 500, at(1), "raise"),
        (-2.0, 0.0, 500, at(1), None),
        (-2.001, 0.0, 300.1, at(1), "lower"),
        (-50.0, 0.0, 300, at(1), None),
        (-50.0, -0.021, 300, at(1), "plane_change"),
        (0.0, 0.02, 500, at(1), None),
        (1.0, 0.0, 500, at(3, seconds=59), "raise"),
        (1.0, 0.0, 500, at(3, seconds=60), None),
    ]
    rows = []
    for norad, (axis_delta_km, inclination, perigee, epoch, _) in enumerate(cases):
        rows += [
            (norad, at(seconds=59), 7000, 0, 500),
            (norad, epoch, 7000 + axis_delta_km, inclination, perigee),
        ]
    element_sets_df = create_small_dataframe(
        spark,
        rows,
        "norad_cat_id long, epoch timestamp, semi_major_axis_km double, inclination double, "
        "perigee_km double",
    )
    change_types = dict(
        values(
            manoeuvres.detect_manoeuvres(element_sets_df), "norad_cat_id", "change_type"
        )
    )
    assert [change_types.get(norad) for norad in range(len(cases))] == [
        case[-1] for case in cases
    ]
    custom_thresholds = manoeuvres.Thresholds(
        raise_km=0.1, lower_km=99, plane_change_deg=9, max_gap_days=2
    )
    assert values(
        manoeuvres.detect_manoeuvres(element_sets_df, custom_thresholds), "norad_cat_id"
    ) == {(0,), (1,), (2,)}


def test_history_uses_latest_row_per_day_and_excludes_incomplete_day(spark):
    snapshots_df = catalogue_table(
        spark,
        [
            listing(1, at(0)),
            listing(1, at(1), ops_status_code="-"),
            listing(1, at(2, microseconds=-1)),
            listing(1, at(2), perigee_km=1.0),
            listing(1, at(5), ops_status_code=None),
            listing(1, at(6)),
            listing(1, at(7), owner="TODAY"),
        ],
    )
    history_df = catalogue.history_from_snapshots(snapshots_df)
    columns = ("version", "ops_status_code", "valid_from", "valid_to", "is_current")
    assert values(history_df, *columns) == {
        (1, "+", day(0), day(5), False),
        (2, None, day(5), day(6), False),
        (3, "+", day(6), None, True),
    }
    object_ids_df = create_small_dataframe(
        spark, [(1,), (1,), (99,)], "norad_cat_id long"
    )
    assert [
        row["version"]
        for row in records(catalogue.get_object_timelines(history_df, object_ids_df))
    ] == [1, 2, 3]
    assert catalogue.history_from_snapshots(snapshots_df, today=day(8)).count() == 4


def test_reentries_include_first_reported_date(spark):
    decay_dates = {
        1: [date(1957, 12, 1)] * 3,
        2: [None, day(0), day(1)],
        3: [None, None, day(2)],
        4: [None, day(1), None],
    }
    snapshots_df = catalogue_table(
        spark,
        (
            listing(norad, at(day_offset), decay_date=decay_date)
            for norad, dates in decay_dates.items()
            for day_offset, decay_date in enumerate(dates)
        ),
    )
    changes_df = catalogue.catalogue_changes(catalogue.daily_catalogue(snapshots_df))
    reentries_df = decay.reentries(catalogue.latest_catalogue(snapshots_df), changes_df)
    assert values(
        reentries_df, "norad_cat_id", "reported_on", "known_before_tracking"
    ) == {
        (1, day(0), True),
        (2, day(1), False),
        (3, day(2), False),
    }


def test_current_objects_prefers_elements_and_reentry_watch_requires_them(spark):
    catalogue_rows = [listing(norad, perigee_km=200.0) for norad in (1, 2, 3, 4)]
    catalogue_rows += [listing(5, decay_date=day(9)), listing(6, decay_date=day(-9))]
    element_rows = [
        element(1, height_km=240.0, eccentricity=0.0),
        element(2, height_km=250.001, eccentricity=0.0),
        element(3, mean_motion=0.0),
        element(5, height_km=150.0),
        element(7, height_km=150.0),
    ]
    current_df = objects.current_objects(
        catalogue.latest_catalogue(catalogue_table(spark, catalogue_rows)),
        elements.to_observations(element_table(spark, element_rows)),
    )
    regimes = dict(values(current_df, "norad_cat_id", "orbit_regime"))
    assert regimes == {1: "LEO", 2: "LEO", 3: "OTHER", 4: "LEO", 5: "LEO", 6: None}
    watchlist_perigees = dict(
        values(decay.reentry_watch(current_df), "norad_cat_id", "perigee_km")
    )
    assert watchlist_perigees == pytest.approx({1: 240.0, 3: 200.0})
