"""Test each built-in query on sample, edge-case and empty tables, against any reference SQL."""

import sys
from functools import partial

import pytest

from skyledger import queries
from skyledger.functions import utc
from skyledger.queries import (
    approaches,
    decay,
    downloads,
    maintenance,
    objects,
    orbits,
    releases,
    streams,
    warehouses,
)
from tests.brute_force import parse_responses, flatten_scalars
from tests.compare import query_duckdb, assert_same_rows

QUERIES = queries.discover_queries()

# Reference SQL defaults to <NAME>_SQL in the query's module. Overrides share SQL or use other names.
SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
} | {
    "write_snapshot_store": downloads.STORED_DOWNLOADS_SQL,
    "merge_element_sets": maintenance.MERGED_ELEMENT_SETS_SQL,
    "merge_latest_catalogue": maintenance.MERGED_LATEST_CATALOGUE_SQL,
    "append_catalogue_changes": maintenance.APPENDED_CATALOGUE_CHANGES_SQL,
    "append_orbit_population": maintenance.APPENDED_ORBIT_POPULATION_SQL,
    "backfill_object_history": maintenance.BACKFILLED_OBJECT_HISTORY_SQL,
    "warehouse_full_rebuild": warehouses.TABLE_SIZES_SQL,
    "warehouse_incremental_refresh": warehouses.TABLE_SIZES_PER_RUN_SQL,
    "gated_publish": warehouses.PUBLICATION_ATTEMPTS_SQL,
    "adhoc_warehouse_sql": warehouses.FLEET_ACTIVITY_SQL,
    "reconcile_late_downloads": releases.TABLE_TURNOVER_SQL,
    "restore_from_releases": releases.RESTORED_SIZES_SQL,
    "stream_element_sets": orbits.ELEMENT_SETS_SQL,
    "stream_manoeuvre_alerts": streams.MANOEUVRE_ALERTS_SQL,
    "stream_latest_catalogue": objects.LATEST_CATALOGUE_SQL,
    "stream_object_history": objects.OBJECT_HISTORY_SQL,
    "stream_orbit_population": objects.ORBIT_POPULATION_SQL,
    "stream_reentry_watch": decay.REENTRY_WATCH_SQL,
    "stream_close_approaches": approaches.CLOSE_APPROACHES_SQL,
}
CO_MOVING_QUERIES = (
    "screening_summary",
    "co_moving_groups",
    "named_close_approaches",
    "stream_close_approaches",
)
WRITING_QUERIES = {
    name
    for module in (maintenance, releases, streams, warehouses)
    for name in vars(module)
}


def section(folder, name, order, limit=None):
    rows = query_duckdb(folder, f"FROM ({SQL[name]}) ORDER BY {order}")[:limit]
    return [
        {column: value for column, value in row.items() if column != "place"}
        for row in rows
    ]


def assert_matches_document(actual_rows, document):
    columns = ("path", "text_value", "number_value")
    assert_same_rows(
        actual_rows,
        [dict(zip(columns, row, strict=True)) for row in flatten_scalars(document)],
    )


@pytest.mark.parametrize(("world", "name"), [("awkward", "export_stats_document")])
def test_stats_document_contains_expected_sections(results, folders, world, name):
    query_section = partial(section, folders[world])
    expected_document = {
        "snapshot_at": query_section("headline_counts", 1)[0][
            "snapshot_at"
        ].isoformat(),
        "close_approaches": query_section("closest_approaches", "place"),
        "reentries": query_section("recent_reentries", "place"),
        "reentry_watch": query_section("lowest_perigees", "place"),
        "orbit_changes": {
            "by_type": dict(
                row.values() for row in query_section("weekly_change_counts", 1)
            ),
            "largest": query_section("largest_orbit_changes", "place"),
        },
        "launches_by_year": query_section("launch_series", "year"),
        "owners": query_section("top_owners", "place"),
    }
    assert all(expected_document.values())
    assert_matches_document(results[world, name].result(), expected_document)


@pytest.mark.parametrize(("world", "name"), [("awkward", "export_orbits_document")])
def test_orbits_document_contains_orbit_feed(results, folders, world, name):
    query_section = partial(section, folders[world])
    headline = query_section("headline_counts", 1)[0]
    feed = query_section("orbit_feed", "norad")
    approach_columns = (
        "miss_km",
        "relative_speed_kms",
        "norad_a",
        "object_a",
        "norad_b",
        "object_b",
    )
    expected_document = {
        "snapshot": str(headline["snapshot_at"].date()),
        "snapshot_at": headline["snapshot_at"].isoformat(),
        "in_orbit": list(headline.values())[1:5],
        "pairs_5km": headline["pairs_5km"],
        "types": ["PAY", "DEB", "R/B", "UNK"],
        "fields": list(feed[0]),
        "objects": [list(row.values()) for row in feed],
        "closest": [
            [
                utc.to_micros(row[time_column]) // 1000
                for time_column in ("screened_at", "tca")
            ]
            + [row[column] for column in approach_columns]
            for row in query_section(
                "named_close_approaches", "miss_km, norad_a, norad_b", limit=12
            )
        ],
    }
    assert_matches_document(results[world, name].result(), expected_document)
