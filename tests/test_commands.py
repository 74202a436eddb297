"""End-to-end CLI tests on a data directory built from two days of synthetic downloads."""

import json
from types import SimpleNamespace

import pytest

from skyledger import names, schemas
from skyledger.cli import main
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    NOT_MODIFIED_BODY,
    at,
    csv_payload,
    day,
    element,
    json_payload,
    listing,
    response,
    write_rows,
)
from tests.compare import records, values

CLI_OPTIONS = ("--hours", "0.2", "--threshold-km", "25", "--min-catalogue-rows", "3")


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Build a lake where, on day two, a station rises 2 km, passes a polar orbiter, and debris decays."""
    root = tmp_path_factory.mktemp("story")
    station = dict(object_name="STATION", inclination=0.0001)
    catalogue_rows = [
        listing(1, object_name="STATION"),
        listing(2, owner=None),
        listing(3, object_type="DEB"),
    ]
    first_day_paths = (
        write_rows(
            root / "gp",
            schemas.ELEMENT_SNAPSHOTS,
            [element(1, height_km=548, **station)],
        ),
        write_rows(root / "satcat", schemas.CATALOGUE_SNAPSHOTS, catalogue_rows),
    )
    catalogue_rows[2]["decay_date"] = day(1)
    orbits = json_payload(
        element(1, at(1), **station), element(2, at(1), inclination=90.0)
    )
    second_day_responses = [
        response(orbits, fetched=at(1)),
        response(NOT_MODIFIED_BODY, "debris", at(1), status=403),
        response(csv_payload(*catalogue_rows), "satcat", at(1), "satcat"),
    ]
    responses = write_rows(root / "responses", schemas.RESPONSES, second_day_responses)
    data = root / "data"
    refresh_args = ("refresh", data, "--today", day(2), *CLI_OPTIONS, "--responses")
    assert run("adopt", data, *first_day_paths) == 0
    assert run(*refresh_args, responses) == 0
    lake = Lake(spark, data)
    return SimpleNamespace(
        lake=lake,
        data=data,
        published=data / "published",
        refresh=refresh_args,
        responses=responses,
    )


def test_refresh_publishes_expected_tables(story):
    tables = story.lake.published.current()
    changes = tables[names.ORBIT_CHANGES]
    reentries = tables[names.REENTRIES]
    assert values(changes, "object_name", "change_type") == {("STATION", "raise")}
    assert values(
        tables[names.HISTORY].filter("norad_cat_id = 3"), "valid_from", "valid_to"
    ) == {
        (day(0), day(1)),
        (day(1), None),
    }
    assert values(reentries, "reported_on", "known_before_tracking") == {
        (day(1), False)
    }
    assert values(tables[names.NAMED_APPROACHES], "object_a", "norad_b") == {
        ("STATION", 2)
    }
    assert values(tables[names.CHECK_RESULTS], "count_if(passed)") == {(26,)}
    assert tables.state["screening"]["objects_screened"] == 2


def test_refresh_is_idempotent(story):
    files_before = sorted(story.data.rglob("*"))
    assert run(*story.refresh, story.responses) == 0
    assert sorted(story.data.rglob("*")) == files_before


def test_export_writes_orbits_and_stats_json(story, tmp_path):
    assert run("export", story.published, tmp_path) == 0
    orbits = json.loads((tmp_path / "orbits.json").read_text())
    assert orbits["snapshot"] == "2026-03-02"
    assert orbits["snapshot_at"] == "2026-03-02T00:00:00+00:00"
    assert (orbits["in_orbit"], orbits["pairs_5km"]) == ([2, 2, 0, 0], 1)
    feed = [dict(zip(orbits["fields"], row, strict=True)) for row in orbits["objects"]]
    assert [(row["norad"], row["epoch_ms"], row["owner"]) for row in feed] == [
        (1, at(1).timestamp() * 1000, "AAA"),
        (2, at(1).timestamp() * 1000, None),
    ]
    assert orbits["closest"][0][4:] == [1, "STATION", 2, "OBJECT 2"]

    stats = json.loads((tmp_path / "stats.json").read_text())
    assert stats["close_approaches"][0]["owner_b"] is None
    assert stats["orbit_changes"]["by_type"] == {"raise": 1}
    assert [change["delta_km"] for change in stats["orbit_changes"]["largest"]] == [2.0]
    assert [(row["norad"], row["decay_date"]) for row in stats["reentries"]] == [
        (3, "2026-03-02")
    ]
    assert stats["reentry_watch"] == []
    assert stats["launches_by_year"] == [
        dict(year=2020, launches=1, payloads=2, starlink_payloads=0)
    ]
    assert [row["owner"] for row in stats["owners"]] == ["AAA", None]


def test_feed_writes_json_lines(spark, story, tmp_path):
    assert run("feed", story.published, tmp_path / "feed") == 0
    feed = spark.read.json(str(tmp_path / "feed"))
    assert values(feed, "norad", "type", "owner") == {(1, 0, "AAA"), (2, 0, None)}


def test_runs_ad_hoc_sql_and_named_queries(spark, story, tiny_tables, tmp_path, capsys):
    assert run("sql", story.published, "SELECT object_name FROM fct_orbit_changes") == 0
    assert "STATION" in capsys.readouterr().out
    assert run("query", "top_owners", tiny_tables, "--out", tmp_path / "owners") == 0
    assert spark.read.parquet(str(tmp_path / "owners")).count() == 10


def test_ephemeris_writes_states_to_parquet(spark, story, tmp_path):
    assert (
        run(
            "ephemeris",
            story.published,
            tmp_path / "states",
            "--hours",
            1,
            "--step-s",
            60,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "states")).count() == 2 * 61


def test_replay_compact_and_unused_commands(spark, story, tmp_path, capsys):
    assert run("replay", story.data, tmp_path) == 0
    lake = Lake(spark, tmp_path)
    with lake.warehouse.transaction() as draft:
        draft.replace("replayed", lake.snapshot_rows())
    assert run("compact", tmp_path / "warehouse", tmp_path / "warehouse") == 0
    assert lake.warehouse.current()["replayed"].count() == 2 + 3
    capsys.readouterr()
    assert run("unused", tmp_path / "warehouse", "--keep", 1) == 0
    assert (
        capsys.readouterr().out.strip().endswith(draft.tables["replayed"]["folders"][0])
    )


def test_refresh_resumes_after_restoring_releases_to_new_directory(story, tmp_path):
    assert run("release", story.data, tmp_path / "releases") == 0
    assert run("restore", tmp_path / "releases", tmp_path / "new") == 0
    assert run("refresh", tmp_path / "new", "--today", day(2), *CLI_OPTIONS) == 0
    restored = Lake(story.lake.spark, tmp_path / "new")
    original = story.lake.published.current()
    assert list(restored.catalogue.last_batches()) == [day(1)]
    for name in names.TABLES:
        assert values(restored.published.current()[name]) == values(original[name])


def test_stream_reads_snapshot_store(spark, story, tmp_path):
    assert run("stream", "latest_catalogue", story.data, tmp_path) == 0
    streamed = Warehouse(spark, tmp_path).current()[names.LATEST_CATALOGUE]
    assert values(streamed) == values(
        story.lake.warehouse.current()[names.LATEST_CATALOGUE]
    )


def test_failed_check_retains_snapshots_and_blocks_publishing(spark, tmp_path):
    response_rows = [
        response(json_payload(element(1, inclination=200.0))),
        response(csv_payload(*map(listing, range(3))), "satcat", source="satcat"),
    ]
    responses = write_rows(tmp_path / "responses", schemas.RESPONSES, response_rows)
    assert run("refresh", tmp_path, *CLI_OPTIONS, "--responses", responses) == 1
    lake = Lake(spark, tmp_path)
    failed = lake.warehouse.current()[names.CHECK_RESULTS].filter("NOT passed")
    assert values(failed, "target") == {("fct_element_sets.inclination",)}
    assert (lake.elements.read().count(), lake.published.current().number) == (1, 0)
    assert records(lake.warehouse.current()[names.APPROACHES]) == []


def test_multi_volume_catalogue_publishes_only_when_complete(spark, tmp_path, caplog):
    def write_volumes(day_offset, norad_ids):
        response_rows = (
            response(
                csv_payload(listing(n)),
                f"volume{n}",
                at(day_offset, minutes=n),
                "satcat",
            )
            for n in norad_ids
        )
        return write_rows(
            tmp_path / f"day{day_offset}", schemas.RESPONSES, response_rows
        )

    check_options = ("--min-catalogue-rows", 3, "--catalogue-in-volumes")
    assert (
        run(
            "refresh",
            tmp_path,
            *check_options,
            "--responses",
            write_volumes(0, (1, 2, 3)),
        )
        == 0
    )
    assert Lake(spark, tmp_path).published.current().number == 1
    assert run("ingest", tmp_path, write_volumes(1, (1, 3))) == 0
    assert run("check", tmp_path, *check_options) == 1
    assert "'row_count': 2" in caplog.text
