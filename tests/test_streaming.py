"""Test that streaming jobs neither lose nor duplicate data after crashes or out-of-order input."""

from datetime import timedelta
from itertools import chain, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger import names
from skyledger.cli import main
from skyledger.operators.catalogue import (
    catalogue_changes,
    daily_catalogue,
    object_history,
)
from skyledger.operators.population import orbit_population
from skyledger.plans.change_log import read_current_rows
from skyledger.plans.incremental import update_history
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Draft, Warehouse
from skyledger.streaming import approaches, catalogue, elements, reentry
from skyledger.streaming.ingest import ingest_responses
from skyledger.streaming.jobs import DAILY_JOBS, STREAM_JOBS
from skyledger.streaming.replay import StreamReplay, run_until_complete
from tests.builders import (
    at,
    catalogue_table,
    day,
    element,
    element_table,
    json_payload,
    listing,
    response,
    response_table,
    state,
    state_table,
)
from tests.compare import values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def replay_in_batches(spark, build_table, *batches):
    df = build_table(spark, batches[0]).withColumn("turn", F.lit(0))
    for batch_index, batch in enumerate(batches[1:], start=1):
        df = df.union(build_table(spark, batch).withColumn("turn", F.lit(batch_index)))
    replay = StreamReplay(df.coalesce(1), F.col("turn"), len(batches))
    replay.stream = replay.stream.drop("turn")
    return replay


def run_with_crash_and_restart(monkeypatch, warehouse, job, replay, after_version):
    """Crash the job after a warehouse commit, before Spark checkpoints the batch, then restart it."""
    original_commit = Draft.commit

    def commit_and_crash(draft):
        version = original_commit(draft)
        if (version.root, version.number) == (warehouse.root, after_version):
            raise OSError("the machine is gone")
        return version

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Draft, "commit", commit_and_crash)
        run_until_complete(job, replay)
    run_until_complete(job, replay)


def test_late_row_from_earlier_snapshot_overwrites_stored_values(spark, warehouse):
    later = element(1, seen=at(2), bstar=2.0)
    earlier = element(1, seen=at(1), bstar=1.0)
    replay = replay_in_batches(spark, element_table, [later], [earlier, earlier])
    run_until_complete(elements.maintain_element_sets(replay.stream, warehouse), replay)
    stored_df = warehouse.current()[names.ELEMENT_SETS]
    assert values(stored_df, "bstar", "first_seen_at", "last_seen_at") == {
        (1.0, at(1), at(2))
    }


def test_alerts_are_not_duplicated_or_retracted_after_crash(
    spark, warehouse, monkeypatch
):
    first_batch = [element(1, at(0), at(2)), element(1, at(2), at(2), height_km=552.0)]
    late = element(1, at(1), at(3), height_km=600.0)
    newer = element(1, at(3), height_km=540.0)
    duplicate = first_batch[1] | {"snapshot_at": at(3)}
    replay = replay_in_batches(
        spark, element_table, first_batch, [late, newer, duplicate]
    )
    job = elements.raise_manoeuvre_alerts(replay.stream, warehouse)
    run_with_crash_and_restart(monkeypatch, warehouse, job, replay, after_version=1)
    alerts_df = warehouse.current()[elements.ALERTS_TABLE]
    assert values(alerts_df, "prev_epoch", "epoch", "alerted_at", "change_type") == {
        (at(0), at(2), at(2), "raise"),
        (at(2), at(3), at(3), "lower"),
    }


def test_day_split_across_batches_is_counted_once_after_crash(
    spark, warehouse, monkeypatch
):
    first_batch = [listing(1, at(0.2)), listing(2, at(0.2))]
    second_batch = [
        listing(3, at(0.2)),
        listing(1, at(0.7), object_type="DEB"),
        listing(1, at(1)),
    ]
    replay = replay_in_batches(spark, catalogue_table, first_batch, second_batch)
    job = catalogue.maintain_orbit_population(replay.stream, warehouse)
    run_with_crash_and_restart(monkeypatch, warehouse, job, replay, after_version=2)
    assert values(warehouse.current()[names.POPULATION]) == {
        (day(0), "PAY", "LEO", 2),
        (day(0), "DEB", "LEO", 1),
    }


def test_batch_from_new_checkpoint_is_not_skipped_as_duplicate(
    spark, warehouse, tmp_path
):
    for norad in (1, 2):
        replay = replay_in_batches(spark, catalogue_table, [listing(norad)])
        job = catalogue.maintain_latest_catalogue(replay.stream, warehouse)
        run_until_complete(
            job.option("checkpointLocation", str(tmp_path / f"checkpoint{norad}")),
            replay,
        )
    assert values(warehouse.current()[names.LATEST_CATALOGUE], "norad_cat_id") == {
        (1,),
        (2,),
    }


def test_stream_resumes_from_history_written_by_batch_job(spark, warehouse):
    rows = [
        listing(1, at(day_offset), owner=owner)
        for day_offset, owner in enumerate("ABBCD")
    ]
    with warehouse.transaction() as draft:
        update_history(draft, catalogue_table(spark, rows), today=day(2))
    replay = replay_in_batches(spark, catalogue_table, rows)
    run_until_complete(
        catalogue.maintain_object_history(replay.stream, warehouse), replay
    )
    history_df = read_current_rows(warehouse.current(), names.HISTORY)
    assert values(history_df, "owner", "valid_to") == {
        ("A", day(1)),
        ("B", day(3)),
        ("C", None),
    }


def test_late_snapshot_for_closed_day_is_backfilled(spark, tmp_path, caplog):
    object_types = ["PAY", "DEB", "PAY", "PAY", "R/B"]
    rows = [
        listing(1, at(i), object_type=object_type)
        for i, object_type in enumerate(object_types)
    ]
    lake = Lake(spark, tmp_path)
    for day_offsets in ((0, 2, 3), (1, 4)):
        snapshots_df = catalogue_table(spark, (rows[i] for i in day_offsets))
        lake.add_snapshots(element_table(spark, []), snapshots_df)
        for job_name in DAILY_JOBS:
            job = STREAM_JOBS[job_name](lake, lake.warehouse)
            job.trigger(availableNow=True).start().awaitTermination()
    version = lake.warehouse.current()
    daily_df = daily_catalogue(catalogue_table(spark, rows))
    history_df = read_current_rows(version, names.HISTORY)
    assert values(history_df) == values(object_history(catalogue_changes(daily_df)))
    assert values(version[names.POPULATION]) == values(orbit_population(daily_df))
    assert history_df.count() == 3 and f"from {day(1)}" in caplog.text


def test_history_writes_only_changed_rows_until_compaction(spark, warehouse, capsys):
    def make_snapshot(day_offset, num_changed):
        return [
            listing(n, at(day_offset), owner=f"{day_offset * (n < num_changed)}")
            for n in range(100)
        ]

    batches = [
        make_snapshot(0, 0) + make_snapshot(1, 3),
        make_snapshot(2, 3),
        make_snapshot(3, 100),
        make_snapshot(4, 100),
    ]
    replay = replay_in_batches(spark, catalogue_table, *batches)
    run_until_complete(
        catalogue.maintain_object_history(replay.stream, warehouse), replay
    )
    versions = [*map(warehouse.version, range(1, 5))]
    suffixes = ("base", "log")
    written_counts = [
        [
            current.written_since(previous, f"{names.HISTORY}_{suffix}").count()
            for suffix in suffixes
        ]
        for previous, current in pairwise(versions)
    ]
    assert written_counts == [[0, 3 + 3], [0, 3 + 3], [100 + 3 + 3 + 100, 0]]
    for num_batches, version in enumerate(versions, start=1):
        daily_df = daily_catalogue(
            catalogue_table(spark, chain(*batches[:num_batches]))
        )
        expected_df = object_history(catalogue_changes(daily_df))
        assert values(read_current_rows(version, names.HISTORY)) == values(expected_df)
    assert (
        main(["sql", warehouse.root.path, f"SELECT count(*) FROM {names.HISTORY}"]) == 0
    )
    assert "206" in capsys.readouterr().out


def test_day_stays_open_within_allowed_lateness(spark, warehouse):
    replay = replay_in_batches(
        spark,
        catalogue_table,
        [listing(1, at(day_offset)) for day_offset in (0, 1, 2.2)],
    )
    run_until_complete(
        catalogue.maintain_orbit_population(
            replay.stream, warehouse, timedelta(hours=6)
        ),
        replay,
    )
    assert values(warehouse.current()[names.POPULATION], "snapshot_date") == {(day(0),)}


def test_reentry_watch_adds_and_removes_objects_on_updates_from_either_stream(
    spark, warehouse
):
    low_orbits = [element(norad, height_km=200.0) for norad in (1, 2, 3, 4)]
    element_replay = replay_in_batches(
        spark, element_table, low_orbits, [element(1, at(1)), element(3, at(-1), at(1))]
    )
    stale_listing = listing(3, at(-1), decay_date=day(-1))
    updates = [listing(2, at(1), decay_date=day(1)), stale_listing, listing(4)]
    catalogue_replay = replay_in_batches(
        spark, catalogue_table, [listing(norad) for norad in (1, 2, 3)], updates
    )
    run_until_complete(
        reentry.maintain_reentry_watch(
            element_replay.stream, catalogue_replay.stream, warehouse
        ),
        element_replay,
        catalogue_replay,
    )
    assert values(warehouse.version(1)[names.REENTRY_WATCH], "norad_cat_id") == {
        (1,),
        (2,),
        (3,),
    }
    assert values(warehouse.current()[names.REENTRY_WATCH], "norad_cat_id") == {
        (3,),
        (4,),
    }


def test_close_approaches_apply_updates_and_retractions_and_exclude_failed_objects(
    spark, warehouse
):
    def make_pair(norad_a, step, distance_km, speed=-7.5, error=0):
        position_a = (7000.0, 0.0, 1e3 * norad_a)
        position_b = (7000.0 + distance_km, 0.0, 1e3 * norad_a)
        return [
            state(norad_a, step, position_a),
            state(norad_a + 1, step, position_b, (0.0, speed, 0.0), error),
        ]

    first_batch = [
        *make_pair(1, 0, 4.0),
        *make_pair(3, 0, 1.0),
        *make_pair(5, 0, 1.0, error=6),
        *make_pair(7, 0, 4.0, 7.5),
    ]
    second_batch = [
        *make_pair(1, 1, 2.0),
        *make_pair(3, 1, 4.0, 7.5),
        *make_pair(5, 1, 1.0),
        *make_pair(7, 1, 1.0),
    ]
    replay = replay_in_batches(spark, state_table, first_batch, second_batch)
    run_until_complete(
        approaches.maintain_close_approaches(replay.stream, warehouse), replay
    )
    assert values(approaches.read_current_approaches(warehouse)) == {
        (1, 2, at(seconds=20), 2.0, 15.0)
    }


def test_colocated_cluster_stores_no_pairs_and_retracts_approaches_of_new_member(
    spark, warehouse
):
    flyby_states = [
        state(norad, 0, (7001.0, 0.0, 0.0), (0.0, -7.5, 0.0)) for norad in (1, 2)
    ]
    cluster_before, cluster_after = (
        [state(norad, step) for norad in range(10, 210)] for step in (0, 1)
    )
    replay = replay_in_batches(
        spark, state_table, cluster_before + flyby_states, [*cluster_after, state(2, 1)]
    )
    run_until_complete(
        approaches.maintain_close_approaches(replay.stream, warehouse), replay
    )
    actual_pairs = values(
        approaches.read_current_approaches(warehouse), "norad_a", "norad_b"
    )
    assert actual_pairs == {(1, norad) for norad in range(10, 210)}
    assert (
        warehouse.current()
        .written_since(warehouse.version(1), "screened_pairs")
        .isEmpty()
    )


def test_ingest_deduplicates_responses_across_batches(spark, tmp_path):
    first, second = (
        response(json_payload(element(n)), fetched=at(hours=n)) for n in (1, 2)
    )
    replay = replay_in_batches(spark, response_table, [second], [first, second])
    lake = Lake(spark, tmp_path)
    run_until_complete(ingest_responses(replay.stream, lake), replay)
    assert values(lake.elements.read(), "norad_cat_id") == {(1,), (2,)}
    archived_df = lake.archives["gp"].read()
    assert values(archived_df, "content") == {(first["content"],), (second["content"],)}
