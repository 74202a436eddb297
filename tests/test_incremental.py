"""Test that incremental loads match a full rebuild regardless of snapshot arrival order."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators import catalogue, manoeuvres
from skyledger.operators.elements import SEEN_AT_COLUMNS, element_sets
from skyledger.operators.frames import get_max_timestamp
from skyledger.operators.manoeuvres import Thresholds
from skyledger.plans import build, compaction, incremental
from skyledger.plans.compaction import compact
from skyledger.queries.warehouses import TABLES_SQL
from skyledger.sources import tables
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import at, catalogue_table, day, element, element_table, listing
from tests.compare import query_duckdb, assert_same_rows, records, values


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"), seed=11)


@pytest.fixture(scope="module")
def lake(spark, folder, tmp_path_factory):
    """Load a lake in two runs: the first ends mid-day, the second includes late-arriving data."""
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    snapshot_dfs = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    snapshot_at = F.col("snapshot_at")
    for batch_filter in (
        (snapshot_at < at(6.1)) & ~snapshot_at.between(at(1), at(1.9)),
        F.lit(True),
    ):
        lake.add_snapshots(*(df.filter(batch_filter) for df in snapshot_dfs))
        with lake.warehouse.transaction() as draft:
            assert build.update_tables(
                draft, lake.elements.read(), lake.catalogue.read()
            )
    return lake


@pytest.mark.parametrize("name", names.LOADED_TABLES + names.DERIVED_TABLES)
def test_each_table_matches_full_rebuild(lake, folder, name):
    assert_same_rows(
        records(lake.warehouse.current()[name]), query_duckdb(folder, TABLES_SQL[name])
    )


def test_run_without_new_data_writes_nothing(lake):
    with lake.warehouse.transaction() as draft:
        assert not build.update_tables(
            draft, lake.elements.read(), lake.catalogue.read()
        )
    assert lake.warehouse.current().number == 2


def test_missing_table_is_rebuilt_from_all_snapshots(lake):
    draft = lake.warehouse.draft()
    draft.tables[names.POPULATION]["folders"] = ["tables/lost"]
    assert build.load(draft, lake.elements.read(), lake.catalogue.read())
    assert values(draft[names.POPULATION]) == values(
        lake.warehouse.current()[names.POPULATION]
    )


def test_upserting_old_element_set_rewrites_only_its_folder_once(
    adaptive_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "_FOLDER_ROWS", 20)
    monkeypatch.setattr(compaction, "_SMALL_FOLDERS", 10)
    spark, table = adaptive_spark, names.ELEMENT_SETS
    warehouse = Warehouse(spark, tmp_path / "stored")
    initial_rows = (
        element(norad, at(days)) for norad in range(20) for days in range(0, 100, 10)
    )
    with warehouse.transaction() as initial_draft:
        incremental.upsert_element_sets(
            initial_draft, element_table(spark, initial_rows)
        )
    assert initial_draft.files(table).count() == 10
    redelivered_df = element_table(spark, [element(1, at(30), at(90.5), bstar=1.0)])
    for expected_rows_written in (20 + 20, 20 + 1):
        previous_version = warehouse.current()
        with warehouse.transaction() as draft:
            incremental.upsert_element_sets(draft, redelivered_df)
        assert (
            draft.written_since(previous_version, table).count()
            == expected_rows_written
        )
    parquet_df = spark.read.parquet(*draft[table].inputFiles())
    updated_df = parquet_df.filter("first_seen_at < last_seen_at")
    assert values(updated_df, "norad_cat_id", "bstar", *SEEN_AT_COLUMNS) == {
        (1, 0, at(30), at(90.5))
    }
    compacted = compact(spark, warehouse.root.path, str(tmp_path / "copy"))
    assert parquet_df.count() == 200 and values(compacted[table]) == values(parquet_df)


def test_repeated_upserts_keep_folder_count_bounded(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, keep=1)
    all_rows = []
    for day_offset in range(30):
        # Every seventh download redelivers an old element set.
        epochs = {day_offset, day_offset if day_offset % 7 else day_offset // 2}
        batch_rows = [element(1, at(epoch), at(day_offset)) for epoch in epochs]
        with warehouse.transaction() as draft:
            incremental.upsert_element_sets(draft, element_table(spark, batch_rows))
        all_rows += batch_rows
        assert len(draft.folders(names.ELEMENT_SETS)) <= 3
    assert values(draft[names.ELEMENT_SETS]) == values(
        element_sets(element_table(spark, all_rows))
    )
    assert warehouse.left_behind(keep=1) == (0, 0)


def test_load_selects_only_days_with_new_data_or_incomplete_catalogues(lake):
    before, after = (
        build.get_days_to_load(lake.warehouse.version(version), lake)
        for version in (1, 2)
    )
    assert (before["gp"][:2], before["satcat"][:2]) == (
        [day(1), day(6)],
        [day(1), day(2)],
    )
    assert after == {"gp": [], "satcat": [day(17)]}


@pytest.mark.parametrize("since", [0, 2, 6, 11, 17])
def test_merging_versions_from_any_day_matches_full_history(spark, folder, since):
    snapshots_df = tables.read_catalogue_snapshots(spark, folder)
    on_time_df = snapshots_df.filter(
        ~F.col("snapshot_at").between(at(since), at(since + 0.9))
    )
    history_df = catalogue.history_from_snapshots(on_time_df, day(16))
    changes_df = catalogue.catalogue_changes(
        catalogue.daily_catalogue(snapshots_df, day(18))
    )
    start_date = min(day(since), day(16))
    new_changes_df = changes_df.filter(F.col("snapshot_date") >= start_date)
    affected_df = catalogue.affected_versions(history_df, new_changes_df, start_date)
    merged_rows = values(history_df) - values(affected_df)
    merged_rows |= values(
        catalogue.rebuild_affected_versions(affected_df, new_changes_df, start_date)
    )
    assert merged_rows == values(catalogue.object_history(changes_df))


def test_upsert_cost_scales_with_batch_size(
    spark, sample_tables, tmp_path, monkeypatch
):
    snapshots_df = tables.read_element_snapshots(spark, sample_tables)
    warehouse = Warehouse(spark, tmp_path)
    is_new = F.col("snapshot_at") > get_max_timestamp(snapshots_df) - timedelta(hours=6)
    original_with_deltas = manoeuvres.with_deltas
    input_counts = []
    versions = []

    def with_deltas_spy(element_sets_df):
        input_counts.append(element_sets_df.count())
        return original_with_deltas(element_sets_df)

    monkeypatch.setattr(manoeuvres, "with_deltas", with_deltas_spy)
    for batch_df in (snapshots_df.filter(~is_new), snapshots_df.filter(is_new)):
        with warehouse.transaction() as draft:
            incremental.upsert_element_sets(draft, batch_df)
            incremental.rebuild_orbit_changes(draft, Thresholds())
        versions.append(draft)
    assert not batch_df.filter("epoch < snapshot_at - INTERVAL 14 DAYS").isEmpty()
    rows_written = draft.written_since(versions[0], names.ELEMENT_SETS).count()
    assert (
        max(rows_written, input_counts[1]) < 5 * batch_df.count() < input_counts[0] / 3
    )
    for name in (names.ELEMENT_SETS, names.ORBIT_CHANGES):
        assert_same_rows(
            records(draft[name]), query_duckdb(sample_tables, TABLES_SQL[name])
        )


def test_manoeuvres_are_recomputed_around_late_data_and_fully_on_threshold_change(
    spark, tmp_path
):
    draft = Warehouse(spark, tmp_path).draft()

    def load_batch(heights_by_day, thresholds=Thresholds()):
        rows = (
            element(1, at(day_offset), height_km=height)
            for day_offset, height in heights_by_day.items()
        )
        incremental.upsert_element_sets(draft, element_table(spark, rows))
        incremental.rebuild_orbit_changes(draft, thresholds)
        return values(draft[names.ORBIT_CHANGES], "prev_epoch", "epoch")

    assert load_batch({0: 500, 1: 501, 20: 501, 23: 503}) == {
        (at(0), at(1)),
        (at(20), at(23)),
    }
    assert load_batch({22: 503}) == {(at(0), at(1)), (at(20), at(22))}
    assert load_batch({}, Thresholds(raise_km=1.5)) == {(at(20), at(22))}


def test_appending_changes_does_not_require_earlier_snapshots(spark, tmp_path):
    draft = Warehouse(spark, tmp_path).draft()
    first_batch_df = catalogue_table(spark, [listing(1), listing(2)])
    second_batch_df = catalogue_table(
        spark, [listing(1, at(9)), listing(2, at(9), owner="NEW")]
    )
    incremental.append_catalogue_changes(draft, first_batch_df, day(1))
    incremental.append_catalogue_changes(draft, second_batch_df, day(10))
    changes = values(draft[names.CATALOGUE_CHANGES], "norad_cat_id", "snapshot_date")
    assert changes == {(1, day(0)), (2, day(0)), (2, day(9))}


def test_late_download_renumbers_versions_and_backfill_is_idempotent(spark, tmp_path):
    draft = Warehouse(spark, tmp_path).draft()
    rows = [
        listing(1, at(day_offset), owner=owner)
        for day_offset, owner in enumerate("ABAC")
    ]
    incremental.update_history(
        draft, catalogue_table(spark, [rows[0], *rows[2:]]), day(9)
    )
    assert values(draft[names.HISTORY], "version", "owner") == {(1, "A"), (2, "C")}
    for _ in range(2):
        incremental.update_history(
            draft, catalogue_table(spark, rows), day(9), late_since=day(1)
        )
        assert values(draft[names.HISTORY], "version", "owner") == {
            *enumerate("ABAC", start=1)
        }
