"""Tests for publishing releases and restoring from them alone. All downloads are synthetic."""

import shutil

import pytest

from skyledger import names
from skyledger.cli import main
from skyledger.plans import refresh, releases
from skyledger.queries.warehouses import TABLES_SQL
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Version
from tests.builders import (
    at,
    catalogue_table,
    day,
    element,
    element_table,
    listing,
    write_tables,
)
from tests.compare import query_duckdb, assert_same_rows, records, values
from tests.test_download_log import inject_rename_failure

ELEMENT_ROWS = [
    element(1, at(offset), height_km=500 + 2 * offset) for offset in range(5)
]
CATALOGUE_ROWS = [
    listing(1, at(offset), owner=owner) for offset, owner in enumerate("ABACD")
]


def land_snapshots(lake, *day_offsets):
    gp_rows, satcat_rows = (
        [rows[i] for i in day_offsets] for rows in (ELEMENT_ROWS, CATALOGUE_ROWS)
    )
    lake.add_snapshots(
        element_table(lake.spark, gp_rows), catalogue_table(lake.spark, satcat_rows)
    )


def run_reconcile(lake):
    return refresh.reconcile(lake.spark, lake.root.path, lake.warehouse.root.path)


def assert_matches_full_rebuild(version, data_dir, *day_offsets):
    gp_rows, satcat_rows = (
        [rows[i] for i in day_offsets] for rows in (ELEMENT_ROWS, CATALOGUE_ROWS)
    )
    write_tables(data_dir, gp_snapshots=gp_rows, satcat_snapshots=satcat_rows)
    for name in names.LOADED_TABLES + names.DERIVED_TABLES:
        assert_same_rows(
            records(version[name]), query_duckdb(data_dir, TABLES_SQL[name])
        )


def contents(directory):
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish days 0, 2 and 3 with a warehouse, then day 4. Day 1 has not arrived yet."""
    root = tmp_path_factory.mktemp("origin")
    lake = Lake(spark, root / "data")
    land_snapshots(lake, 0, 2, 3)
    releases.publish(
        lake, str(root / "releases"), [day(0), day(2), day(3)], run_reconcile(lake)
    )
    land_snapshots(lake, 4)
    assert main(["release", lake.root.path, str(root / "releases")]) == 0
    return root


@pytest.fixture
def root(published, tmp_path):
    return shutil.copytree(published, tmp_path / "elsewhere")


def test_partial_restore_skips_releases_older_than_the_warehouse(spark, root):
    for old_file in root.glob(f"releases/{day(2)}*/gp/*"):
        old_file.unlink()
    lake = Lake(spark, root / "new")
    releases_before = contents(root / "releases")
    assert releases.restore(str(root / "releases"), lake).day == day(3)
    assert_matches_full_rebuild(run_reconcile(lake), root, 0, 2, 3, 4)
    restored = contents(root / "new")
    assert main(["restore", str(root / "releases"), lake.root.path]) == 0
    assert (contents(root / "new"), contents(root / "releases")) == (
        restored,
        releases_before,
    )
    assert values(lake.elements.read(), "snapshot_date") == {(day(3),), (day(4),)}
    with pytest.raises(ValueError, match="hold 3 rows of gp, but list 4"):
        releases.restore(str(root / "releases"), lake, full=True)


def test_reprocessing_earlier_days_requires_full_restore(spark, root):
    lake = Lake(spark, root / "new")
    releases.restore(str(root / "releases"), lake)
    land_snapshots(lake, 1)
    with pytest.raises(LookupError, match="restore in full"):
        run_reconcile(lake)
    with pytest.raises(LookupError, match="restore in full"):
        releases.publish(lake, str(root / "releases"), [day(0)])
    assert releases.restore(str(root / "releases"), lake, full=True) is None
    assert_matches_full_rebuild(run_reconcile(lake), root, *range(5))


def test_restore_includes_late_day_published_after_the_warehouse(
    spark, root, monkeypatch
):
    source_lake = Lake(spark, root / "data")
    days = list(map(day, range(5)))
    land_snapshots(source_lake, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is gone"):
        inject_rename_failure(patch, f"releases/{day(1)}")
        releases.publish(source_lake, str(root / "releases"), days)
    assert len(list((root / "releases").iterdir())) == 4
    assert releases.publish(source_lake, str(root / "releases"), days) == [day(1)]
    assert releases.publish(source_lake, str(root / "releases"), days) == []
    lake = Lake(spark, root / "new")
    assert releases.restore(str(root / "releases"), lake).day == day(3)
    assert min(lake.catalogue.last_batches()) == day(1)
    assert_matches_full_rebuild(run_reconcile(lake), root, *range(5))


def test_restore_skips_warehouse_with_missing_tables(spark, root):
    source_lake = Lake(spark, root / "data")
    lake = Lake(spark, root / "new")
    complete = source_lake.warehouse.current()
    with pytest.raises(ValueError, match="can't be released"):
        releases.publish(source_lake, str(root / "releases"), [day(2)], complete)
    incomplete = Version(
        complete.root, tables={names.OWNERS: complete.tables[names.OWNERS]}
    )
    releases.publish(source_lake, str(root / "releases"), [day(4)], incomplete)
    assert releases.restore(str(root / "releases"), lake) is None
    assert (lake.snapshot_rows().count(), len(lake.warehouse.current())) == (8, 0)


def test_daily_runs_ingest_out_of_order_days(spark, tmp_path, capsys):
    lake = Lake(spark, tmp_path / "data")
    for day_offsets in ((0, 2), (1, 3)):
        land_snapshots(lake, *day_offsets)
        args = [
            "daily",
            lake.root.path,
            lake.warehouse.root.path,
            "--days",
            "2",
            "--keep",
            "1",
        ]
        assert main(args) == 0
    assert_matches_full_rebuild(lake.warehouse.current(), tmp_path, *range(4))
    unused = lake.warehouse.left_behind(keep=1)
    assert f"{unused.bytes} bytes in {unused.files} files" in capsys.readouterr().out
