"""Test snapshot store read cost as it grows, and compaction with failures and late-arriving data."""

import shutil
from unittest import mock

import pytest

from skyledger.cli import main
from skyledger.plans.compaction import compact_snapshots
from skyledger.queries.downloads import COMPACTED_DAYS_SQL
from skyledger.sources.lake import Lake
from skyledger.sources.locations import Location
from tests.builders import at, day, element, element_table
from tests.compare import query_duckdb, assert_same_rows, records, values

TIMES = [at(days, hours=hour) for days in (0, 1, 9) for hour in (1, 7)]
ROWS = [element(norad, time) for time in TIMES for norad in (1, 1, 2)]
LATE_ROW = element(3, at(0, hours=3))


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, tmp_path / "a lake")
    lake.elements.append(element_table(spark, ROWS), singly=True)
    return lake


def assert_store_rows_equal(store, expected):
    """Assert that both the store's reader and a plain Parquet read return the expected rows."""
    for df in (store.read(), store.location.spark.read.parquet(store.location.path)):
        assert_same_rows(records(df.drop("snapshot_date", "batch")), expected)


def inject_rename_failure(monkeypatch, path_fragment):
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if path_fragment in target.path:
            raise OSError("the machine is gone")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)


def test_partition_read_cost_is_independent_of_store_size(spark, lake, tmp_path, alone):
    def measure_read_cost():
        spy_options = dict(autospec=True, side_effect=Location.matching)
        with mock.patch.object(Location, "matching", **spy_options) as spy:
            df = lake.elements.read([day(1)])
        return (
            [call.args[1] for call in spy.mock_calls],
            sorted(df.inputFiles()),
            df.count(),
        )

    baseline = measure_read_cost()
    root = tmp_path / "a lake/bronze/gp"
    for i in range(1000):
        batch_dir = root / f"snapshot_date={day(10 + i // 4)}/batch={1 + i % 4}"
        batch_dir.mkdir(parents=True)
        # Deliberately invalid Parquet, so any attempt to read it fails.
        (batch_dir / "part-0.parquet").write_text("unreadable")
    assert measure_read_cost() == baseline and baseline[2] == 6
    assert set(baseline[0]) == {f"{{snapshot_date={day(1)}/batch=*}}"}
    lake.elements.append(element_table(spark, [LATE_ROW]))
    assert lake.elements.last_batches([day(0), day(10)]) == {day(0): 3, day(10): 4}


def test_retry_completes_append_interrupted_between_partitions(
    spark, lake, monkeypatch
):
    new_rows = [LATE_ROW, element(4, at(1, hours=3))]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is gone"):
        inject_rename_failure(patch, f"{day(1)}/batch=3")
        lake.elements.append(element_table(spark, new_rows))
    assert_store_rows_equal(lake.elements, [*ROWS, LATE_ROW])
    lake.elements.append(element_table(spark, new_rows))
    assert_store_rows_equal(lake.elements, ROWS + new_rows)


def test_compaction_recovers_from_failure_and_allows_late_data(
    spark, lake, monkeypatch
):
    store = lake.elements
    recent_files = lake.elements.read([day(9)]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is gone"):
        inject_rename_failure(patch, str(day(1)))
        store.compact()
    assert_store_rows_equal(store, ROWS)
    compacted_files = store.read([day(0)]).inputFiles()
    assert values(compact_snapshots(lake).drop("source")) == {
        (day(0), True, 1, 1),
        (day(1), True, 2, 1),
        (day(9), False, 2, 2),
    }
    assert {*store.read([day(0), day(9)]).inputFiles()} == {
        *compacted_files,
        *recent_files,
    }

    store.append(element_table(spark, [*ROWS, LATE_ROW]))
    assert_store_rows_equal(store, [*ROWS, LATE_ROW])
    assert store.compact() == [day(0), day(1)] and store.usage()[day(0)].files == 1
    assert_store_rows_equal(store, [*ROWS, LATE_ROW])


def test_deleting_unused_folders_causes_no_data_loss(
    spark, lake, tmp_path, capsys, alone
):
    def run_stream(name):
        writer = lake.elements.read_stream().writeStream.trigger(availableNow=True)
        query = writer.start(
            str(tmp_path / name), checkpointLocation=str(tmp_path / f"{name} state")
        )
        query.awaitTermination()
        return records(spark.read.parquet(str(tmp_path / name)))

    assert_same_rows(run_stream("running"), ROWS)
    assert main(["compact-snapshots", lake.root.path]) == 0
    assert "in 4 files" in capsys.readouterr().out
    assert_same_rows(run_stream("running"), ROWS)

    assert main(["unused", lake.root.path]) == 0
    for folder in capsys.readouterr().out.splitlines():
        shutil.rmtree(folder)
    lake.elements.append(element_table(spark, [*ROWS, LATE_ROW]))
    assert (
        lake.elements.read().count() == len(ROWS) + 1 and not lake.elements.superseded()
    )
    for name in ("running", "new"):
        assert_same_rows(run_stream(name), [*ROWS, LATE_ROW])


@pytest.mark.parametrize("world", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", ["compact_snapshot_store"])
def test_old_partitions_compact_to_one_file_without_losing_rows(
    results, folders, world, name
):
    actual = [dict(row) for row in results[world, name].result()]
    for row in actual:
        before = row.pop("files_before")
        after = row.pop("files_after")
        assert before >= row["downloads"] and after == (
            1 if row["compacted"] else before
        )
    assert_same_rows(actual, query_duckdb(folders[world], COMPACTED_DAYS_SQL))
