"""Tests for warehouse and snapshot store read consistency, even when writes fail or conflict."""

import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.plans.compaction import compact, compare_copies
from skyledger.sources.download_log import read_with_merged_schema
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Warehouse
from tests.builders import at, day, element, element_table
from tests.compare import records, values


@pytest.fixture
def warehouse(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "warehouse")
    with store.transaction() as draft:
        draft.replace("numbers", spark.range(6), part=F.col("id") % 3)
    return store


def ids(df):
    return sorted(row["id"] for row in records(df))


def delete_id_one(draft):
    folders = draft.folders_with("numbers", lambda df: df.filter("id = 1"))
    draft.rewrite("numbers", folders, draft.read("numbers", folders).filter("id != 1"))


def test_multi_table_transaction_is_atomic(spark, warehouse):
    with pytest.raises(KeyError), warehouse.transaction() as draft:
        draft.replace("numbers", draft["numbers"].filter("id < 2"))
        draft.replace("other", spark.range(1))
        assert ids(draft["numbers"]) == [0, 1]
        assert list(warehouse.current()) == ["numbers"]
        draft.replace("third", draft["missing"])
    assert (warehouse.current().number, ids(warehouse.current()["numbers"])) == (
        1,
        [*range(6)],
    )


def test_second_concurrent_commit_fails(spark, warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    first.state["winner"], second.state["winner"] = "first", "second"
    first.commit()
    with pytest.raises(Py4JJavaError, match="exists"):
        second.commit()
    assert warehouse.current().state == {"winner": "first"}


def test_rewrites_only_affected_partitions_and_retains_old_versions(warehouse):
    before = warehouse.current()
    with warehouse.transaction() as draft:
        delete_id_one(draft)
    with warehouse.transaction():
        pass
    assert warehouse.current().number == 2
    assert ids(draft["numbers"]) == [0, 2, 3, 4, 5]
    assert ids(draft.written_since(before, "numbers")) == [4]
    assert ids(warehouse.version(1)["numbers"]) == [*range(6)]
    assert warehouse.unused_folders(keep=2) == []
    assert [folder[-6:] for folder in warehouse.unused_folders(keep=1)] == ["part=1"]


def test_writer_deletes_only_its_own_expired_directories(spark, warehouse, tmp_path):
    writer = Warehouse(spark, warehouse.root.path, keep=2)
    for row_count in range(10):
        with writer.transaction() as draft:
            draft.replace("numbers", spark.range(row_count))
    assert len(list((tmp_path / "warehouse/tables/numbers").iterdir())) == 1 + 2
    assert [len(ids(writer.version(number)["numbers"])) for number in (1, 10, 11)] == [
        6,
        8,
        9,
    ]


def test_compacted_copy_overwrites_destination_and_is_relocatable(
    spark, warehouse, tmp_path
):
    with warehouse.transaction() as draft:
        draft.replace("nothing", spark.range(0), part=F.col("id") % 3)
    with Warehouse(spark, tmp_path / "copy").transaction() as destination_draft:
        destination_draft.replace("obsolete", spark.range(1))
    compacted = compact(spark, warehouse.root.path, str(tmp_path / "copy"))
    report = {
        row["table_name"]: row for row in records(compare_copies(draft, compacted))
    }
    assert [report["numbers"][name] for name in ("row_count", "rows_differing")] == [
        6,
        0,
    ]
    assert report["numbers"]["files_after"] == 1 < report["numbers"]["files_before"]
    assert report["nothing"]["row_count"] == 0

    moved = Warehouse(
        spark, shutil.copytree(tmp_path / "copy", tmp_path / "a release")
    ).current()
    assert list(moved) == ["nothing", "numbers"]
    assert all("release" in file for file in moved["numbers"].inputFiles())
    assert ids(moved.sql("SELECT * FROM numbers WHERE id > :least", least=3)) == [4, 5]


def test_compaction_copies_large_partitions_once_without_merging(
    spark, warehouse, tmp_path
):
    def run_compaction():
        return compact(spark, warehouse.root.path, str(tmp_path / "copy"), file_bytes=1)

    first = run_compaction()
    with warehouse.transaction() as draft:
        delete_id_one(draft)
    second = run_compaction()
    assert ids(second["numbers"]) == [0, 2, 3, 4, 5]
    assert ids(second.written_since(first, "numbers")) == [4]
    assert len(second.folders("numbers")) == 3


def test_query_on_wrong_path_does_not_use_views_from_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.current().register()
    with pytest.raises(LookupError, match="nothing is published"):
        Warehouse(spark, tmp_path / "typo").current().sql("SELECT * FROM numbers")


def test_differences_between_copies_are_counted(spark, warehouse):
    before = warehouse.current()
    with warehouse.transaction() as draft:
        draft.replace("numbers", spark.range(5).union(spark.range(2)))
    assert values(compare_copies(before, draft), "row_count", "rows_differing") == {
        (7, 3)
    }


def test_snapshot_append_is_atomic_and_idempotent(spark, tmp_path):
    store = Lake(spark, tmp_path).elements
    first_df = element_table(spark, [element(1), element(1), element(2)])
    second_df = element_table(spark, [element(3, at(1)), element(4, at(1))])
    store.append(first_df)
    failing_df = second_df.repartition(2).filter(
        "assert_true(norad_cat_id + rand() < 4) IS NULL"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.append(failing_df, [day(1)])
    assert store.read().count() == 3
    store.append(first_df.withColumn("bstar", F.lit(9.0)).union(second_df))
    counts_df = (
        store.read().groupBy("norad_cat_id", "bstar", "snapshot_date", "batch").count()
    )
    assert values(counts_df) == {
        (1, 0.0, day(0), 1, 2),
        (2, 0.0, day(0), 1, 1),
        (3, 0.0, day(1), 1, 1),
        (4, 0.0, day(1), 1, 1),
    }
    assert all(
        "2026-03-02" in file for file in store.read([day(1), day(9)]).inputFiles()
    )
    assert not list(tmp_path.rglob("_staging*"))


def test_read_recent_returns_latest_downloads_regardless_of_age(spark, tmp_path):
    store = Lake(spark, tmp_path).elements
    assert store.read_recent(1).isEmpty()
    store.append(element_table(spark, [element(1, at(0)), element(2, at(30))]))
    assert [store.read_recent(num_downloads).count() for num_downloads in (1, 2)] == [
        1,
        2,
    ]


def test_schema_merge_matches_columns_by_name(spark, tmp_path):
    spark.sql("SELECT 1 AS a, 2 AS b").write.parquet(
        str(tmp_path / "snapshot_date=2026-03-01")
    )
    spark.sql("SELECT 3 AS c, 4 AS a").write.parquet(
        str(tmp_path / "snapshot_date=2026-03-02")
    )
    actual = values(
        read_with_merged_schema(spark, str(tmp_path)), "snapshot_date", "a", "b", "c"
    )
    assert actual == {(day(0), 1, 2, None), (day(1), 4, None, 3)}
