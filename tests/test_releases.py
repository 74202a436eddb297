"""Tests for the change feed, warehouse comparison, version retention and archive imports."""

import gzip
from datetime import timedelta

import pytest

from skyledger import names
from skyledger.cli import main
from skyledger.operators import elements, manoeuvres
from skyledger.plans import archive, change_feed, change_log, comparison
from skyledger.queries import objects, quality, warehouses
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    at,
    csv_payload,
    element,
    element_table,
    json_payload,
    listing,
)
from tests.compare import query_duckdb, assert_same_rows, records, values


def query_as_of(data_dir, sql, as_of_date):
    """Run SQL on the snapshots up to and including `as_of_date`, treating that date as today."""
    date_filter = f"WHERE snapshot_at::DATE <= DATE '{as_of_date}'"
    return query_duckdb(
        data_dir,
        f"""WITH one AS (FROM gp_snapshots {date_filter}), other AS (FROM satcat_snapshots {date_filter})
        FROM (WITH gp_snapshots AS (FROM one), satcat_snapshots AS (FROM other)
              FROM ({sql.replace(objects.TODAY_SQL, f"DATE '{as_of_date}'")}))""",
    )


def last_day(data_dir, table):
    return query_duckdb(data_dir, f"SELECT max(snapshot_at)::DATE AS day FROM {table}")[
        0
    ]["day"]


class FailingCommitWarehouse(Warehouse):
    def draft(self):
        draft = super().draft()
        draft.commit = lambda: 1 / 0
        return draft


def test_late_element_set_retracts_manoeuvre_exactly_once_after_failed_commit(
    spark, tmp_path
):
    initial = [
        element(1),
        element(1, at(2), height_km=550.8),
        *map(element, range(2, 50)),
    ]
    late = [element(1, at(1), at(3), height_km=550.4), *[element(2, seen=at(3))] * 2]
    warehouse = Warehouse(spark, tmp_path)
    change_feed.apply_snapshots(warehouse, 0, element_table(spark, initial))
    with pytest.raises(ZeroDivisionError):
        change_feed.apply_snapshots(
            FailingCommitWarehouse(spark, tmp_path), 1, element_table(spark, late)
        )
    for _ in range(2):
        change_feed.apply_snapshots(warehouse, 1, element_table(spark, late))
    change_feed.fold(warehouse)

    expected_df = elements.element_sets(element_table(spark, initial + late))
    assert (
        warehouse.numbers() == [1, 2, 3]
        and manoeuvres.orbit_changes(expected_df).isEmpty()
    )
    for version in map(warehouse.version, (2, 3)):
        assert values(change_feed.feed(version), "table_name", "epoch", "action") == {
            (names.ELEMENT_SETS, at(1), "inserted"),
            (names.ELEMENT_SETS, at(0), "updated"),
            (names.ORBIT_CHANGES, at(2), "deleted"),
        }
        assert values(
            change_log.read_current_rows(version, names.ELEMENT_SETS)
        ) == values(expected_df)
        assert change_log.read_current_rows(version, names.ORBIT_CHANGES).isEmpty()


def test_comparison_matches_null_keys_and_applies_float_tolerance(spark, tmp_path):
    def write_warehouse(name, rows, schema="owner string, share double, note string"):
        with Warehouse(spark, tmp_path / name).transaction() as draft:
            draft.replace(names.OWNERS, spark.createDataFrame(rows, schema))
        return str(tmp_path / name)

    old = write_warehouse(
        "old", [(None, 1.0, "a"), ("A", 1.0, "a"), ("B", None, None), ("C", 0.0, "")]
    )
    new = write_warehouse(
        "new",
        [(None, 1 + 1e-12, "a"), ("A", 3.0, "A"), ("B", 9.0, None), ("D", 0.0, "")],
    )
    result = comparison.compare(spark, old, new)
    assert values(result.report.drop("table_name")) == {
        ("share", 1, 1, 2, 1, 2, 2.0),
        ("note", 1, 1, 2, 1, 1, None),
    }
    assert not result.equal
    assert main(["compare", old, old]) == 0
    narrow = write_warehouse("narrow", [], "owner string, share double")
    assert not comparison.compare(spark, narrow, write_warehouse("wide", [])).equal
    with pytest.raises(LookupError):
        comparison.compare(spark, old, str(tmp_path / "typo"))


def test_retention_preserves_other_writers_files_and_rejects_stale_draft(
    spark, tmp_path
):
    with Warehouse(spark, tmp_path).transaction() as draft:
        draft.replace("numbers", spark.range(9).coalesce(1))
    (tmp_path / "tables/numbers/notes.txt").write_text("not the warehouse's")
    writer = Warehouse(spark, tmp_path)
    stale_draft = writer.draft()
    for row_count in (1, 2, 3):
        with writer.transaction() as draft:
            draft.replace("numbers", spark.range(row_count))
    assert writer.retire(keep=1) > 0 == writer.retire(keep=1)
    assert {n: writer.version(n)["numbers"].count() for n in writer.numbers()} == {
        1: 9,
        4: 3,
    }
    (other_writer_file,) = records(writer.version(1).files("numbers"))
    assert writer.left_behind(keep=1) == (1, other_writer_file["length"])
    assert (tmp_path / "tables/numbers/notes.txt").exists()
    with pytest.raises(FileExistsError):
        stale_draft.commit()


def test_import_reports_corrupt_files_and_ingests_them_once_repaired(spark, tmp_path):
    gp_gzip, satcat_gzip = map(
        gzip.compress, (json_payload(element(1)), csv_payload(listing(1)))
    )
    # The corruption in these files is synthetic.
    files = {
        "gp/group=a%2Fb c+/date=2026-03-01/000001Z.json.gz": gp_gzip,
        "gp/group=cut/date=2026-03-01/000002Z.json.gz": gp_gzip[:-4],
        "gp/group=cut/date=2026-03-01/000002Z.json.gz.part": gp_gzip,
        "gp/group=bad/date=2026-03-01/000003Z.json.gz": gzip.compress(b"[{"),
        "gp/stray.json.gz": gp_gzip,
        "satcat/date=2026-03-01/000004Z.csv.gz": satcat_gzip,
        "satcat/date=2026-03-01/000005Z.csv.gz": satcat_gzip,
    }
    archive_dir = tmp_path / "files"
    lake = Lake(spark, tmp_path / "data")
    for name, content in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(content)
    report_df = archive.import_files(str(archive_dir), lake)
    assert values(report_df, "name", "second(fetched_at)", "result", "row_count") == {
        ("a/b c+", 1, "written", 1),
        ("cut", 2, "unreadable", 0),
        ("bad", 3, "rejected", 0),
        ("gp", None, "unreadable", 0),
        ("satcat", 4, "written", 1),
        ("satcat", 5, "written", 1),
    }
    assert all(
        (archive_dir / name).read_bytes() == content for name, content in files.items()
    )

    feed_args = ["changes", lake.root.path, str(tmp_path / "feed")]
    assert main(feed_args) == 0
    (archive_dir / "gp/group=cut/date=2026-03-01/000002Z.json.gz").write_bytes(gp_gzip)
    assert main(["import", str(archive_dir), lake.root.path]) == 1
    assert (lake.snapshot_rows().count(), archive.manifest(lake).count()) == (4, 5)
    assert main([*feed_args, "--out", str(tmp_path / "news")]) == 0
    assert values(spark.read.parquet(str(tmp_path / "news")), "action") == {
        ("updated",)
    }
    assert main(["daily", lake.root.path, str(tmp_path / "daily"), "--days", "1"]) == 0


@pytest.mark.parametrize(("world", "name"), [("awkward", "retire_warehouse_versions")])
def test_retention_keeps_two_versions_and_logs_all_five_runs(
    results, folders, world, name
):
    data_dir, expected = folders[world], []
    for days_ago in range(5):
        run_date = last_day(data_dir, "gp_snapshots") - timedelta(days=days_ago)
        queries = (
            warehouses.TABLES_SQL[table]
            for table in names.LOADED_TABLES + names.DERIVED_TABLES
        )
        row_counts = (len(query_as_of(data_dir, sql, run_date)) for sql in queries)
        catalogues = query_as_of(data_dir, quality.CATALOGUE_COMPLETENESS_SQL, run_date)
        downloads = query_as_of(data_dir, quality.GROUP_COUNT_STABILITY_SQL, run_date)
        active = {r["source_group"]: r for r in downloads if r["is_latest"]}.get(
            "active", {}
        )
        expected.append(
            {
                "run_date": run_date,
                "kept": days_ago < 2,
                "row_count": sum(row_counts) if days_ago < 2 else None,
                "unused_files": 0,
                "catalogue_rows": sum(
                    row["row_count"] for row in catalogues if row["is_latest"]
                ),
                **{
                    metric: active.get(metric)
                    for metric in ("previous", "latest", "change_pct")
                },
            }
        )
    actual = [dict(row) for row in results[world, name].result()]
    assert sum(row.pop("bytes_freed") for row in actual) > 0
    assert_same_rows(actual, expected)


def reference_differences(table, before, after):
    def abs_diff(left, right):
        return (
            abs(left - right)
            if isinstance(left, float) and isinstance(right, float)
            else None
        )

    def differs(left, right):
        return left != right and (abs_diff(left, right) or 1) >= 2e-11

    key_cols = names.PRIMARY_KEYS[table]
    old, new = (
        {tuple(map(row.get, key_cols)): row for row in rows} for rows in (before, after)
    )
    pairs = [(old[key], new[key]) for key in old.keys() & new.keys()]
    changed_count = sum(
        any(differs(a[column], b[column]) for column in a) for a, b in pairs
    )
    for column in [*before, *after][0].keys() - set(key_cols):
        diffs = [
            abs_diff(a[column], b[column])
            for a, b in pairs
            if differs(a[column], b[column])
        ]
        yield {
            "table_name": table,
            "column_name": column,
            "rows_added": len(new) - len(pairs),
            "rows_removed": len(old) - len(pairs),
            "rows_changed": changed_count,
            "rows_same": len(pairs) - changed_count,
            "values_changed": len(diffs),
            "max_difference": max(filter(None, diffs), default=None),
        }


@pytest.mark.parametrize(("world", "name"), [("sample", "compare_warehouses")])
def test_comparison_matches_row_by_row_reference(results, folders, world, name):
    data_dir, expected = folders[world], []
    week_ago = last_day(data_dir, "satcat_snapshots") - timedelta(days=7)
    for table in names.LOADED_TABLES + names.DERIVED_TABLES:
        sql = warehouses.TABLES_SQL[table]
        expected += reference_differences(
            table, query_as_of(data_dir, sql, week_ago), query_duckdb(data_dir, sql)
        )
    assert_same_rows(results[world, name].result(), expected)
