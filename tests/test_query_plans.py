"""Tests for physical plan properties that matter only at scale and don't show up in results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from skyledger import queries
from skyledger.operators.differences import compute_row_churn
from skyledger.operators.frames import create_small_dataframe
from skyledger.plans import incremental, releases
from skyledger.sources.lake import Lake
from tests.builders import at, element, element_table, write_tables


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "parse_element_payloads",
        "parse_catalogue_payloads",
        "reentries",
        "proximity_pairs",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_tables, plan_of, name):
    plan = plan_of(queries.discover_queries()[name](spark, tiny_tables))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("owners_in_orbit", "norad_cat_id object_type owner decay_date snapshot_at"),
        ("element_deltas", "norad_cat_id epoch mean_motion inclination snapshot_at"),
    ],
)
def test_scan_prunes_unused_columns(spark, tiny_tables, plan_of, name, columns):
    plan = plan_of(queries.discover_queries()[name](spark, tiny_tables))
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize("name", ["parse_element_payloads", "parse_catalogue_payloads"])
def test_payloads_are_shuffled_once_to_all_tasks(
    adaptive_spark, tiny_tables, plan_of, name
):
    parsed_df = queries.discover_queries()[name](adaptive_spark, tiny_tables)
    assert len(re.findall(r"\) Exchange", plan_of(parsed_df))) == 1
    assert parsed_df.rdd.getNumPartitions() == 4


def test_manoeuvre_detection_uses_two_shuffles(spark, tiny_tables, plan_of):
    plan = plan_of(queries.discover_queries()["orbit_changes"](spark, tiny_tables))
    assert len(re.findall(r"\) Exchange", plan)) == 2


def test_latest_catalogue_applies_partial_rank_filter_before_shuffle(
    spark, tiny_tables, plan_of
):
    plan = plan_of(queries.discover_queries()["latest_catalogue"](spark, tiny_tables))
    assert "row_number(), 1, Partial" in plan


def test_grid_self_join_reuses_exchange(adaptive_spark, sample_tables, plan_of):
    result_df = queries.discover_queries()["refine_encounters"](
        adaptive_spark, sample_tables
    )
    result_df.collect()
    assert re.search(r"ReusedExchange.*\nOutput.*_cell", plan_of(result_df))


def test_watermark_filter_prunes_partitions_and_is_pushed_down(
    spark, tmp_path, plan_of
):
    store = Lake(spark, tmp_path).elements
    store.append(
        element_table(spark, [element(1, at(offset)) for offset in (0, 1.25, 1.5)])
    )
    new_df = incremental.filter_after_watermark(store.read(), at(1.25))
    assert new_df.count() == 1
    assert re.search(
        r"PartitionFilters:.*snapshot_date#\d+ >= 2026-03-02", plan_of(new_df)
    )
    assert re.search(r"PushedFilters:.*GreaterThan\(snapshot_at", plan_of(new_df))


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Return a function listing the plans of DataFrames written so far that have a given column."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return lambda column: [plan_of(df) for df in written_dfs if column in df.columns]


def test_publishing_releases_does_not_shuffle_snapshots(
    adaptive_spark, tmp_path, written_plans
):
    spark = adaptive_spark
    lake = Lake(spark, tmp_path / "data")
    days = [at(offset).date() for offset in (0, 1)]
    lake.elements.append(
        element_table(spark, [element(1, at(offset)) for offset in (0, 1, 1.5)])
    )
    assert releases.publish(lake, str(tmp_path / "releases"), days) == days
    _, *release_plans = written_plans("mean_motion")
    assert release_plans and not any("Exchange" in plan for plan in release_plans)
    assert spark.read.parquet(str(tmp_path / "releases/*/gp")).count() == 3


def test_snapshot_compaction_shuffles_full_rows_only_for_the_write(
    spark, tmp_path, plan_of, written_plans
):
    data_dir = write_tables(
        tmp_path, gp_snapshots=[element(1), element(1), element(1, at(9))]
    )
    report_df = queries.discover_queries()["compact_snapshot_store"](spark, data_dir)
    assert not re.search(r"hashpartitioning\(.*mean_motion", plan_of(report_df))
    assert not any("SortMergeJoin" in plan for plan in written_plans("mean_motion"))
    assert sorted(report_df.select("row_count", "rows_differing").collect()) == [
        (1, 0),
        (2, 0),
    ]


def test_row_churn_distinguishes_rows_without_shuffling_column_values(spark, plan_of):
    states = [("a", None), ("ab", "c"), (None, None)], [
        (None, "a"),
        ("a", "bc"),
        (None, None),
    ]
    churn_df = compute_row_churn(
        [
            create_small_dataframe(spark, rows, "name string, owner string")
            for rows in states
        ]
    )
    assert not re.search(r"hashpartitioning\(.*owner", plan_of(churn_df))
    assert churn_df.collect() == [(1, 3, 3, 0), (2, 3, 2, 2)]
