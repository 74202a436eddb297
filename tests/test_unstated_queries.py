"""Test built-in queries that have no SQL equivalent against brute force, and check their reports."""

import numpy as np
import pytest
from skyledger.queries import downloads, models, warehouses
from tests.brute_force import is_usable, parse_responses
from tests.builders import START, at, element, write_tables
from tests.compare import query_duckdb, records, values
from tests.test_screening import generate_dense_orbits


@pytest.fixture(scope="module")
def sky(tmp_path_factory):
    """Write an orbit snapshot for the day before START, with every fifth orbit updated at START."""
    initial_rows = [
        row | {"snapshot_at": at(-1)} for row in generate_dense_orbits(seed=2)[:130:2]
    ]
    updated_rows = [
        row | {"epoch": START, "snapshot_at": START} for row in initial_rows[::5]
    ]
    rows = [*initial_rows, *updated_rows, element(999, at(-400))]
    return write_tables(tmp_path_factory.mktemp("sky"), gp_snapshots=rows)


@pytest.fixture
def report(tmp_path):
    return str(tmp_path / "report")


def test_ingests_at_most_one_catalogue_per_day(spark, sample_tables):
    responses = query_duckdb(sample_tables, "SELECT DISTINCT * FROM download_responses")
    snapshots = query_duckdb(
        sample_tables, "SELECT DISTINCT snapshot_at FROM satcat_snapshots"
    )
    existing_dates = {row["snapshot_at"].date() for row in snapshots}
    written_keys = set()
    expected = set()
    for response in sorted(responses, key=lambda row: row["fetched_at"]):
        if response["source"] == "satcat":
            (_, rows, rejected), fetch_date = (
                parse_responses([response]),
                response["fetched_at"].date(),
            )
            if (
                fetch_date in existing_dates
                or (response["name"], fetch_date) in written_keys
            ):
                outcome = "skipped", None, None
            elif rejected or not is_usable(response):
                outcome = "rejected" if rejected else "failed", None, None
            else:
                outcome = (
                    "written",
                    len(rows),
                    sum(row["decay_date"] is None for row in rows),
                )
                written_keys.add((response["name"], fetch_date))
            expected.add(
                (response["name"], response["fetched_at"], fetch_date, *outcome)
            )
    assert values(downloads.ingest_catalogue_daily(spark, sample_tables)) == expected


def test_reported_accuracy_matches_object_type_predictions(
    spark, sample_tables, report
):
    predictions = (
        models.object_type_model(spark, sample_tables, report).toArrow().to_pandas()
    )
    holdout, (metrics,) = (
        predictions[predictions.held_out].dropna(),
        spark.read.parquet(report).collect(),
    )
    assert metrics.score == pytest.approx(
        (holdout.label == holdout.predicted_type).mean()
    )
    assert metrics.score > metrics.baseline


def test_reported_mae_matches_reentry_time_predictions(spark, large_tables, report):
    predictions = (
        models.reentry_time_model(spark, large_tables, report).toArrow().to_pandas()
    )
    holdout, (metrics,) = (
        predictions[predictions.held_out].dropna(),
        spark.read.parquet(report).collect(),
    )
    assert metrics.score == pytest.approx(
        (holdout.actual_days - holdout.predicted_days).abs().mean()
    )
    assert metrics.score < metrics.baseline


def test_quality_report_writes_overall_status_and_failure_count(
    spark, tiny_tables, report
):
    failure_count = (
        warehouses.quality_report(spark, tiny_tables, report)
        .where("NOT passed")
        .count()
    )
    assert values(spark.read.parquet(report)) == {(failure_count == 0, failure_count)}
