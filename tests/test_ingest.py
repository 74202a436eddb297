"""Test response ingestion into the archive and snapshot store. Corrupt payloads are synthetic."""

import gzip
import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skyledger.plans import ingest
from skyledger.plans.archive import manifest
from skyledger.queries import downloads, streams
from skyledger.sources import tables
from skyledger.sources.download_log import DownloadLog
from skyledger.sources.lake import Lake
from skyledger.sources.payload_files import read_payload_files
from tests import brute_force
from tests.builders import (
    NOT_MODIFIED_BODY,
    at,
    catalogue_table,
    csv_payload,
    day,
    element,
    element_table,
    json_payload,
    listing,
    response,
    response_table,
)
from tests.compare import records, values

TWO_SET_PAYLOAD = json_payload(element(1), element(2))
MIXED_RESPONSES = [
    response(TWO_SET_PAYLOAD, "good"),
    response(TWO_SET_PAYLOAD, "good"),
    response(b"[]", "empty"),
    response(NOT_MODIFIED_BODY, "same", status=403),
    response(b"No such group", "unknown"),
    response(TWO_SET_PAYLOAD[:-5], "cut"),
]
EXPECTED_MIXED_REPORT = {
    ("good", "written", 2, True),
    ("empty", "written", 0, True),
    ("same", "unchanged", 0, False),
    ("unknown", "failed", 0, False),
    ("cut", "rejected", 0, True),
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def test_partial_failure_keeps_valid_groups_and_rerun_is_idempotent(
    spark, lake, tmp_path
):
    responses_df = response_table(spark, MIXED_RESPONSES)
    run = ingest.ingest_elements(responses_df, lake)
    assert values(run.report.drop("fetched_at")) == EXPECTED_MIXED_REPORT
    assert (run.rows, run.failed) == (2, True)
    assert values(
        lake.ingest_logs["gp"].read().filter("reason IS NOT NULL"), "name", "reason"
    ) == {
        ("unknown", "unexpected_body"),
        ("cut", "invalid_json"),
    }

    files = sorted(tmp_path.rglob("*.parquet"))
    assert (
        values(ingest.ingest_elements(responses_df, lake).report.drop("fetched_at"))
        == EXPECTED_MIXED_REPORT
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files
    assert all("snapshot_date=2026-03-01" in file.parts for file in files)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


@pytest.mark.parametrize("broken", ["snapshots", "ingest_logs"])
def test_retry_completes_interrupted_run(spark, lake, monkeypatch, broken):
    catalogue_response = response(csv_payload(listing(1)), "satcat", source="satcat")
    responses_df = response_table(spark, [*MIXED_RESPONSES, catalogue_response])
    original_append = DownloadLog.append

    def failing_append(log, *args):
        if log in getattr(lake, broken).values():
            raise OSError("storage is down")
        original_append(log, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DownloadLog, "append", failing_append)
        ingest.ingest_all(responses_df, lake)
    assert [run.failed for run in ingest.ingest_all(responses_df, lake)] == [
        True,
        False,
    ]
    stored_rows = values(lake.snapshot_rows(), "name", "norad_cat_id")
    assert stored_rows == {("good", 1), ("good", 2), ("satcat", 1)}
    assert values(manifest(lake), "name") == {
        ("good",),
        ("empty",),
        ("cut",),
        ("satcat",),
    }
    assert values(lake.ingest_logs["satcat"].read(), "result") == {("written",)}
    assert values(lake.ingest_logs["gp"].read(), "name", "result") == {
        r[:2] for r in EXPECTED_MIXED_REPORT
    }


def test_ingests_first_valid_catalogue_per_volume_and_day(spark, lake):
    lake.add_snapshots(
        element_table(spark, []), catalogue_table(spark, [listing(1, at(0.9))])
    )
    valid_payload = csv_payload(listing(1), listing(2, decay_date=day(-5)))
    cases = {
        ("a", at(0.5)): (valid_payload, "skipped", None, None),
        ("a", at(1.1)): (b"Try later", "failed", None, None),
        ("a", at(1.2)): (valid_payload[:-20], "rejected", None, None),
        ("a", at(1.3)): (valid_payload, "written", 2, 1),
        ("a", at(1.4)): (valid_payload, "skipped", None, None),
        ("b", at(1.5)): (csv_payload(), "written", 0, 0),
        ("a", at(1.7)): (b"Try later", "skipped", None, None),
        ("b", at(1.8)): (valid_payload, "skipped", None, None),
        ("a", at(2.0)): (valid_payload, "written", 2, 1),
    }
    responses = [
        response(case[0], *key, source="satcat") for key, case in cases.items()
    ]
    ingest.ingest_catalogue(response_table(spark, responses[:6]), lake)
    report_df = ingest.ingest_catalogue(response_table(spark, responses), lake).report
    assert values(report_df.drop("snapshot_date")) == {
        key + case[1:] for key, case in cases.items()
    }
    snapshot_counts_df = lake.catalogue.read().groupBy("snapshot_at").count()
    assert values(snapshot_counts_df) == {(at(0.9), 1), (at(1.3), 2), (at(2.0), 2)}
    assert values(manifest(lake), "fetched_at") == {
        (at(t),) for t in (1.2, 1.3, 1.5, 2.0)
    }


def test_reads_archived_gzip_files_as_responses(spark, tmp_path):
    files = {
        "gp/group=a b+c/date=2026-03-01/010203Z.json.gz": TWO_SET_PAYLOAD,
        "satcat/date=2026-03-02/000000Z.csv.gz": csv_payload(listing(1)) + b"\xff",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(gzip.compress(content))
    actual = values(read_payload_files(spark, str(tmp_path)).drop("url", "status"))
    download_keys = [("gp", "a b+c", at(seconds=3723)), ("satcat", "satcat", at(1))]
    assert actual == {
        (*key, body) for key, body in zip(download_keys, files.values(), strict=True)
    }


@pytest.fixture(scope="module")
def captured(spark, sample_tables):
    rows = records(tables.download_responses(spark, sample_tables))
    return {(row["source"], row["name"], row["fetched_at"]): row for row in rows}


def test_archive_preserves_payload_bytes(spark, sample_tables, captured):
    manifest_df = downloads.archive_raw_payloads(spark, sample_tables)
    assert values(manifest_df.drop("location")) == {
        (
            *key,
            key[2].date(),
            hashlib.sha256(row["content"]).hexdigest(),
            len(row["content"]),
        )
        for key, row in captured.items()
        if brute_force.is_usable(row)
    }


def test_replay_rebuilds_snapshot_store_from_archive_only(
    spark, sample_tables, captured
):
    element_rows, catalogue_rows, rejections = brute_force.parse_responses(
        captured.values()
    )
    norad_ids = {}
    for source, name_column, rows in (
        ("gp", "source_group", element_rows),
        ("satcat", "name", catalogue_rows),
    ):
        for row in rows:
            key = source, row[name_column], row["snapshot_at"].date()
            norad_ids.setdefault(key, []).append(row["norad_cat_id"])

    def count_per_day(rows):
        return Counter(
            (row["source"], row["name"], row["fetched_at"].date()) for row in rows
        )

    assert values(downloads.replay_raw_archive(spark, sample_tables)) == {
        (
            *key,
            payload_count,
            count_per_day(rejections)[key],
            len(norad_ids.get(key, [])),
            len({*norad_ids.get(key, [])}),
        )
        for key, payload_count in count_per_day(
            filter(brute_force.is_usable, captured.values())
        ).items()
    }


def test_streaming_and_batch_ingestion_store_all_valid_records(
    spark, sample_tables, captured
):
    report_df = downloads.ingest_element_groups(spark, sample_tables)
    element_rows, _, _ = brute_force.parse_responses(captured.values())
    row_counts = Counter(
        (row["source_group"], row["snapshot_at"]) for row in element_rows
    )
    assert values(report_df, "name", "fetched_at", "objects_written") == {
        (name, fetched_at, row_counts[name, fetched_at])
        for source, name, fetched_at in captured
        if source == "gp"
    }
    stream_summary_df = streams.stream_ingest_responses(spark, sample_tables)
    assert values(stream_summary_df) == values(ingest.summarise_by_group(report_df))
