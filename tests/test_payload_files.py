"""Test archive file discovery. All payloads, including the corrupt ones, are synthetic."""

import gzip

import pytest
from pyspark.sql import DataFrameReader

from skyledger.plans import archive
from skyledger.sources import payload_files
from skyledger.sources.lake import Lake
from tests.builders import element, json_payload
from tests.compare import values


@pytest.mark.parametrize("in_tasks", [True, False])
def test_archive_is_listed_on_executors_when_supported(
    spark, tmp_path, monkeypatch, in_tasks
):
    if in_tasks:
        monkeypatch.delattr(DataFrameReader, "load")
    else:
        monkeypatch.setattr(payload_files, "_tasks_can_list", lambda _: False)
    one_row_gzip, two_row_gzip = (
        gzip.compress(json_payload(*map(element, range(size)))) for size in (1, 2)
    )
    files = {
        "copy/gp/group=a b%2F/date=2026-03-01/000001Z.json.gz": (
            one_row_gzip,
            "written",
            1,
        ),
        "gp/group=a b%2F/date=2026-03-01/000001Z.json.gz": (two_row_gzip, "written", 1),
        "gp/group=cut/date=2026-03-01/000001Z.json.gz": (
            two_row_gzip[:-4],
            "unreadable",
            0,
        ),
        "gp/group=empty/date=2026-03-01/000001Z.json.gz": (b"", "unreadable", 0),
    }
    ignored = [
        "_staging/gp/date=2026-03-01/000002Z.json.gz",
        "gp/.a.json.gz",
        "gp/a.json.gz.part",
    ]
    root = tmp_path / "old files"
    lake = Lake(spark, tmp_path / "data")
    for name, (content, *_) in (
        files | dict.fromkeys(ignored, (one_row_gzip,))
    ).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    assert values(
        archive.import_files(str(root), lake), "file", "result", "row_count"
    ) == {(f"file:{root / name}", *outcome) for name, (_, *outcome) in files.items()}
    assert values(archive.manifest(lake), "name") == {("a b/",)}
