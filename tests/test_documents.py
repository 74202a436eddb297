"""Test that JSON documents written in parts read back the same in Spark and Python's parser."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from skyledger.operators.frames import create_small_dataframe
from skyledger.sources import documents
from skyledger.sources.locations import Location
from tests.awkward import EDGE_CASE_NAMES
from tests.brute_force import flatten_scalars
from tests.compare import values

MEMBERS = {
    "total": 2.5,
    "none": None,
    "empty": [],
    "two": [[1, "],["], [None]],
    "by": {"a": 1},
}
TEXTS = [*EDGE_CASE_NAMES, None, '"objects":[', "]]}", "\\],["]


@pytest.mark.parametrize("count", [0, 1, 900])
def test_table_document_round_trips_across_multiple_partitions(spark, tmp_path, count):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [[i - 5, TEXTS[i % len(TEXTS)], i / 7e9] for i in range(count)]
    df = create_small_dataframe(
        session, reversed(rows), "id long, name string, size double"
    )
    folder = Location(session, str(tmp_path))
    documents.write_document(folder, "a.json", {"old": 1})
    rows_written = documents.write_table_document(
        folder, "a.json", MEMBERS, "objects", df, "id"
    )
    assert rows_written == count

    document = json.loads((tmp_path / "a.json").read_text())
    assert document == MEMBERS | {"objects": rows}
    assert folder.names() == ["a.json"]
    assert values(
        documents.read_table_document(folder / "a.json", "objects")
    ) == flatten_scalars(document)


def test_uses_native_file_system_concat_when_supported(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    vars(folder)["_system"] = folder._system.getRaw()
    for name, text in {"b": "first ", "empty": "", "a": "second"}.items():
        (tmp_path / name).write_text(text)
    assert folder.joined(["b", "empty", "a"]).path == str(tmp_path / "joined")
    assert (tmp_path / "joined").read_text() == "first second"


def test_write_document_overwrites_existing_file(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    nested = {"deep": {"list": [MEMBERS["by"]]}} | MEMBERS
    documents.write_document(folder, "a.json", {"old": 1})
    documents.write_document(folder, "a.json", nested)
    assert values(documents.read_document(folder / "a.json")) == flatten_scalars(nested)


def test_read_document_raises_when_max_depth_is_exceeded(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    documents.write_document(folder, "a.json", {"a": [{"b": [1]}]})
    with pytest.raises(
        SparkRuntimeException, match=r"a\[0\].b is nested deeper than 3"
    ):
        documents.read_document(folder / "a.json", depth=3).collect()
