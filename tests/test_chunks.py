"""Chunked parsing must match whole-payload parsing for any split. Corrupt inputs are synthetic."""

import gzip
import hashlib
import io
import json
import random
import tracemalloc
from dataclasses import replace
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.cli import main
from skyledger.plans import archive
from skyledger.plans.ingest import PARSERS
from skyledger.sources import chunks, payload_files, responses
from skyledger.sources.lake import Lake
from tests import brute_force
from tests.builders import (
    CSV_HEADER,
    START,
    csv_payload,
    element,
    json_payload,
    listing,
    response,
    response_table,
)
from tests.compare import query_duckdb, assert_same_rows, records, values
from tests.test_payloads import CSV_LINE, RECORD, lines


def parse_in_chunks(spark, source, payloads, chunk_bytes):
    input_rows = [
        response(content, str(n), source=source) for n, content in enumerate(payloads)
    ]
    df = response_table(spark, input_rows).select(*responses.DOWNLOAD_KEY, "content")
    return input_rows, chunks.parse(chunks.cut(df, chunk_bytes), PARSERS[source].FORMAT)


def assert_parses_like_python(spark, source, payloads, chunk_bytes):
    input_rows, parsed = parse_in_chunks(spark, source, payloads, chunk_bytes)
    *expected, rejected = brute_force.parse_responses(input_rows)
    assert_same_rows(records(responses.get_rejected_payloads(parsed)), rejected)
    assert_same_rows(
        records(PARSERS[source].records(parsed)), expected[source == "satcat"], 0
    )
    assert len({row["reason"] for row in rejected}) == 3
    assert parsed.filter("piece > 1 AND size(records) > 0").count() > 20


@pytest.mark.parametrize("chunk_bytes", [3, 100])
def test_quoted_csv_is_split_at_record_boundaries(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(chunks, "_CHUNKS_PER_BLOCK", 5)
    cells = map("".join, product(['"', ",", "\n", "\r\n", "é"], repeat=3))
    quoted = CSV_LINE.replace("SAT,", f'"a ""b""\n{CSV_LINE}\n",')
    payloads = [
        lines(CSV_LINE.replace("SITE", cell), quoted, "", CSV_LINE) for cell in cells
    ]
    for padding in range(7):
        header = f'{CSV_HEADER},"A\nNOTE{" " * padding}"'
        payloads += [
            lines(CSV_LINE, quoted, header=header, end=end) for end in ("\n", "\r\n")
        ]
    payloads += [lines(), lines(""), lines(CSV_LINE, CSV_LINE, header=CSV_HEADER[:-1])]
    payloads += [
        lines(CSV_LINE, "short", CSV_LINE) + suffix
        for suffix in (b"", b"\n\xe9", b"\nshort")
    ]
    assert_parses_like_python(spark, "satcat", payloads, chunk_bytes)


@pytest.mark.parametrize("chunk_bytes", [3, 700])
def test_nested_json_is_split_at_record_boundaries(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(chunks, "_CHUNKS_PER_BLOCK", 40)
    rng = random.Random(chunk_bytes)
    fragments = ['"', "\\", "},", "{", "[", "],", "星", '"},{"']

    def make_payload():
        names = ("".join(rng.choices(fragments, k=8)) for _ in range(4))
        items = [
            RECORD | {"OBJECT_NAME": name, "MORE": [{name: []}, {}]} for name in names
        ]
        return json.dumps(
            items, ensure_ascii=False, indent=rng.choice([None, 0])
        ).encode()

    payloads = [make_payload() for _ in range(30)]
    for payload in payloads * 3:
        i = rng.choice([i for i, byte in enumerate(payload) if byte in b"[]{}" and i])
        payloads.append(
            payload[:i] + rng.choice([b"", b",", b"}", b"]", b'"']) + payload[i + 1 :]
        )
    record_json = json.dumps(RECORD).encode()
    templates = [
        "[R,R,]",
        "[R,R, \n]",
        "[R,,R]",
        "[R,R],[R,R]",
        "[R,R],",
        "[R,R",
        "[R,R,",
    ]
    templates += [
        "[R,5,R,{}]",
        "[R,R,{},R,{}]",
        "[R,{},R,",
        "[R,{},R,\xff",
        "[R , R\n,R] ",
    ]
    payloads += [
        template.encode("latin-1").replace(b"R", record_json) for template in templates
    ]
    assert_parses_like_python(spark, "gp", payloads, chunk_bytes)


def test_unterminated_quote_is_rejected_without_buffering_remaining_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(chunks, "LONGEST_PIECE", 1000)
    _, parsed = parse_in_chunks(
        spark, "satcat", [lines(CSV_LINE, '"', *[CSV_LINE] * 50)], 100
    )
    assert values(responses.get_rejected_payloads(parsed), "reason", "position") == {
        ("endless_record", None)
    }


@pytest.mark.parametrize("source", ["gp", "satcat"])
def test_large_file_is_read_and_parsed_in_parallel(adaptive_spark, tmp_path, source):
    build_row, encode = (
        (element, json_payload) if source == "gp" else (listing, csv_payload)
    )
    content = encode(
        *(build_row(n, object_name=f'"{n}",\n' * (n % 3)) for n in range(2000))
    )
    (tmp_path / "a file").write_bytes(content)
    chunks_df = payload_files.read_plain_file(
        adaptive_spark, str(tmp_path / "a file"), 10_000
    )
    download_key = {
        "source": F.lit(source),
        "name": F.lit("all"),
        "fetched_at": F.lit(START),
    }
    spy_format = replace(
        PARSERS[source].FORMAT, parse=mock.Mock(wraps=PARSERS[source].parse)
    )
    parsed = chunks.parse(chunks_df.withColumns(download_key), spy_format)
    expected = brute_force.parse_responses([response(content, "all", source=source)])
    assert_same_rows(
        records(PARSERS[source].records(parsed)), expected[source == "satcat"], 0
    )
    for df in (chunks_df, *spy_format.parse.call_args.args):
        sizes_df = df.groupBy(F.spark_partition_id()).agg(F.sum(F.length("content")))
        partition_sizes = dict(sizes_df.collect()).values()
        assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_plain_file_import_is_atomic(spark, tmp_path):
    (tmp_path / "good").write_bytes(lines(*[CSV_LINE] * 20_000))
    (tmp_path / "bad").write_bytes(lines(*[CSV_LINE] * 20_000, "short"))
    lake = Lake(spark, tmp_path / "data")
    download_key = ("satcat", "a", "2026-03-01")
    assert (
        main(["import-file", str(tmp_path / "good"), *download_key, lake.root.path])
        == 0
    )
    report = archive.import_plain_file(
        str(tmp_path / "bad"), lake, "satcat", "b", START
    )
    assert values(report, "result", "position", "row_count") == {
        ("rejected", 20_002, 0)
    }
    assert lake.catalogue.read().count() == 20_000


def test_import_and_replay_handle_large_truncated_and_empty_gzip_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(payload_files, "_HANDED_OVER_BYTES", 1000)
    content = json_payload(*map(element, range(2000)))
    compressed = gzip.compress(content[:100]) + gzip.compress(content[100:])
    for name, data in {
        "large é%2F": compressed,
        "cut": compressed[:-4],
        "empty é%2F+": b"",
    }.items():
        (folder := tmp_path / f"files/gp/group={name}/date=2026-03-01").mkdir(
            parents=True
        )
        (folder / "000001Z.json.gz").write_bytes(data)
    lake = Lake(spark, tmp_path / "data")
    rebuilt = Lake(spark, tmp_path / "rebuilt")
    report = archive.import_files(str(tmp_path / "files"), lake, chunk_bytes=50_000)
    digest_and_size = hashlib.sha256(content).hexdigest(), len(content)
    assert values(report, "name", "result", "sha256", "bytes", "row_count") == {
        ("large é/", "written", *digest_and_size, 2000),
        ("cut", "unreadable", None, None, 0),
        ("empty é/+", "unreadable", None, None, 0),
    }
    assert values(archive.manifest(lake), "sha256", "bytes") == {digest_and_size}
    stored = [
        row.content for row in lake.archives["gp"].read().orderBy("chunk_no").collect()
    ]
    assert b"".join(stored) == content and max(map(len, stored)) == 50_000
    assert archive.replay(lake, rebuilt).isEmpty()
    assert values(rebuilt.elements.read()) == values(lake.elements.read())


def test_gzip_decompression_uses_bounded_memory():
    compressed = io.BytesIO(gzip.compress(bytes(1 << 20)) * 200)
    tracemalloc.start()
    sizes = [
        chunk.get("bytes") for chunk in payload_files.unpacked(compressed, 1 << 20)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == 200 << 20 and peak_bytes < 40 << 20


@pytest.mark.parametrize("world", ["sample", "empty"])
@pytest.mark.parametrize("name", ["parse_element_chunks", "parse_catalogue_chunks"])
def test_chunked_response_parsing_matches_python_reference(
    results, folders, world, name
):
    expected = brute_force.parse_responses(
        query_duckdb(folders[world], "FROM download_responses")
    )
    assert_same_rows(
        results[world, name].result(), expected["catalogue" in name], tolerance=0
    )
