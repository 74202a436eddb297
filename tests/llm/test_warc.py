import base64
import gzip
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from skyledger.llm import queries, warc
from skyledger.llm.warc_files import Chunk, read_file, write_files
from tests.llm.corpus import count_value_combinations, query_duckdb, table

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


def record(payload, length=None):
    """Build a synthetic WARC record in the format written by third-party tools."""
    digest = base64.b32encode(sha1(payload).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, length or len(payload), payload)


def test_round_trips_revisit_records_and_edge_case_rows(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [(1, "a", large), (3, "b", large), (3, "b", large), (None, None, large)]
    rows += [(4, "c\r\nWARC-Type: x", small), (5, "d" * 1_100_000, small)]
    rows += [(6, "e", None), (6, "e", "")]
    chunks = warc.build_page_chunks(table(spark, rows, PAGE_SCHEMA), NOON)
    warc.write_archives(chunks, str(tmp_path / "a b"), in_order=True)
    archives = warc.list_archives(spark, str(tmp_path))
    actual = warc.build_record_index(warc.read_archives(archives)).collect()
    expected = [
        (1, 1000, "revisit", 3),
        (3, 1000, "revisit", 3),
        (None, 1000, "revisit", 3),
    ]
    expected += [(3, 1000, "response", None), *[(6, 0, "response", None)] * 2]
    expected += [(4, 999, "response", None), (5, 999, "response", None)]
    assert count_value_combinations(
        actual, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == Counter(expected)
    assert len({row.record_id for row in actual}) == len(rows)


def test_large_payloads_are_chunked_with_running_digests(spark, tmp_path):
    page = "\r\n\r\nWARC/1.1\r\n語" * 100_000
    pages = table(spark, [(1, "a", page), (2, "b", "short")], PAGE_SCHEMA)
    chunks = warc.build_page_chunks(pages, NOON, chunk_bytes=70_001).repartition(5)
    archives = warc.write_archives(chunks, str(tmp_path / "first"), file_bytes=1)
    assert [row.records for row in archives.collect()] == [1, 1]
    copy = warc.write_archives(
        warc.read_archives(archives), str(tmp_path / "copy"), in_order=True
    )
    page_chunks = warc.read_archives(copy, chunk_bytes=100_000).filter(
        warc.header_field("Page-ID") == "1"
    )
    payload = b""
    for row in page_chunks.sort("chunk_no").collect():
        payload += row.data
        assert len(row.data) == 100_000
        assert (row.bytes_so_far, row.sha1_so_far) == (
            len(payload),
            sha1(payload).hexdigest(),
        )
    assert payload == page.encode() and row.is_last
    stored = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "first").iterdir()
    ]
    assert max(stored, key=len).endswith(b"\r\n\r\n" + payload + b"\r\n\r\n")


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    size, count = 1 << 18, 400
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <x>\r\nContent-Length: {size * count}\r\n\r\n"
    )
    tracemalloc.start()
    chunks = (
        Chunk("<x>", chunk_no, header, b"", bytes(size)) for chunk_no in range(count)
    )
    ((uri, _, _),) = write_files(chunks, (tmp_path / "big").as_uri(), 1, 1)
    *_, final_progress = (progress for _, progress in read_file(uri, size, verify=True))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert final_progress.bytes_so_far == size * count and peak_bytes < 20 * size


# Deliberately corrupt records.
@pytest.mark.parametrize(
    "damaged",
    [
        record(b"abc")[:-6],
        record(b"abc", 2),
        record(b"abc").replace(b"abc", b"abd"),
        b"junk\n",
    ],
)
def test_corrupt_record_raises(tmp_path, damaged):
    (tmp_path / "x.warc").write_bytes(record(b"fine") + damaged)
    chunks = read_file((tmp_path / "x.warc").as_uri(), 10, verify=True)
    assert next(chunks)[0].data == b"fine"
    with pytest.raises(ValueError, match="cannot read"):
        list(chunks)


def test_failed_write_leaves_no_partial_file(tmp_path):
    header = "WARC/1.1\r\nContent-Length: 2\r\n\r\n"
    chunks = [Chunk("<x>", chunk_no, header, b"", b"a") for chunk_no in (0, 2)]
    with pytest.raises(ValueError, match="lacks"):
        list(write_files(chunks, (tmp_path / "x").as_uri(), 1, 1))
    assert not list(tmp_path.iterdir())


def test_empty_input_produces_empty_index(spark, tmp_path):
    archives = warc.write_archives(
        warc.build_page_chunks(table(spark, [], PAGE_SCHEMA), NOON), str(tmp_path)
    )
    assert warc.build_record_index(warc.read_archives(archives)).isEmpty()


def test_query_matches_reference_sql(spark, sample_tables):
    actual = queries.archived_pages(spark, sample_tables).collect()
    assert Counter(map(tuple, actual)) == Counter(
        query_duckdb(sample_tables, queries.ARCHIVED_PAGES_SQL)
    )


def test_query_matches_python_reference_with_duplicate_payloads(spark, tmp_path):
    rows = [(page_id, "u", "é" * (498 + page_id % 5)) for page_id in range(20)] + [
        (20, "", None)
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected, id_by_payload = Counter(), {}
    for page_id, _, html in reversed(rows):
        payload = (html or "").encode()
        original_id = (
            id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 1000
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref] += 1
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in actual) == expected
