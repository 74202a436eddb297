import os
import random
import shutil
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from skyledger.llm import queries, record_files, token_records, vocabulary
from skyledger.llm.checksums import crc32c
from tests.llm.corpus import query_duckdb, preserves_extra_columns, generate_text, table

SEQUENCE_SCHEMA = "doc_id long, token_ids array<int>"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def plain_crc32c(data):
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (state & 1) * 0x82F63B78
    return state ^ 0xFFFFFFFF


def reference_frame(payload):
    def append_masked_crc(data):
        crc = plain_crc32c(data)
        return data + struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    return append_masked_crc(struct.pack("<Q", len(payload))) + append_masked_crc(
        payload
    )


def reference_token_ids(filename, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_crc32c_matches_bitwise_reference():
    payloads = [
        random.Random(size).randbytes(size) for size in (*range(70), 1000, 4097)
    ]
    assert crc32c(payloads).tolist() == list(map(plain_crc32c, payloads))
    assert crc32c([b"123456789", bytes(32)]).tolist() == [0xE3069283, 0x8A9136AA]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """Write many small shards and return their directory and the rows in expected order."""
    rng = random.Random(0)
    rows = [
        (n, rng.choices(range(65_536), k=rng.randrange(40))) for n in range(-20, 200)
    ]
    rows += [
        (300, [65_536, 2**31 - 1]),
        *[(301, [7])] * 2,
        (302, [*range(300_000)]),
        (None, [1]),
    ]
    shard_dir = tmp_path_factory.mktemp("records") / "with space"
    input_df = table(
        spark, rng.sample([*rows, (-99, None)], len(rows) + 1), SEQUENCE_SCHEMA
    )
    assert (
        token_records.write_records(input_df, str(shard_dir), shard_bytes=1000).count()
        > 10
    )
    return shard_dir, [(-99, []), *rows]


def test_records_round_trip_in_id_order_with_token_offsets(spark, dataset):
    shard_dir, rows = dataset
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [(i, next(offsets), *row) for i, row in enumerate(rows)]
    assert (
        sorted(map(tuple, token_records.read_records(spark, str(shard_dir)).collect()))
        == expected
    )


def test_shards_contain_tfrecord_frames_at_indexed_offsets(spark, dataset):
    shard_dir, rows = dataset
    entries = token_records.read_index(spark, str(shard_dir)).sort("record").collect()
    assert sum(entry.length for entry in entries) == sum(
        file.stat().st_size for file in shard_dir.glob("*.tfrecord")
    )
    for entry, (doc_id, ids) in zip(entries[:200], rows, strict=False):
        frame = (shard_dir / f"{entry.shard}.tfrecord").read_bytes()[entry.offset :][
            : entry.length
        ]
        assert frame == reference_frame(
            struct.pack(f"<qBB{len(ids)}H", doc_id, 1, 2, *ids)
        )


def test_shuffled_read_is_deterministic_permutation_per_seed(
    spark, adaptive_spark, dataset
):
    shard_dir = str(dataset[0])
    runs = [(spark, 1), (adaptive_spark, 1), (spark, 2)]
    first, same_seed, other_seed = (
        token_records.read_shuffled(session, shard_dir, seed).collect()
        for session, seed in runs
    )
    in_order = token_records.read_records(spark, shard_dir).sort("record").collect()
    assert (
        first
        == same_seed
        != other_seed
        != in_order
        == sorted(first)
        == sorted(other_seed)
    )


def test_detects_every_bit_flip_and_truncation(tmp_path):
    frames = [
        frame
        for frame, _ in record_files.serialised(pa.array([1, 2]), pa.array([[5], []]))
    ]
    original = b"".join(frames)
    # Deliberately corrupt the shard contents.
    bit_flips = (
        (int.from_bytes(original) ^ 1 << bit).to_bytes(len(original))
        for bit in range(8 * len(original))
    )
    for corrupted in (
        *bit_flips,
        *(original[:end] for end in range(len(original))),
        original + frames[0],
    ):
        (tmp_path / "shard.tfrecord").write_bytes(corrupted)
        with pytest.raises(ValueError, match="shard"):
            raw_frames = list(
                record_files.read_frames((tmp_path / "shard").as_uri(), len(original))
            )
            record_files.parse_frames(raw_frames, ["shard"] * len(raw_frames))


def test_corrupt_record_fails_only_reads_that_include_it(spark, dataset, tmp_path):
    copy_dir = shutil.copytree(dataset[0], tmp_path / "copy")
    first_shard = min(copy_dir.glob("*.tfrecord"))
    # Deliberately corrupt the first record.
    first_shard.write_bytes(
        first_shard.read_bytes().replace(struct.pack("<q", -99), bytes(8), 1)
    )
    with pytest.raises(PythonException, match=f"{first_shard.stem} does not match"):
        token_records.read_records(spark, str(copy_dir)).collect()
    valid_entries = token_records.read_index(spark, str(copy_dir)).filter("record > 0")
    assert (
        token_records.fetch_records(valid_entries, str(copy_dir)).count()
        == len(dataset[1]) - 1
    )


def test_handles_empty_input_and_rejects_existing_output_and_invalid_ids(
    spark, tmp_path
):
    assert token_records.write_records(
        table(spark, [], SEQUENCE_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert token_records.read_records(spark, str(tmp_path)).isEmpty()
    assert token_records.read_shuffled(spark, str(tmp_path), 0).isEmpty()
    with pytest.raises(FileExistsError):
        token_records.write_records(table(spark, [], SEQUENCE_SCHEMA), str(tmp_path))
    for ids in ([-1], [3, None]):
        with pytest.raises(ValueError, match="null or negative"):
            record_files.serialised(pa.array([1]), pa.array([ids]))


@pytest.mark.parametrize(("file", "by_word"), [(WORDS, True), (BYTES, False)])
def test_encoding_matches_reference_tokenizer_on_edge_case_texts(spark, file, by_word):
    rng = random.Random(1)
    fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0\u2028\u0301\0'sSteİΣ.,~1語😀",
        "<|endoftext|>",
        "the",
        "'ll",
    ]
    texts = [None, "", " ", "same", "same", generate_text(1, 50_000), "x" * 20_000]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    docs = table(spark, enumerate(texts)).selectExpr("*", "'older' AS token_ids")
    vocab = vocabulary.load_vocabulary(file, by_word)
    actual = vocabulary.encode(docs, vocab, end_id=2).sort("doc_id").collect()
    assert [row.token_ids for row in actual] == reference_token_ids(file, texts)
    assert (
        preserves_extra_columns(actual)
        and vocabulary.encode(docs.limit(0), vocab).isEmpty()
    )


def test_encoding_is_consistent_across_cache_hits_and_evictions(monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_BYTES", 25_000)
    monkeypatch.setattr(vocabulary, "_SLOTS", 500)
    vocab = vocabulary.load_vocabulary(WORDS, by_word=True)
    texts = [generate_text(seed, 300) for seed in (1, 2, 1, 3, 4, 1)]
    assert [
        [*vocab.token_ids(pa.array([text]))[1], 2] for text in texts
    ] == reference_token_ids(WORDS, texts)


def test_writes_edge_case_texts_in_id_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a repeated row")] * 2,
        (4, generate_text(1, 50_000)),
        (None, "last"),
    ]
    vocab = vocabulary.load_vocabulary(WORDS, by_word=True)
    token_records.write_texts(table(spark, rows), str(tmp_path), vocab, end_id=2)
    actual = token_records.read_records(spark, str(tmp_path)).sort("record").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.token_ids for row in actual] == reference_token_ids(
        WORDS, (text for _, text in rows)
    )


def test_by_word_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="its words"):
        vocabulary.load_vocabulary(BYTES, by_word=True)


def test_query_matches_sequential_encoding(adaptive_spark, sample_tables):
    doc_ids, texts = zip(
        *query_duckdb(sample_tables, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    expected, offset = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(WORDS, texts), strict=True):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    actual = queries.stored_token_ids(adaptive_spark, sample_tables).collect()
    assert sorted(map(tuple, actual)) == expected
