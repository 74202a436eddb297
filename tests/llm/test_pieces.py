import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from skyledger.llm import pieces, queries
from skyledger.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tests.llm.corpus import (
    query_duckdb,
    preserves_extra_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


def field(number, payload):
    return bytes([number << 3 | 2, len(payload)]) + payload


def build_unigram_model(*extra_pieces, byte_fallback):
    """Serialize a synthetic SentencePiece unigram model directly to protobuf bytes."""
    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries += [("[x]", 0, USER_DEFINED)]
    entries += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    rng = random.Random(0)
    texts = [*"▁abcs<>", "ab", "bc", "abc", "▁a", "▁ab", "ca", *extra_pieces]
    entries += [(text, -rng.uniform(2, 9), NORMAL) for text in texts]
    serialized_pieces = b"".join(
        field(
            1,
            field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in entries
    )
    trainer_spec = field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
    return serialized_pieces + trainer_spec + field(3, field(1, b"identity"))


def generate_random_texts(fragments):
    rng = random.Random(0)
    return tuple(
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    )


def test_parity_on_edge_case_texts(model):
    fragments = [*" ▁\n\r\t\0é語😀𓀀.1", " " * 9, "the", "ing", "<s>", "<unk>", "<0x0A>"]
    pieces.verify_parity(
        model, generate_random_texts([*fragments, "e\u0301", "\ufeff"])
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("more", [(), ("c▁a",)], ids=["by word", "across words"])
def test_parity_of_unigram_models(more, byte_fallback):
    fragments = [*"aabbcc  é", "<s>", "<0x41>", "[x]"]
    pieces.verify_parity(
        build_unigram_model(*more, byte_fallback=byte_fallback),
        generate_random_texts(fragments),
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_parity_of_models_with_character_map(rule, byte_fallback):
    whitespace_options = dict(
        add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    normalizer_proto = SentencePieceNormalizer(
        rule_name=rule, **whitespace_options
    ).serialized_model_proto()
    fragments = [
        *"abC  éﬁＷ①\t\n\xa0\u200d\u0301ｶﾞ😀",
        "e\u0301",
        "\u1112\u1161\u11ab",
        "[x]",
    ]
    pieces.verify_parity(
        build_unigram_model(byte_fallback=byte_fallback) + normalizer_proto,
        generate_random_texts(fragments),
    )


def test_parity_mismatch_flags_only_affected_row(model, monkeypatch):
    baseline = pieces.Codec(model).encode(pa.array(["a b", "a odd b", ""])).to_pylist()
    original_encode = SentencePieceProcessor.encode

    def encode_with_mismatch(self, words, **options):
        return original_encode(
            self, [word.replace("odd", "even") for word in words], **options
        )

    monkeypatch.setattr(SentencePieceProcessor, "encode", encode_with_mismatch)
    flagged = pieces.Codec(model).encode(pa.array(["a b", "a odd b", ""])).to_pylist()
    assert [row["parity"] for row in flagged] == [True, False, True]
    assert [row["token_ids"] for row in flagged] == [
        row["token_ids"] for row in baseline
    ]


@pytest.mark.parametrize("content", [b"", b"not a model", b"\x0a\xff"])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="not a"):
        PieceModel.parse(content)


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "  x "),
        (3, "語😀"),
        (3, "語😀"),
        (4, generate_text(0, 100_000)),
    ]
    encoded_df = pieces.encode(table(spark, rows), model)
    actual = encoded_df.withColumn(
        "back", pieces.decode_token_ids("token_ids", model)
    ).collect()
    reference = SentencePieceProcessor(model_proto=model)
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    for row in actual:
        assert row.token_ids == reference.encode(row.text or "")
        assert (row.back, row.n_tokens, row.parity) == (
            row.text or "",
            len(row.token_ids),
            True,
        )
    assert pieces.encode(table(spark, []), model).isEmpty()


def test_literal_whitespace_marker_does_not_round_trip(spark, model):
    encoded_df = pieces.encode(
        table(spark, [(1, "a▁b"), (2, None)]), model, round_trip=True
    )
    assert [row.round_trip for row in encoded_df.sort("doc_id").collect()] == [
        False,
        True,
    ]


def test_decodes_edge_case_token_ids(spark, model):
    hello_ids = SentencePieceProcessor(model_proto=model).encode(
        "Hello", add_bos=True, add_eos=True
    )
    ids_df = spark.createDataFrame(
        [(None,), ([],), (hello_ids,), ([None, 10**6],)], "ids array<int>"
    )
    texts = [
        row[0] for row in ids_df.select(pieces.decode_token_ids("ids", model)).collect()
    ]
    assert texts == ["", "", "Hello", " ⁇  ⁇ "]


def test_query_matches_sentencepiece(spark, model, sample_tables):
    texts = dict(query_duckdb(sample_tables, "SELECT doc_id, text FROM documents"))
    actual = queries.token_ids(spark, sample_tables).toArrow().to_pylist()
    reference = SentencePieceProcessor(model_proto=model)
    assert {row["doc_id"]: row["token_ids"] for row in actual} == {
        doc_id: reference.encode(text) for doc_id, text in texts.items()
    }
    assert all(row["parity"] and row["round_trip"] for row in actual)


def test_overwrites_existing_output_columns(spark, model):
    docs = with_conflicting_columns(
        table(spark, [(1, "the")]), "token_ids", "n_tokens", "parity", "round_trip"
    )
    result = pieces.encode(docs, model, round_trip=True)
    assert sorted(result.columns) == sorted(docs.columns)
    assert [(row.n_tokens, row.parity, row.round_trip) for row in result.collect()] == [
        (1, 1, 1)
    ]
