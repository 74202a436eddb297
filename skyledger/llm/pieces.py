"""SentencePiece encoding and decoding with ``tokenizers``, checked against the reference library.

Each task rebuilds the model once and passes batches to ``tokenizers``, which processes them on
multiple threads. Texts are split into fragments at guaranteed token boundaries, such as between
words, and only fragments missing from the task's cache are tokenized. This gives the same result
as tokenizing whole texts, at a fraction of the cost.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.batches import counts_to_offsets
from skyledger.llm.documents import text_or_empty
from skyledger.llm.piece_model import BYTE, CONTROL, SPACE_MARKER, PieceModel

# Sentinel appended to a fragment's ids when the two libraries encode it differently.
_MISMATCH_ID = -1

# Synthetic texts that exercise normalisation, the space marker, control tokens and byte fallback.
_PARITY_TEST_TEXTS = (
    "",
    " ",
    "Two  words ",
    " a\tb\r\n c",
    "<s> <unk> <0x41>",
    "ﬁne Ｗide café",
    "𓀀 語 ▁ x",
)


def _split_into_fragments(
    offsets: np.ndarray, data: np.ndarray, is_boundary: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split rows at ``is_boundary``. Return each row's first fragment index and all fragments."""
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1], is_split[offsets] = is_boundary, True
    split_points = np.flatnonzero(is_split)
    return np.searchsorted(split_points, offsets), batches.pack_bytes(
        split_points, data
    )


class Codec:
    """Per-task encoder and decoder for Arrow batches."""

    def __init__(self, model_bytes: bytes, num_threads: int = 1):
        # ``tokenizers`` reads these variables to size its thread pool on first use.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))
        self.model = model = PieceModel.parse(model_bytes)
        self._normalise = model.normaliser()
        self._tokenizer = model.tokenizer()
        self._original = model.original(normalising=False)
        self._seams = model.seams()
        self._is_byte = np.array([piece.kind == BYTE for piece in model.pieces])
        self._is_silent = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._encoded, self._decoded = batches.WordCache(
            self._to_ids
        ), batches.WordCache(self._to_text)

    def _to_ids(self, fragments: list[str]) -> Iterator[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            fragments, add_special_tokens=False
        )
        expected = self._original.encode(fragments, num_threads=1)
        for encoding, expected_ids in zip(encodings, expected, strict=True):
            ids = encoding.ids
            yield array(
                "i", ids if ids == expected_ids else [*ids, _MISMATCH_ID]
            ).tobytes()

    def _to_text(self, fragments: list[bytes]) -> Iterator[bytes]:
        ids = [array("i", fragment).tolist() for fragment in fragments]
        return map(
            str.encode, self._tokenizer.decode_batch(ids, skip_special_tokens=False)
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``token_ids`` and whether they match the reference (``parity``)."""
        normalised = map(self._normalise, texts.to_pylist())
        unescaped = pa.array(
            (text.replace(SPACE_MARKER, " ") for text in normalised), pa.large_string()
        )
        offsets, data = batches.unpacked(unescaped)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        row_starts, fragments = _split_into_fragments(
            offsets, data, self._seams.take(byte_pairs)
        )
        id_offsets, ids = batches.unpacked(
            self._encoded(fragments.view(pa.large_string())), np.int32
        )
        id_offsets = id_offsets[row_starts]
        mismatch_positions = np.flatnonzero(ids == _MISMATCH_ID)
        mismatches_before = np.searchsorted(mismatch_positions, id_offsets)
        token_ids = batches.lists(
            id_offsets - mismatches_before, np.delete(ids, mismatch_positions)
        )
        return batches.to_struct_array(
            token_ids=token_ids, parity=np.diff(mismatches_before) == 0
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Only byte pieces depend on adjacent tokens."""
        ids = token_ids.flatten().fill_null(-1).to_numpy().astype(np.int32)
        ids[(ids < 0) | (ids >= len(self.model.pieces))] = self.model.unknown_id
        control_positions = np.flatnonzero(self._is_silent[ids])
        offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        offsets = offsets - np.searchsorted(control_positions, offsets)
        ids = np.delete(ids, control_positions)
        row_starts, fragments = _split_into_fragments(
            offsets, ids, ~self._is_byte[ids[1:]]
        )
        byte_offsets, data = batches.unpacked(self._decoded(fragments))
        texts = batches.pack_bytes(byte_offsets[row_starts], data)
        if self.model.dummy_prefix or self.model.squeezes_spaces:
            has_prefix = self._opens_word[np.append(ids, 0)[offsets[:-1]]]
            texts = pc.if_else(
                has_prefix, pc.binary_slice(texts, 1, len(data) + 1), texts
            )
        return texts.cast(pa.string())

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        """Like ``encode``, but add ``round_trip``: whether decoding reproduces each text."""
        token_ids, parity = self.encode(texts).flatten()
        is_lossless = pc.equal(self.decode(token_ids), texts)
        return batches.to_struct_array(
            token_ids=token_ids, parity=parity, round_trip=is_lossless
        )


def verify_parity(
    model_bytes: bytes, texts: tuple[str, ...] = _PARITY_TEST_TEXTS
) -> None:
    """Raise ``ValueError`` unless whole ``texts`` encode and decode as in the reference library."""
    codec = Codec(model_bytes)
    reference = codec.model.original()
    ids = codec.encode(pa.array(texts)).field("token_ids")
    for text, actual_ids, decoded in zip(
        texts, ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True
    ):
        if actual_ids != reference.encode(text) or decoded != reference.decode(
            actual_ids
        ):
            raise ValueError(f"the rebuilt model differs from the original on {text!r}")


def load_model(path: str | None = None) -> bytes:
    """Read and verify a model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    Only the driver needs the file. The returned bytes are shipped to executors with the tasks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model_bytes = file.read()
    verify_parity(model_bytes)
    return model_bytes


def encode(
    docs: DataFrame, model_bytes: bytes, num_threads: int = 2, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids``, ``n_tokens`` and ``parity`` columns.

    ``parity`` is true if the SentencePiece library encodes every fragment identically. The
    optional ``round_trip`` column is true if decoding the ids reproduces the text. Control token
    strings in the input are treated as ordinary text, and no control tokens are added.

    A null or empty text has no tokens. Rows are processed independently, so null ids, ties,
    duplicate rows and empty tables pass through. Other columns are preserved unless their names
    collide with the new ones.
    """
    batches.limit_arrow_batch_size(docs.sparkSession)
    check_columns = ("parity", "round_trip") if round_trip else ("parity",)

    @F.arrow_udf(
        f"token_ids array<int>, {', '.join(f'{name} boolean' for name in check_columns)}"
    )
    def encode_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model_bytes, num_threads)
        return map(
            codec.encode_and_decode if round_trip else codec.encode, text_batches
        )

    result_col = F.col("token_ids")
    new_columns = {
        "token_ids": result_col.token_ids,
        "n_tokens": F.size(result_col.token_ids).cast("long"),
    }
    encoded_df = docs.withColumn("token_ids", encode_udf(text_or_empty()))
    return encoded_df.withColumns(
        new_columns | {name: result_col[name] for name in check_columns}
    )


def decode_token_ids(
    token_ids: Column | str, model_bytes: bytes, num_threads: int = 2
) -> Column:
    """Decode a column of token id arrays to text.

    Null or empty arrays decode to an empty string, and control tokens are skipped. Null or
    out-of-vocabulary ids decode as the unknown token, and a run of byte pieces that is not valid
    UTF-8 as one U+FFFD per byte. A ``▁`` in the original text decodes as a space.
    """

    @F.arrow_udf("string")
    def decode_udf(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(model_bytes, num_threads).decode, id_batches)

    return decode_udf(token_ids)
