"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

A tokenizer that drops whitespace and splits off punctuation gives the same ids whether a text is
encoded whole or word by word. For such tokenizers, each Python worker caches token ids per word
across tasks and calls the library only on cache misses.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import batches
from skyledger.llm.documents import text_or_empty

# Synthetic texts that detect whether whitespace or word position affects tokenization.
_PROBES = [
    "",
    " \n",
    "Two  words, it's 12 .",
    "a\tb\r\nc\vd\fe",
    "x \u0301y",
    "of the of the",
]
_PROBES += ["Yes, no... e.g. what?! so; a:b"]

# A worker clears its cache once the words and ids exceed this size. The hash table adds 32 MB.
_REMEMBERED_BYTES, _SLOTS = 64 << 20, 1 << 23

_WORDS_AT_ONCE = 256
_IS_LETTER, _IS_STOP = (
    np.isin(range(256), [*s.encode()]) for s in (ascii_letters, ".,:;!?")
)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation so the word has one cache key."""
    offsets, data = batches.unpacked(texts)
    positions = np.flatnonzero(_IS_STOP[data[1:]]) + 1
    positions = positions[_IS_LETTER[data[positions - 1]]]
    offsets = offsets + np.searchsorted(positions, offsets)
    data = np.insert(data, positions, ord(" "))
    return batches.pack_bytes(offsets, data).view(pa.large_string())


def _encoded(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        enc.ids for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return batches.counts_to_offsets(list(map(len, ids))), np.fromiter(
        chain(*ids), np.int32
    )


class _RaggedBuffer:
    """An append-only ragged array stored as flat offsets and values. Entry 0 is empty."""

    def __init__(self, typecode: str):
        self._offsets = array("i", [0, 0])
        self._values = array(typecode)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def extend(self, end_offsets: np.ndarray, values: np.ndarray) -> None:
        self._offsets.frombytes(
            (end_offsets + len(self._values)).astype(np.int32).tobytes()
        )
        self._values.frombytes(values.tobytes())

    def lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.asarray(self._offsets), np.asarray(self._values)
        )


class _WordTokenCache:
    """A direct-mapped cache of words to token ids. A slot collision evicts the earlier word."""

    def __init__(self, tokenizer: Tokenizer):
        vocab = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._tokenizer = tokenizer
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True
        self._forget()

    def _forget(self) -> None:
        self._slots, self._words, self._ids = (
            np.zeros(_SLOTS, np.int32),
            _RaggedBuffer("B"),
            _RaggedBuffer("i"),
        )

    def _ends_and_ids(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's end offset and the flattened token ids.

        As a fast path, alphabetic words are encoded as one text if the tokens mark word endings.
        """
        if "".join(words).isalpha() and self._ends_word.any():
            _, ids = _encoded(self._tokenizer, [" ".join(words)])
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return word_ends + 1, ids
        offsets, ids = _encoded(self._tokenizer, words)
        return offsets[1:], ids

    def token_ids(self, words: pa.Array) -> pa.ListArray:
        cache_bytes = self._words.lists().nbytes + self._ids.lists().nbytes
        if cache_bytes > _REMEMBERED_BYTES or len(self._words) != len(self._ids):
            self._forget()
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = (
            np.fromiter(map(hash, distinct_words), np.int64, len(distinct_words))
            % _SLOTS
        )
        entry_ids = self._slots[slots]
        cached = self._words.lists().take(entry_ids)
        cached = batches.pack_bytes(cached.offsets.to_numpy(), cached.values.to_numpy())
        misses = np.flatnonzero(
            pc.not_equal(cached, encoded.dictionary.cast(cached.type))
        )
        misses = misses[
            pc.sort_indices(pc.utf8_is_alpha(encoded.dictionary.take(misses)))
        ]
        self._slots[slots[misses]] = entry_ids[misses] = len(self._words) + np.arange(
            len(misses)
        )
        offsets, word_bytes = batches.unpacked(encoded.dictionary.take(misses))
        self._words.extend(offsets[1:], word_bytes)
        for word_batch in batched(distinct_words[misses], _WORDS_AT_ONCE):
            self._ids.extend(*self._ends_and_ids(word_batch))
        return self._ids.lists().take(entry_ids).take(encoded.indices)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer and whether it can be applied word by word."""

    serialised: str
    by_word: bool = False

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.serialised)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _lexicon(self) -> _WordTokenCache:
        return _WordTokenCache(self._tokenizer)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if not self.by_word:
            return _encoded(self._tokenizer, texts.to_pylist())
        word_offsets, words = batches.split_words(_separate_punctuation(texts))
        ids = self._lexicon.token_ids(words)
        return ids.offsets.to_numpy()[word_offsets], ids.values.to_numpy()


def load_vocabulary(path: str, by_word: bool = False) -> Vocabulary:
    """Load a tokenizer file, resolving a relative ``path`` against ``TOKENIZER_DIR``.

    Set ``by_word`` for a tokenizer that encodes each word independently. This is checked on probe
    texts, and a mismatch raises ``ValueError``.
    """
    serialised = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    if by_word:
        encodings = (
            Vocabulary(serialised, mode).token_ids(pa.array(_PROBES))
            for mode in (True, False)
        )
        if not all(map(np.array_equal, *encodings)):
            raise ValueError(f"{path} does not encode a text as it encodes its words")
    return Vocabulary(serialised, by_word)


def make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, end_id: int | None
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that tasks use to encode non-null texts as lists of token ids."""
    batches.limit_arrow_batch_size(spark)
    # Broadcast the tokenizer (a few MB). Workers reuse the value, and its cache, across tasks.
    broadcast = spark.sparkContext.broadcast({"fields": astuple(vocabulary)})

    def to_token_ids(texts: pa.Array) -> pa.Array:
        worker_vocab = broadcast.value.setdefault(
            "loaded", Vocabulary(*broadcast.value["fields"])
        )
        offsets, ids = worker_vocab.token_ids(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return batches.lists(offsets, ids)

    return to_token_ids


def encode(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int | None = None
) -> DataFrame:
    """Add the ``token_ids`` of each full ``text``, appending ``end_id`` if given.

    Special tokens, padding and truncation are disabled regardless of the tokenizer file. Null or
    empty text yields only the end id. Rows are encoded independently and keep their order, so null
    ids, duplicate ids and rows, and empty inputs pass through. Other columns are preserved, except
    that an existing ``token_ids`` column is overwritten.
    """
    encode_udf = F.arrow_udf(
        make_encoder(docs.sparkSession, vocabulary, end_id), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))
