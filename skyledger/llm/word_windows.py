"""Compute digests of fixed-width sliding windows of words, ignoring sentence boundaries.

One digest per window would be larger than the text, so adjacent windows are grouped into segments.
A window's anchor is its minimizer, the short word n-gram with the smallest hash (Roberts et al.,
2004), and a segment spans all windows that share one anchor. Identical windows have identical
anchors, so a duplicate window can only occur in another segment with the same anchor.
"""

from __future__ import annotations

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm import batches

_WORD_PATTERN = re.compile(r"\S+\s*")


class _TokenizedWords(NamedTuple):
    """Each word's hash, text index, start offset and end offset (including trailing whitespace)."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _normalise_words(text: str) -> list[str]:
    if unicodedata.is_normalized("NFKC", text):
        return text.casefold().split()
    # Split first, because NFKC normalisation can introduce a space inside a word.
    return [unicodedata.normalize("NFKC", word).casefold() for word in text.split()]


def _words(texts: list[str], text_ends: np.ndarray) -> _TokenizedWords:
    """Split ``texts`` into words, shifting offsets so each text ends at its ``text_ends`` value."""
    hashes = [np.empty(0, np.uint64)]
    word_lengths = []
    word_counts = []
    for text in texts:
        hashes.append(batches.hash_words(_normalise_words(text)))
        word_lengths += map(len, _WORD_PATTERN.findall(text))
        word_counts.append(len(hashes[-1]))
    word_offsets = batches.counts_to_offsets(word_counts)
    char_offsets = batches.counts_to_offsets(word_lengths)
    text = batches.owners(word_offsets)
    shift = (text_ends - char_offsets[word_offsets[1:]])[text]
    start, end = (
        (bound + shift).astype(np.int32)
        for bound in (char_offsets[:-1], char_offsets[1:])
    )
    return _TokenizedWords(np.concatenate(hashes), text, start, end)


def _window_starts(words: _TokenizedWords, width: int) -> np.ndarray:
    end_text_idx = words.text[width - 1 :]
    return np.flatnonzero(words.text[: len(end_text_idx)] == end_text_idx)


def _select_anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and position for the window at each word. Ties go to the leftmost."""
    num_words = len(hashes)
    ngram_size = -(-width // 3)
    ngram_hashes = np.zeros(num_words + width, np.uint64)
    for offset in range(min(ngram_size, num_words)):
        ngram_hashes[: num_words - offset] = (
            batches.mix64(ngram_hashes[: num_words - offset]) + hashes[offset:]
        )
    min_hashes = ngram_hashes[:num_words].copy()
    min_offsets = np.zeros(num_words, np.int32)
    for offset in range(1, width - ngram_size + 1):
        candidates = ngram_hashes[offset : offset + num_words]
        min_offsets[candidates < min_hashes] = offset
        np.minimum(min_hashes, candidates, out=min_hashes)
    return min_hashes.view(np.int64), np.arange(num_words) + min_offsets


def _build_span_structs(
    words: _TokenizedWords,
    start_idx: np.ndarray,
    stop_idx: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    hashes = memoryview(words.hashes)
    digests = bytearray()
    for span in map(slice, start_idx.tolist(), stop_idx.tolist()):
        digests += xxhash.xxh3_128_digest(hashes[span])
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    start = words.start[start_idx]
    end = words.end[stop_idx - 1]
    word_counts = (stop_idx - start_idx).astype(np.int32)
    return batches.to_struct_array(
        start=start, end=end, words=word_counts, high=high, low=low, **extra_fields
    )


def segment_texts(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's segments with their offsets, word count, digest halves and anchor."""
    text_list = texts.to_pylist()
    words = _words(text_list, np.fromiter(map(len, text_list), np.int64))
    window_starts = _window_starts(words, width)
    anchor_hashes, anchor_positions = _select_anchors(words.hashes, width)
    bounds = batches.run_offsets(anchor_positions[window_starts])
    start_idx = window_starts[bounds[:-1]]
    stop_idx = window_starts[bounds[1:] - 1] + width
    offsets = np.searchsorted(words.text[start_idx], np.arange(len(text_list) + 1))
    return batches.lists(
        offsets,
        _build_span_structs(
            words, start_idx, stop_idx, anchor=anchor_hashes[start_idx]
        ),
    )


def windows(texts: pa.Array, segments: pa.Array, width: int) -> pa.Array:
    """Expand each text's ``segments`` into windows, in ``segment_texts`` format without anchors."""
    offsets = batches.counts_to_offsets(segments.value_lengths().to_numpy())
    starts, ends = (
        segments.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    text_list = texts.to_pylist()
    spans = zip(batches.owners(offsets), starts, ends, strict=True)
    words = _words(
        [text_list[text_idx][start:end] for text_idx, start, end in spans], ends
    )
    window_starts = _window_starts(words, width)
    offsets = np.searchsorted(words.text[window_starts], offsets)
    return batches.lists(
        offsets, _build_span_structs(words, window_starts, window_starts + width)
    )
