"""String subsequence kernel (Lodhi et al., 2002) between sentences, and its text segmentation.

Word similarity is based on shared subsequences: five symbols in the same order, not necessarily
adjacent. Both word boundaries count as symbols, and a shorter word is a single subsequence. Each
gap decays a subsequence's weight. This makes the kernel robust to inserted, doubled or omitted
letters, which is how insults are obfuscated to evade word lists.

Subsequences extend across spaces, over up to three words: the similarity of two word n-grams is the
product of their word similarities. The kernel between two sentences sums over all their n-grams.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import batches
from skyledger.llm.batches import counts_to_offsets, owners, concat_ranges, run_offsets

_ORDER, _DECAY, _MOST_GAPS = 5, 0.8, 2

# The normalised kernel is raised to this power, so that unrelated words score close to zero.
_KERNEL_DEGREE = 2

# The word index, subsequence hash and gap count are packed into a single integer sort key.
_WORDS_AT_ONCE, _CODE_BITS = 512, 52
_CODE_MASK = (1 << _CODE_BITS) - 1

_LONGEST_WORD = 64
_LONGEST_SENTENCE = 24
_SPELT_OUT_LETTERS = 4

# Common leetspeak substitutions for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_NOT_LETTERS = re.compile(r"[\W\d_]+")

# Obfuscation patterns: a repeated letter ("lllong") and an interleaved filler ("bxextxwxexexn").
_STRETCHED = re.compile(r"(.)\1\1+")
_INTERLEAVED = re.compile(r".(.)(?:.\1){2,}.")

# Scripts that are written without spaces. Each of their characters is treated as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

MAX_PHRASE_WORDS = 3

# Start positions and scores of the word n-grams with non-zero similarity to a phrase.
Match = tuple[np.ndarray, np.ndarray]


class Sentences(NamedTuple):
    """Segmented texts: ``text_offsets`` index the sentences, and ``offsets`` index the ``words``.

    ``runs_on`` is true for a word unless sentence-final punctuation or the end of its text follows.
    """

    text_offsets: np.ndarray
    offsets: np.ndarray
    words: pa.Array
    runs_on: np.ndarray


def _split_bounded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    if batches.unpacked(texts)[1].max(initial=0) >= "ก".encode()[0]:
        texts = pc.replace_substring_regex(texts, "[。！？]", ". ")
        texts = pc.replace_substring_regex(texts, f"({_UNSPACED_SCRIPTS})", r" \1 ")
    offsets, words = batches.split_words(texts)
    if (pc.max(pc.binary_length(words)).as_py() or 0) <= _LONGEST_WORD:
        return offsets, words
    long_word_pattern = rf"([^ \t-\r]{{{_LONGEST_WORD}}})"
    return batches.split_words(
        pc.replace_substring_regex(texts, long_word_pattern, r"\1 ")
    )


def _subdivide_offsets(offsets: np.ndarray, max_length: int) -> np.ndarray:
    n_parts = -(-np.diff(offsets) // max_length)
    return np.append(
        np.repeat(offsets[:-1], n_parts) + max_length * concat_ranges(0, n_parts),
        offsets[-1],
    )


def _find_split_word_suffixes(
    words: pa.Array, codes: np.ndarray, split_words: Sequence[str]
) -> np.ndarray:
    """Return the positions in ``codes`` that form one of ``split_words`` with the previous word."""
    halves = (
        pc.split_pattern(pa.array(split_words, pa.string()), " ")
        .flatten()
        .dictionary_encode()
    )
    half_ids = halves.indices.to_numpy().astype(np.int64)
    vocab_size = len(halves.dictionary)
    token_ids = pc.index_in(words, halves.dictionary).fill_null(-1).to_numpy()[codes]
    pair_starts = np.flatnonzero((token_ids[:-1] >= 0) & (token_ids[1:] >= 0))
    pair_keys = (
        token_ids[pair_starts] * np.int64(vocab_size) + token_ids[pair_starts + 1]
    )
    return (
        pair_starts[np.isin(pair_keys, half_ids[::2] * vocab_size + half_ids[1::2])] + 1
    )


def split_sentences(texts: pa.Array, split_words: Sequence[str] = ()) -> Sentences:
    """Split texts into sentences of lower-case words, joining spelt-out words such as "w o r d".

    The halves of ``split_words``, such as "stu pid", are joined too. Overlong words and sentences
    are split further, so that a match is not diluted by its context.
    """
    text_offsets, tokens = _split_bounded_words(texts)
    tokens = tokens.dictionary_encode()
    vocab = tokens.dictionary
    codes = tokens.indices.to_numpy()
    normalised = pc.utf8_lower(
        pc.ascii_trim(vocab, string.punctuation.replace("$", ""))
    )
    byte_offsets, data = batches.unpacked(vocab)
    is_sentence_end = np.isin(data[byte_offsets[1:] - 1], list(b".!?"))[codes]

    is_unspaced = pc.match_substring_regex(
        normalised, f"^{_UNSPACED_SCRIPTS}"
    ).to_numpy(zero_copy_only=False)
    is_letter = ((pc.utf8_length(normalised).to_numpy() <= 1) & ~is_unspaced)[codes]
    runs = run_offsets(is_letter, owners(text_offsets))
    is_spelt_out = is_letter & np.repeat(
        np.diff(runs) >= _SPELT_OUT_LETTERS, np.diff(runs)
    )
    is_word_start = np.append(~is_spelt_out, True)
    is_word_start[_subdivide_offsets(runs, _LONGEST_WORD)] = True
    is_word_start[_find_split_word_suffixes(normalised, codes, split_words)] = False
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    byte_offsets, data = batches.unpacked(normalised.take(tokens.indices))
    words = batches.pack_bytes(byte_offsets[word_starts], data).cast(pa.large_string())

    text_word_offsets = np.searchsorted(word_starts, text_offsets)
    is_sentence_start = np.append(True, is_sentence_end[word_starts[1:] - 1])
    is_sentence_start[text_word_offsets] = True
    offsets = _subdivide_offsets(np.flatnonzero(is_sentence_start), _LONGEST_SENTENCE)
    return Sentences(
        np.searchsorted(offsets, text_word_offsets),
        offsets,
        words,
        ~is_sentence_start[1:],
    )


def split_sentences_batched(texts: pa.Array) -> Sentences:
    """Run ``split_sentences`` in batches to reduce peak memory on large inputs."""
    sizes = pc.binary_length(texts).to_numpy()
    results = [
        split_sentences(texts[batch])
        for batch in batches.slices_by_size(sizes, 1 << 20)
    ]
    text_offsets, offsets, words, runs_on = zip(
        *results or [split_sentences(texts)], strict=True
    )
    merged_offsets = (
        counts_to_offsets(np.concatenate([*map(np.diff, arrays)]))
        for arrays in (text_offsets, offsets)
    )
    return Sentences(*merged_offsets, pa.chunked_array(words), np.concatenate(runs_on))


def _encode_padded_word(word: str) -> bytes:
    word = unicodedata.normalize("NFKC", word)
    if not word.isalpha():
        word = "" if _NOT_LETTERS.fullmatch(word) else word.translate(_LEETSPEAK_TABLE)
        word = _NOT_LETTERS.sub("", word)
    if _STRETCHED.search(word):
        # Most repeated letters were originally single; keep two if the word would be too short.
        collapsed = _STRETCHED.sub(r"\1", word)
        word = collapsed if len(collapsed) > 3 else _STRETCHED.sub(r"\1\1", word)
    elif word[1:2] == word[3:4] and _INTERLEAVED.fullmatch(word):
        word = word[::2]
    return (word and f"<{word}>".ljust(_ORDER, ">")).encode("utf-32-le")


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's L2-normalised subsequence vector as (word indices, hashes, weights)."""
    padded_words = list(map(_encode_padded_word, words))
    code_points = np.frombuffer(b"".join(padded_words), "<u4").astype(np.uint64)
    word_idx = owners(counts_to_offsets(list(map(len, padded_words))) // 4)
    char_hashes = [
        batches.mix64(code_points * _ORDER + pos).view(np.int64)
        for pos in range(_ORDER)
    ]
    keys = []
    for n_gaps in range(_MOST_GAPS + 1):
        span = n_gaps + _ORDER - 1
        starts = np.flatnonzero(word_idx[:-span] == word_idx[span:])
        base_key = word_idx[starts] << (_CODE_BITS + 2) | n_gaps
        endpoint_hash = char_hashes[0][starts] + char_hashes[-1][starts + span]
        for steps in combinations(range(1, span), _ORDER - 2):
            code = endpoint_hash + sum(
                char_hashes[pos][starts + step] for pos, step in enumerate(steps, 1)
            )
            keys.append(base_key | (code & _CODE_MASK) << 2)
    keys = np.sort(np.concatenate(keys))
    run_starts = run_offsets(keys >> 2)[:-1]
    weights = np.add.reduceat(
        (_DECAY ** np.arange(_MOST_GAPS + 1))[keys & 3], run_starts
    )
    keys = keys[run_starts] >> 2
    word_idx = keys >> _CODE_BITS
    return (
        word_idx,
        keys & _CODE_MASK,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )


class LandmarkKernel:
    """Kernel between arbitrary words and fixed landmarks, using an inverted subsequence index."""

    def __init__(self, landmarks: Sequence[str]):
        landmark_idx, codes, weights = _subsequence_features(landmarks)
        order = np.argsort(codes)
        self._size = len(landmarks)
        self._landmark = landmark_idx[order]
        self._weights = weights[order]
        self._offsets = run_offsets(codes[order])
        self._codes = pd.Index(codes[order][self._offsets[:-1]])

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix (one row per word, one column per landmark) in row blocks."""
        for start in range(0, max(len(words), 1), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE]
            word_idx, codes, weights = _subsequence_features(batch)
            code_idx = self._codes.get_indexer(codes)
            hits = np.flatnonzero(code_idx >= 0)
            counts = np.diff(self._offsets)[code_idx[hits]]
            postings = concat_ranges(self._offsets[code_idx[hits]], counts)
            flat_idx = (
                np.repeat(word_idx[hits] * self._size, counts)
                + self._landmark[postings]
            )
            products = np.repeat(weights[hits], counts) * self._weights[postings]
            cosines = np.bincount(flat_idx, products, len(batch) * self._size).astype(
                np.float32
            )
            yield math.prod([cosines] * _KERNEL_DEGREE).reshape(len(batch), self._size)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the full kernel matrix by concatenating ``blocks``."""
        return np.concatenate(list(self.blocks(words)))

    def weighted(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by per-landmark weights without materialising the matrix."""
        return np.concatenate([block @ weights for block in self.blocks(words)])


class PhraseKernel:
    """Kernel between word n-grams and landmark phrases, whose vocabulary is ``words``."""

    def __init__(self, phrases: Sequence[str]):
        self.words = sorted({word for phrase in phrases for word in phrase.split(" ")})
        self._phrases = [
            list(map(self.words.index, phrase.split(" "))) for phrase in phrases
        ]

    def gram(self) -> np.ndarray:
        """Return the Gram matrix of the phrases."""
        similarity = LandmarkKernel(self.words).matrix(self.words)
        gram = np.eye(len(self._phrases))
        for (row, left), (column, right) in product(enumerate(self._phrases), repeat=2):
            gram[row, column] = (
                similarity[left, right].prod() if len(left) == len(right) else 0
            )
        return gram

    def matches(
        self, similarity: np.ndarray, codes: np.ndarray, has_next: np.ndarray
    ) -> Iterator[Match]:
        """Yield each phrase's matches in the dictionary-encoded word sequence ``codes``.

        ``similarity`` has one row per code and one column per entry in ``words``.
        """
        for first, *rest in self._phrases:
            starts = np.flatnonzero((similarity[:, first] > 0)[codes])
            scores = similarity[codes[starts], first]
            for step, column in enumerate(rest):
                scores = scores[has_next[starts + step]]
                starts = starts[has_next[starts + step]]
                scores = scores * similarity[codes[starts + step + 1], column]
            yield starts[scores > 0], scores[scores > 0]
