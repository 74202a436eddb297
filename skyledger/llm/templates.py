"""Convert text to templates, replacing numbers, names and units with typed placeholders.

"Alice runs 5 km" and "BOB RUNS twelve miles!" both become ``<name> runs <number> <unit>``. Tokens
are compared case-insensitively, and punctuation is dropped. All operations work on token hashes.

No single rule separates names from ordinary words: "Will" can be either, and a copy may have lost
its casing. So every text has three template variants (the ``reading`` field), and a match in any of
them counts. The first has no placeholders, the second detects names from the benchmark's casing,
and the third from the text's own capitalisation.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import batches
from skyledger.llm.batches import hash_words, counts_to_offsets, concat_ranges
from skyledger.llm.bloom import BloomFilter

WINDOWS_SCHEMA = """array<struct<
    start: int, window: long, size: int, words: int, reading: int, slots: array<long>>>"""
ITEM_SCHEMA = f"item_tokens long, family long, variety long, windows {WINDOWS_SCHEMA}"

# A token is a hash with its kind in the two lowest bits and a capitalisation flag in the next bit.
WORD, NUMBER, NAME, UNIT = range(4)
KINDS = _CAPITAL = 4
_FLAG_BITS = 3

_BY_BENCHMARK = 1

# Matches a number with separators, a Chinese or Japanese character, a symbol, or a run of letters.
_TOKEN = re.compile(r"[^\W\d_぀-鿿]+|\d+(?:[.,/:]\d+)*|[぀-鿿%$€£¥°+=×÷]")
_SENTENCE_END = r"""[.!?:]["'”’)\]]*\s|[\n。！？]"""

# English number words, and common units of measure and currency.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
_UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint
    quart gallon second minute hour day week month year cent dollar euro degree""".split()
_UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES)]
_UNITS += """mm cm m km inch inches foot feet ft yd mg g kg oz lb lbs ml l sec min hr hrs mph kph
    percent % $ € £ ¥ °""".split()

# English words that often start a sentence or question, so capitalisation does not imply a name.
_OPENERS = (
    """a after an at calculate compute convert each find for he how i if in is it on she
    solve the then there they this we what when where which who why you""".split()
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(unicodedata.normalize("NFKC", text))


def _values(tokens: Iterable[str]) -> np.ndarray:
    return hash_words(map(str.casefold, tokens)) << _FLAG_BITS


def _are_capitalised(tokens: list[str]) -> np.ndarray:
    return np.array([token[0].isupper() for token in tokens], bool)


def spellings(texts: pa.Array) -> pa.Array:
    """Return each text's tokens as structs of a hash ``value`` and a ``capitalised`` flag."""
    token_lists = list(map(_tokenize, texts.to_pylist()))
    tokens = list(chain.from_iterable(token_lists))
    token_structs = batches.to_struct_array(
        value=_values(tokens).view(np.int64), capitalised=_are_capitalised(tokens)
    )
    return batches.lists(counts_to_offsets(list(map(len, token_lists))), token_structs)


class Tokens(NamedTuple):
    """The ``typed`` tokens of a batch, with the start offset of each text and each sentence."""

    offsets: np.ndarray
    sentence_offsets: np.ndarray
    typed: np.ndarray

    def room(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.typed)
        )


@dataclass(frozen=True)
class Canonicaliser:
    """Classifies tokens by kind, using the benchmark's casing to detect names.

    A word that ever appears in ``lower_case`` in the benchmark is not a name. Any other word is a
    name if it is ``capitalised`` in the benchmark or in the text being tokenised.
    """

    lower_case: BloomFilter
    capitalised: BloomFilter

    def _typed(self, chunks: list[str]) -> Iterator[bytes]:
        token_lists = list(map(_tokenize, chunks))
        tokens = list(chain.from_iterable(token_lists))
        hashes = _values(tokens)
        is_numeric = np.array([token[0].isdecimal() for token in tokens], bool)
        may_be_name = ~np.isin(hashes, _values(_OPENERS))
        is_capitalised = _are_capitalised(tokens)
        is_name = may_be_name & (is_capitalised | self.capitalised.holds(hashes))
        conditions = {
            NUMBER: is_numeric | np.isin(hashes, _values(_NUMBER_WORDS)),
            UNIT: np.isin(hashes, _values(_UNITS)),
            NAME: is_name & ~self.lower_case.holds(hashes),
        }
        flags = np.select(list(conditions.values()), list(conditions), WORD)
        flags += _CAPITAL * (
            may_be_name & is_capitalised & np.isin(flags, (WORD, NAME))
        )
        data = (hashes | flags.astype(np.uint64)).tobytes()
        offsets = counts_to_offsets(list(map(len, token_lists)))
        return (
            data[start:end]
            for start, end in pairwise((offsets * hashes.itemsize).tolist())
        )

    def tokens(
        self, texts: Iterable[pa.Array], split_sentences: bool = False
    ) -> Iterator[Tokens]:
        """Yield each batch's tokens. Without ``split_sentences``, a text is a single sentence."""
        token_cache = batches.WordCache(self._typed)
        for batch in texts:
            text_offsets = np.arange(len(batch) + 1)
            if split_sentences:
                sentences = pc.split_pattern_regex(batch, _SENTENCE_END)
                text_offsets = sentences.offsets.to_numpy()
                batch = sentences.flatten()
            word_offsets, chunks = batches.split_words(batch)
            chunk_offsets, tokens = batches.unpacked(token_cache(chunks), np.uint64)
            yield Tokens(
                chunk_offsets[word_offsets[text_offsets]],
                chunk_offsets[word_offsets],
                tokens,
            )


class _TemplateVariant:
    """One template variant of a batch. Prefix sums give any window's rolling hash in O(1)."""

    def __init__(
        self,
        number: int,
        token_hashes: np.ndarray,
        kinds: np.ndarray,
        powers: np.ndarray,
    ):
        is_slot = kinds != WORD
        self._number = number
        self._inverse_powers = powers[1]
        self._slots = (token_hashes | kinds)[is_slot]
        self._slots_before = counts_to_offsets(is_slot)
        self._sums = np.zeros(len(token_hashes) + 1, np.uint64)
        np.cumsum(
            np.where(is_slot, kinds, token_hashes) * powers[0, 1:], out=self._sums[1:]
        )

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self._sums[start + size] - self._sums[start]) * self._inverse_powers[
            start
        ]

    def windows(
        self, start: np.ndarray, size: np.ndarray | int, width: int
    ) -> pa.RecordBatch:
        """Return the ``WINDOWS_SCHEMA`` fields. Windows longer than ``width`` list no slots."""
        size = np.broadcast_to(size, start.shape)
        n_slots = self._slots_before[start + size] - self._slots_before[start]
        n_listed = n_slots * (size <= width)
        slot_values = self._slots[
            concat_ranges(self._slots_before[start], n_listed)
        ].view(np.int64)
        return pa.record_batch(
            {
                "start": start,
                "window": self.hashes(start, size).view(np.int64),
                "size": size.astype(np.int32),
                "words": (size - n_slots).astype(np.int32),
                "reading": np.full(len(start), self._number, np.int32),
                "slots": batches.lists(counts_to_offsets(n_listed), slot_values),
            }
        )


def _build_template_variants(typed_tokens: np.ndarray) -> list[_TemplateVariant]:
    powers = np.ones((2, len(typed_tokens) + 1), np.uint64)
    powers[:, 1:] = np.array(
        [[_HASH_MULTIPLIER], [pow(_HASH_MULTIPLIER, -1, 2**64)]], np.uint64
    )
    np.cumprod(powers, axis=1, out=powers)
    hashes = typed_tokens >> _FLAG_BITS << _FLAG_BITS
    kinds = typed_tokens & (KINDS - 1)
    kinds_by_case = np.where(
        typed_tokens & _CAPITAL, np.uint64(NAME), kinds * (kinds != NAME)
    )
    kinds_per_variant = np.zeros_like(kinds), kinds, kinds_by_case
    return [
        _TemplateVariant(i, hashes, variant_kinds, powers)
        for i, variant_kinds in enumerate(kinds_per_variant)
    ]


def _group_by_text(offsets: np.ndarray, windows: pa.RecordBatch) -> pa.ListArray:
    windows = windows.sort_by("start")
    window_offsets = np.searchsorted(windows["start"], offsets)
    start = (
        windows["start"].to_numpy() - offsets[batches.owners(window_offsets)]
    ).astype(np.int32)
    return batches.lists(
        window_offsets,
        windows.set_column(0, "start", pa.array(start)).to_struct_array(),
    )


def items(tokens: Tokens, width: int) -> pa.StructArray:
    """Build an ``ITEM_SCHEMA`` struct for each text.

    The windows are the whole text and all sliding windows of ``width``, twice that, and so on.
    Texts in the same ``family`` differ only in their slots. ``variety`` counts distinct tokens.
    """
    starts = tokens.offsets[:-1]
    lengths = np.diff(tokens.offsets)
    remaining = tokens.room()
    variants = _build_template_variants(tokens.typed)
    spans = [(starts[lengths > 0], lengths[lengths > 0])]
    while (size := width << len(spans) - 1) < lengths.max(initial=0):
        spans.append(
            (
                np.flatnonzero(
                    (remaining >= size) & np.repeat(lengths > size, lengths)
                ),
                size,
            )
        )
    window_batches = [
        variant.windows(*span, width) for variant in variants for span in spans
    ]
    distinct_counts = [
        len(np.unique(tokens.typed[start:end]))
        for start, end in pairwise(tokens.offsets)
    ]
    return batches.to_struct_array(
        item_tokens=lengths,
        family=variants[_BY_BENCHMARK].hashes(starts, lengths).view(np.int64),
        variety=np.array(distinct_counts, np.int64),
        windows=_group_by_text(tokens.offsets, pa.concat_batches(window_batches)),
    )


@dataclass(frozen=True)
class WindowMatcher:
    """Finds candidate matches between texts and benchmark items using Bloom filters.

    ``known`` holds the items' windows of the base ``width``, and ``seeds`` their seeds of all
    ``sizes``. A seed shorter than ``anywhere`` must span whole sentences or lines, and one shorter
    than ``sentence`` must span a whole text.
    """

    known: BloomFilter
    width: int
    seeds: BloomFilter
    sizes: Sequence[int]
    anywhere: int
    sentence: int

    @property
    def needs_sentences(self) -> bool:
        """Whether matching requires sentence boundaries."""
        return any(self.sentence <= size < self.anywhere for size in self.sizes)

    def _places(self, tokens: Tokens, remaining: np.ndarray, size: int) -> np.ndarray:
        if size >= self.anywhere:
            return np.flatnonzero(remaining >= size)
        boundaries = (
            tokens.sentence_offsets if size >= self.sentence else tokens.offsets
        )
        start = np.intersect1d(boundaries, boundaries - size)
        return start[remaining[start] >= size]

    def windows(self, tokens: Tokens) -> pa.ListArray:
        """Return each text's candidate windows as ``WINDOWS_SCHEMA``; empty if no seed matches."""
        remaining, window_batches = tokens.room(), []
        short_sizes = {self.width, *(size for size in self.sizes if size < self.width)}
        starts_by_size = {
            size: self._places(tokens, remaining, size) for size in short_sizes
        }
        for variant in _build_template_variants(tokens.typed):
            base_starts = starts_by_size[self.width]
            base_starts = base_starts[
                self.known.holds(variant.hashes(base_starts, self.width))
            ]
            window_batches.append(variant.windows(base_starts, self.width, self.width))
            for size in set(self.sizes) - {self.width}:
                # A seed longer than the base width always starts with a known window.
                start = (
                    starts_by_size[size]
                    if size in starts_by_size
                    else base_starts[remaining[base_starts] >= size]
                )
                start = start[self.seeds.holds(variant.hashes(start, size))]
                window_batches.append(variant.windows(start, size, self.width))
        candidates = pa.concat_batches(window_batches)
        start = candidates["start"].to_numpy()
        window_hashes = candidates["window"].to_numpy()
        text_ids = np.searchsorted(tokens.offsets, start, "right")
        _, unique_idx = np.unique(
            np.stack([start, window_hashes]), axis=1, return_index=True
        )
        has_seed = np.isin(
            text_ids[unique_idx],
            text_ids[self.seeds.holds(window_hashes.view(np.uint64))],
        )
        return _group_by_text(tokens.offsets, candidates.take(unique_idx[has_seed]))
