"""MinHash signatures over word shingles, and the pairwise comparisons run within each tile.

A tile is a bounded group of documents co-located in one Spark task. Its rows are sorted by
``label``. Documents with the same label are already connected, so they are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm import batches
from skyledger.llm.batches import mix64, counts_to_offsets, concat_ranges, run_offsets

_VALUE_BITS = 48
_PAIR_BATCH_SIZE = 1 << 17


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left) + right


def _combine_exact_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pd.factorize((left << 32) | right)[0]


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


@dataclass(frozen=True)
class MinHash:
    """MinHash near-duplicate matching with a similarity threshold and a false negative bound.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text's shingle set
    holds its distinct n-grams of ``shingle_words`` words, or a single shingle if it is shorter. Two
    texts are linked if the Jaccard similarity of their sets is at least ``similarity``. A pair at
    the threshold is missed with probability below ``miss_rate``, and more similar pairs far less.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a pair to become a candidate."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(sum(prob <= self.miss_rate for prob in binomial_cdf), 1)

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            numerator.astype(np.int64) * threshold.denominator
            >= denominator.astype(np.int64) * threshold.numerator
        )

    def _sets(self, texts: pa.Array, exact: bool) -> list[np.ndarray]:
        """Return each text's shingle set, as hashes or as ``exact`` ids valid only within this call."""
        offsets, words = batches.split_words(pc.ascii_lower(texts))
        words = words.dictionary_encode()
        if exact:
            word_ids = words.indices.to_numpy().astype(np.int64) + 1
            combine = _combine_exact_ids
        else:
            hashes = batches.hash_words(words.dictionary.to_numpy(zero_copy_only=False))
            word_ids = hashes[words.indices.to_numpy()]
            combine = _combine_hashes
        # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
        word_counts = np.diff(offsets)
        padding = self.shingle_words - 1
        starts = counts_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, word_ids.dtype)
        padded[concat_ranges(starts[:-1], word_counts)] = word_ids
        shingles = padded[: starts[-1]]
        for shift in range(1, self.shingle_words):
            shingles = combine(shingles, padded[shift : starts[-1] + shift])
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        return [
            _dedup_sorted(shingles[start : start + n])
            for start, n in zip(starts, shingle_counts, strict=False)
        ]

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles``, ``set_digest`` and two encodings of its signature.

        ``tokens`` packs each coordinate's index and value into one integer. ``sketch`` keeps only
        one byte per token, so comparing sketches can overcount collisions but never misses one.
        """
        shingle_sets = self._sets(texts, exact=False)
        sizes = np.array(list(map(len, shingle_sets)), np.int64)
        shingles = mix64(np.concatenate([np.empty(0, np.uint64), *shingle_sets]))
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = np.empty((len(starts), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(mix64(coordinates + 1) | 1):
            min_hashes[:, coordinate] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        tokens = (
            (coordinates << _VALUE_BITS) | (mix64(min_hashes) >> (64 - _VALUE_BITS))
        ).ravel()
        offsets = counts_to_offsets(np.minimum(sizes, 1) * self.coordinates)
        return batches.to_struct_array(
            n_shingles=sizes,
            set_digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            tokens=batches.lists(offsets, tokens.view(np.int64)),
            sketch=batches.pack_bytes(offsets, tokens.astype(np.uint8)).cast(
                pa.binary()
            ),
        )

    def _sketches(self, batch: pa.RecordBatch) -> np.ndarray:
        return batches.unpacked(batch["sketch"])[1].reshape(
            len(batch), self.coordinates
        )

    def colliding(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each ``node`` that has candidate matches, with the blocks that contain them.

        ``batch`` must contain only complete tiles.
        """
        tile, label, sizes = (
            batch[name].to_numpy() for name in ("tile", "label", "n_shingles")
        )
        block_codes, blocks = pd.factorize(batch["block"].to_numpy(), sort=True)
        sketches = self._sketches(batch)
        min_collisions = self.min_collisions
        label_end, tile_end = (
            np.repeat(offsets[1:], np.diff(offsets))
            for offsets in (run_offsets(tile, label), run_offsets(tile))
        )
        pair_counts, matches = tile_end - label_end, []
        for chunk in batches.slices_by_size(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
            right = concat_ranges(label_end[chunk], pair_counts[chunk])
            size_mask = self._reaches(sizes[left], sizes[right]) & self._reaches(
                sizes[right], sizes[left]
            )
            left, right = left[size_mask], right[size_mask]
            is_candidate = (
                np.count_nonzero(sketches[left] == sketches[right], axis=1)
                >= min_collisions
            )
            left = left[is_candidate]
            right = right[is_candidate]
            matches += [
                pd.unique((left << 32) | block_codes[right]),
                pd.unique((right << 32) | block_codes[left]),
            ]
        row_indices, matched_codes = np.divmod(
            _dedup_sorted(np.concatenate(matches)), 1 << 32
        )
        offsets = run_offsets(row_indices)
        matched_rows = batch.select(["node", "block"]).take(row_indices[offsets[:-1]])
        candidate_blocks = batches.lists(offsets, blocks[matched_codes])
        return pa.record_batch(
            [*matched_rows.columns, candidate_blocks], ["node", "own", "others"]
        )

    def linked(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return spanning forest edges that connect each tile's nodes by exact Jaccard similarity.

        ``batch`` must contain only complete tiles.
        """
        shingle_sets = self._sets(batch["text"], exact=True)
        sketches = self._sketches(batch)
        sizes = np.array(list(map(len, shingle_sets)))
        min_collisions = self.min_collisions
        tile, label, node = (
            batch[name].to_numpy() for name in ("tile", "label", "node")
        )
        in_query_set = np.zeros(
            max(shingles[-1] for shingles in shingle_sets) + 1, bool
        )

        def find_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[label[candidates] != label[query]]
            candidates = candidates[
                np.count_nonzero(sketches[candidates] == sketches[query], axis=1)
                >= min_collisions
            ]
            if not len(candidates):
                return candidates
            in_query_set[shingle_sets[query]] = True
            is_shared = in_query_set[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_query_set[shingle_sets[query]] = False
            overlap = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return candidates[
                self._reaches(overlap, sizes[query] + sizes[candidates] - overlap)
            ]

        def iter_spanning_edges(unvisited: np.ndarray) -> Iterator[tuple[int, int]]:
            while len(unvisited) > 1:
                frontier = [unvisited[0]]
                unvisited = unvisited[1:]
                root = frontier[0]
                while frontier and len(unvisited):
                    neighbours = find_similar(frontier.pop(), unvisited)
                    unvisited = np.setdiff1d(unvisited, neighbours, assume_unique=True)
                    frontier.extend(neighbours)
                    yield from ((root, neighbour) for neighbour in neighbours)

        tile_bounds = pairwise(run_offsets(tile))
        edges = [
            edge
            for bounds in tile_bounds
            for edge in iter_spanning_edges(np.arange(*bounds))
        ]
        endpoints = node[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.record_batch(
            {"high": endpoints.max(axis=1), "low": endpoints.min(axis=1)}
        )
