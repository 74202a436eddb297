"""A Bloom filter over 64-bit hashes, built by an aggregation and small enough to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_VALUE = 256

# From 512 KB to 16 MB. Exceeding the capacity only increases the false positive rate.
_LEAST_BITS, _MOST_BITS = 1 << 22, 1 << 27

# Each value sets two bits, whose indices are taken from the hash at these bit offsets.
_SHIFTS = (37, 10)


@dataclass(frozen=True)
class BloomFilter:
    """Probabilistic membership test with no false negatives and rare false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of hashes."""
        target_bits = 1 << (_BITS_PER_VALUE * df.count()).bit_length()
        num_bits = min(max(target_bits, _LEAST_BITS), _MOST_BITS)
        bit_indices = F.array(
            *(F.shiftrightunsigned(column, shift) % num_bits for shift in _SHIFTS)
        )
        nonzero_words = (
            df.select(F.explode(bit_indices).alias("bit"))
            .groupBy(F.expr("bit div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.uint64)
        words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )
        return cls(words)

    def _is_set(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        bit_index = (hashes >> shift) & np.uint64(64 * len(self.words) - 1)
        return (
            self.words[(bit_index >> 6).view(np.int64)] >> (bit_index & 63) & 1
        ).astype(bool)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that might be in the filter."""
        mask = self._is_set(hashes, _SHIFTS[0])
        mask[mask] = self._is_set(hashes[mask], _SHIFTS[1])
        return mask
