"""Vectorised CRC-32C for batches of byte strings.

The standard library only provides CRC-32, which uses a different polynomial. CRCs are linear, so
the CRC of two adjacent chunks can be computed from their individual CRCs. All strings are reduced
pairwise at the same time, with a few array operations per round.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from skyledger.llm.batches import counts_to_offsets

# The bit-reversed Castagnoli polynomial and the TFRecord masking constant.
_POLYNOMIAL, _MASK_DELTA = 0x82F63B78, 0xA282EAD8

# Supports strings of up to 4 GB.
_NUM_ZERO_TABLES = 31


def _advance_crc_states(states: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Advance CRC states over a run of zero bytes, using one table lookup per state byte."""
    state_bytes = np.ascontiguousarray(states, "<u4").view(np.uint8)
    byte0, byte1, byte2, byte3 = (table[i].take(state_bytes[i::4]) for i in range(4))
    return byte0 ^ byte1 ^ byte2 ^ byte3


def _build_zero_tables() -> list[np.ndarray]:
    """Build the lookup tables that advance a CRC state over 4, 8, 16, ... zero bytes."""
    states = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        states = states >> 1 ^ (states & 1) * np.uint32(_POLYNOMIAL)
    tables = [states]
    while len(tables) < _NUM_ZERO_TABLES:
        tables.append(
            _advance_crc_states(tables[-1].ravel(), tables[-1]).reshape(states.shape)
        )
    return tables


def _crc_init_prefix() -> bytes:
    """Return the four bytes that take a zero state to the initial CRC state of all ones."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = (state ^ _POLYNOMIAL) << 1 | 1 if state >> 31 else state << 1
    return state.to_bytes(4, "little")


_TABLES = _build_zero_tables()
_PREAMBLE = _crc_init_prefix()


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each byte string."""
    # Leading zeros leave a zero state unchanged, so it is safe to left-pad to whole words and pairs.
    padded = [bytes(-len(string) % 4) + _PREAMBLE + string for string in strings]
    chunks = np.frombuffer(b"".join(padded), "<u4")
    counts = np.fromiter(map(len, padded), np.int64) // 4
    tables = iter(_TABLES)
    while len(chunks) > len(strings):
        chunks = np.insert(chunks, counts_to_offsets(counts)[:-1][counts % 2 == 1], 0)
        chunks = _advance_crc_states(chunks[::2], next(tables)) ^ chunks[1::2]
        counts = (counts + 1) // 2
    return ~_advance_crc_states(chunks, _TABLES[0])


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Return masked (rotated and offset) checksums, which stay reliable for data that embeds CRCs."""
    checksums = crc32c(strings)
    return (checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)
