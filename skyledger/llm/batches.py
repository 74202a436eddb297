"""Arrow and numpy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Word arrays use tens of times more memory than their source text, so cap the batch size.
_BATCH_BYTES = 1 << 20

# Word and character limits above which a cache is cleared, and the words computed per call.
_MEMO_ENTRIES = 400_000
_MEMO_BYTES = 8 << 20
_MEMO_STEP = 4096


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless it is already configured."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, _BATCH_BYTES)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the segment that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices of about ``target_size``; a large item may exceed it."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // target_size)
        )
    )


def unpacked(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null strings or bytes into offsets and a zero-copy flat array of ``dtype``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // data.itemsize, data


def pack_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``; the inverse of ``unpacked``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace; return per-text offsets and the flat array of words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return counts_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()], words.filter(
        is_non_empty
    )


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``key`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


class WordCache:
    """Bounded cache that memoizes an expensive per-word function.

    ``compute`` takes a list of distinct words and returns bytes for each. Words repeat so often in
    text that most lookups are cache hits.
    """

    def __init__(
        self,
        compute: Callable[[list], Iterable[bytes]],
        max_entries: int = _MEMO_ENTRIES,
    ):
        self._compute = compute
        self._entries = min(max_entries, _MEMO_ENTRIES)
        self._known, self._bytes = {}, 0

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self._known) > self._entries or self._bytes > _MEMO_BYTES:
            self._known, self._bytes = {}, 0
        cache = self._known
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        for misses in map(
            list, batched((word for word in distinct if word not in cache), _MEMO_STEP)
        ):
            cache.update(zip(misses, self._compute(misses), strict=True))
            self._bytes += sum(map(len, misses))
        return pa.array(list(map(cache.get, distinct)), pa.large_binary()).take(
            encoded.indices
        )
