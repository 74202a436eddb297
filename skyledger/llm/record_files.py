"""Binary format of token records and their index, with per-task shard readers and writers.

``NAME.tfrecord`` is a sequence of TFRecord frames. All numbers are little-endian.

    frame    length: uint64, length checksum: uint32, payload, payload checksum: uint32
    payload  doc_id: int64, has doc_id: uint8, bytes per token id (2 or 4): uint8, token ids

``NAME.index`` stores two int64 values for each record and for the end of the file: the byte offset
and the token offset. Random access takes one small read to locate a record and one to fetch it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm import batches
from skyledger.llm.checksums import masked_crc32c
from skyledger.llm.files import new_file
from skyledger.sources.locations import resolve_arrow_path

RECORDS, INDEX = ".tfrecord", ".index"

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<q?B"
_LENGTH_BYTES, _AFTER, _HEAD_BYTES = map(struct.calcsize, (_LENGTH, _CHECKSUM, _HEAD))
_HEADER_BYTES = _LENGTH_BYTES + _AFTER
_BATCH_BYTES = 1 << 20


def _append_checksums(buffers: Sequence[bytes]) -> Iterator[bytes]:
    pairs = zip(buffers, masked_crc32c(buffers).tolist(), strict=True)
    return (buffer + struct.pack(_CHECKSUM, checksum) for buffer, checksum in pairs)


def _build_frames(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [struct.pack(_LENGTH, len(payload)) for payload in payloads]
    return [
        header + body
        for header, body in zip(
            _append_checksums(lengths), _append_checksums(payloads), strict=True
        )
    ]


def serialised(
    doc_ids: pa.Array, token_ids: pa.ListArray
) -> Iterator[tuple[bytes, int]]:
    """Serialise each token sequence and return ``(frame, token_count)`` pairs."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    if len(ids) and ids.min() < 0:
        raise ValueError("a token id is null or negative")
    token_counts = token_ids.value_lengths().fill_null(0).to_pylist()
    payloads = []
    bounds = pairwise(batches.counts_to_offsets(token_counts).tolist())
    for doc_id, (start, end) in zip(doc_ids.to_pylist(), bounds, strict=True):
        id_width = 2 if ids[start:end].max(initial=0) < 1 << 16 else 4
        payload_header = struct.pack(_HEAD, doc_id or 0, doc_id is not None, id_width)
        payloads.append(
            payload_header + ids[start:end].astype(f"<u{id_width}").tobytes()
        )
    return zip(_build_frames(payloads), token_counts, strict=True)


def parse_frames(
    frames: Sequence[bytes], locations: Iterable[object]
) -> tuple[pa.Array, pa.ListArray]:
    """Parse each frame's ``doc_id`` and token ids. Raise with the location of a corrupt frame."""
    payloads = [frame[_HEADER_BYTES:-_AFTER] for frame in frames]
    for frame, expected_frame, location in zip(
        frames, _build_frames(payloads), locations, strict=False
    ):
        if frame != expected_frame:
            raise ValueError(
                f"a record of {location} does not match its length or its checksums"
            )
    doc_ids, sequences = [], []
    for payload in payloads:
        doc_id, has_id, id_width = struct.unpack_from(_HEAD, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(np.frombuffer(payload, f"<u{id_width}", offset=_HEAD_BYTES))
    offsets = batches.counts_to_offsets(list(map(len, sequences)))
    ids = np.concatenate(sequences)
    return pa.array(doc_ids, pa.int64()), batches.lists(offsets, ids.astype(np.int32))


def write_shards(
    records: Iterator[tuple[bytes, int]], output_dir: str, prefix: str, shard_bytes: int
) -> Iterator[dict]:
    """Write frames to shards of about ``shard_bytes``, and yield each shard's name and sizes."""
    for shard_id, first_record in enumerate(records):
        name = f"{prefix}-{shard_id:06d}"
        n_bytes = 0
        n_tokens = 0
        index = [(0, 0)]
        with new_file(f"{output_dir}/{name}{RECORDS}") as file:
            for frame, token_count in chain([first_record], records):
                file.write(frame)
                n_bytes, n_tokens = n_bytes + len(frame), n_tokens + token_count
                index.append((n_bytes, n_tokens))
                if n_bytes >= shard_bytes:
                    break
        with new_file(f"{output_dir}/{name}{INDEX}") as file:
            file.write(np.array(index, "<i8").tobytes())
        yield {
            "shard": name,
            "records": len(index) - 1,
            "tokens": n_tokens,
            "bytes": n_bytes,
        }


def read_index(shard_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte and token offsets of a shard's records, including the end offsets."""
    filesystem, path = resolve_arrow_path(shard_path + INDEX)
    with filesystem.open_input_stream(path) as file:
        return tuple(np.frombuffer(file.read(), "<i8").reshape(-1, 2).T)


def read_frames(shard_path: str, expected_bytes: int) -> Iterator[bytes]:
    """Yield a shard's frames using only their length prefixes, and validate the total size."""
    filesystem, path = resolve_arrow_path(shard_path + RECORDS)
    with filesystem.open_input_stream(path, buffer_size=_BATCH_BYTES) as file:
        while header := file.read(_HEADER_BYTES):
            body_bytes = int.from_bytes(header[:_LENGTH_BYTES], "little") + _AFTER
            expected_bytes -= _HEADER_BYTES + body_bytes
            if expected_bytes < 0:
                break
            yield header + file.read(body_bytes)
    if expected_bytes:
        raise ValueError(f"the records of {shard_path} do not add up to its length")


def batch_frames(frames: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Group frames into batches of about ``_BATCH_BYTES``."""
    batch, n_bytes = [], 0
    for frame in frames:
        batch.append(frame)
        n_bytes += len(frame)
        if n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
