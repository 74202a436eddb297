"""Stream WARC 1.1 files to and from chunk rows within a single task.

A record's WARC and HTTP headers are held in memory, while its payload is streamed in chunks that
update a running SHA-1. Files are opened by URI on any file system that Arrow supports.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from typing import BinaryIO, NamedTuple

from skyledger.llm.files import new_file
from skyledger.sources.locations import resolve_arrow_path

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Maximum bytes in a record's version line and in its header, which must fit in one column value.
_LONGEST_VERSION, _LONGEST_HEADER = 64, 2**31 - 1

# If no blank line ends the HTTP header within this limit, the rest is treated as payload.
_MAX_HTTP_HEADER_BYTES = 1 << 20


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the record's headers."""

    record_id: str
    chunk_no: int
    warc_header: str
    http_header: bytes
    data: bytes


class PayloadProgress(NamedTuple):
    """The cumulative size and SHA-1 of a payload at the end of a chunk."""

    bytes_so_far: int
    sha1_so_far: str
    is_last: bool


def field_pattern(name: str) -> str:
    """Return a regex that captures a header field's value and is valid in both Java and Python."""
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


_ID, _TYPE, _LENGTH, _MEDIA_TYPE, _DIGEST = (
    re.compile(field_pattern(name))
    for name in (
        "WARC-Record-ID",
        "WARC-Type",
        "Content-Length",
        "Content-Type",
        "WARC-Payload-Digest",
    )
)


def _extract_field(pattern: re.Pattern, header: str) -> str:
    return match[1].strip() if (match := pattern.search(header)) else ""


def _check_digest(header: str, sha1: bytes) -> None:
    """Validate ``sha1`` against the header's declared SHA-1 (hex or base32), if any.

    Revisits are skipped because their digest describes another record's payload.
    """
    algorithm, _, declared = _extract_field(_DIGEST, header).upper().partition(":")
    if algorithm != "SHA1" or _extract_field(_TYPE, header) == "revisit":
        return
    if declared != sha1.hex().upper() and declared != base64.b32encode(sha1).decode():
        raise ValueError(
            f"record {_extract_field(_ID, header)} does not match its payload digest"
        )


def _write_record(
    file: BinaryIO, chunks: Iterator[Chunk], compression_level: int
) -> None:
    first = next(chunks)
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    file.write(compressor.compress(first.warc_header.encode() + first.http_header))
    remaining_bytes = int(_extract_field(_LENGTH, first.warc_header)) - len(
        first.http_header
    )
    for expected_no, chunk in enumerate(chain([first], chunks)):
        if chunk.chunk_no != expected_no:
            raise ValueError(
                f"record {first.record_id} lacks or repeats a chunk at {expected_no}"
            )
        file.write(compressor.compress(chunk.data))
        digest.update(chunk.data)
        remaining_bytes -= len(chunk.data)
    if remaining_bytes:
        raise ValueError(f"record {first.record_id} does not have its declared length")
    _check_digest(first.warc_header, digest.digest())
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def write_files(
    chunks: Iterable[Chunk], prefix: str, file_bytes: int, compression_level: int
) -> Iterator[tuple[str, int, int]]:
    """Write ordered chunks, one gzip member per record. Yield (URI, records, bytes) per file."""
    records = (group for _, group in groupby(chunks, lambda chunk: chunk.record_id))
    for file_no, first_record in enumerate(records):
        uri = f"{prefix}-{file_no:05d}.warc.gz"
        record_count = 0
        with new_file(uri) as file:
            for record in chain([first_record], records):
                _write_record(file, record, compression_level)
                record_count, bytes_written = record_count + 1, file.tell()
                if bytes_written >= file_bytes:
                    break
        yield uri, record_count, bytes_written


def _read_header(file: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at ``max_bytes``."""
    header = bytearray()
    while line := file.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_record_chunks(
    file: BinaryIO, header: str, chunk_bytes: int, verify: bool
) -> Iterator[tuple[Chunk, PayloadProgress]]:
    length = _extract_field(_LENGTH, header)
    record_id = _extract_field(_ID, header)
    if not header.startswith("WARC/") or not length.isdigit():
        raise ValueError(f"expected a record, found {header[:40]!r}")
    is_http = _extract_field(_MEDIA_TYPE, header).lower().startswith("application/http")
    http_header = (
        _read_header(file, min(int(length), _MAX_HTTP_HEADER_BYTES)) if is_http else b""
    )
    total_bytes = int(length) - len(http_header)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, total_bytes - bytes_read)
        data = file.read(read_size)
        digest.update(data)
        bytes_read += read_size
        if len(data) < read_size or (
            bytes_read == total_bytes and file.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise ValueError(f"record {record_id} does not have its declared length")
        if bytes_read == total_bytes and verify:
            _check_digest(header, digest.digest())
        chunk = Chunk(record_id, chunk_no, header, http_header, data)
        yield chunk, PayloadProgress(
            bytes_read, digest.hexdigest(), bytes_read == total_bytes
        )
        if bytes_read == total_bytes:
            return


def read_file(
    uri: str, chunk_bytes: int, verify: bool
) -> Iterator[tuple[Chunk, PayloadProgress]]:
    """Yield every record's chunks from a plain or compressed file. Raise if the file is corrupt."""
    filesystem, path = resolve_arrow_path(uri)
    try:
        with io.BufferedReader(filesystem.open_input_stream(path), 1 << 18) as file:
            while header := file.readline(_LONGEST_VERSION):
                if header.startswith(b"WARC/"):
                    header += _read_header(file, _LONGEST_HEADER)
                if header.strip():
                    header_text = header.decode(errors="replace")
                    yield from _read_record_chunks(
                        file, header_text, chunk_bytes, verify
                    )
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read {uri}: {error}") from error
