"""Read payloads from an archive (one gzip file per download) or an uncompressed file of any size.

Archive paths encode the source, group and fetch time:

    gp/group=NAME/date=YYYY-MM-DD/HHMMSSZ.json.gz
    satcat/date=YYYY-MM-DD/HHMMSSZ.csv.gz, with a group level for multi-part catalogues

Times are UTC. As in any partition directory, names may be percent-encoded as ``%XX``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.frames import create_small_dataframe, union_all
from skyledger.session import materialized
from skyledger.sources.chunks import CHUNK_BYTES
from skyledger.sources.locations import Location, resolve_arrow_path, list_input_files
from skyledger.sources.responses import (
    CATALOGUE,
    DOWNLOAD_KEY,
    ELEMENTS,
    repartition_for_parsing,
)

FORMATS = {ELEMENTS: "json", CATALOGUE: "csv"}

_LAYOUT = r"/(?:gp|satcat)(/group=([^/]*))?/date=([\d-]{10}/\d{6}Z)\.\w+\.gz$"
_CHUNKS = "path string, chunk_no long, content binary, is_last boolean, sha256 string, bytes long"
_ENTRIES = "path string, is_file boolean"

# File and directory names that Spark's readers ignore.
_HIDDEN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")

# Spark's reader loads files up to this size as a single value. Tasks open larger files directly.
_HANDED_OVER_BYTES = 4 << 20
_CHUNKS_PER_TASK = 32


def unpacked(compressed: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Decompress a gzip file in chunks. The last has the full payload's ``sha256`` and ``bytes``.

    If the file is corrupt or empty, the last chunk omits both fields and ``content``.
    """
    digest, size = hashlib.sha256(), 0
    try:
        with gzip.open(compressed) as file:
            content = file.read(chunk_bytes)
            if file.mtime is None:
                raise EOFError("not even a header")
            for chunk_no in count():
                digest.update(content)
                size += len(content)
                chunk, content = {"chunk_no": chunk_no, "content": content}, file.read(
                    chunk_bytes
                )
                if not content:
                    break
                yield chunk
        yield chunk | {"is_last": True, "sha256": digest.hexdigest(), "bytes": size}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"is_last": True}


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _resolve_unescaped_path(path: str) -> tuple[fs.FileSystem, str]:
    return resolve_arrow_path(quote(path, safe=":/@"))


def _tasks_can_list(folder: Location) -> bool:
    try:
        filesystem, fs_path = resolve_arrow_path(folder.uri())
        return filesystem.get_file_info(fs_path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_files_recursively(folder: Location, formats: Sequence[str]) -> DataFrame:
    """Return the ``path`` of each file in ``formats`` using a distributed breadth-first listing."""
    spark, root = folder.spark, folder.full_path()
    suffixes = tuple(f".{name}.gz" for name in formats)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRIES))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_root = _resolve_unescaped_path(root)
        entries = (
            {"path": f"{parent}/{entry.base_name}", "is_file": entry.is_file}
            for batch in batches
            for parent in batch["path"].to_pylist()
            for entry in filesystem.get_file_info(fs.FileSelector(fs_root + parent))
            if not _HIDDEN.search(entry.base_name)
            if entry.type == fs.FileType.Directory
            or entry.is_file
            and entry.path.endswith(suffixes)
        )
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in batched(entries, 10_000)
        )

    folders = create_small_dataframe(spark, [("",)], "path string")
    files = []
    while not folders.isEmpty():
        level = materialized(
            repartition_for_parsing(folders, ["path"]).mapInArrow(
                list_entries, _ENTRIES
            )
        )
        files.append(
            level.where("is_file").select(F.concat(F.lit(root), "path").alias("path"))
        )
        folders = level.where("NOT is_file").select("path")
    return union_all(files)


def _load_compressed_files(
    spark: SparkSession, path: str, source: str | None
) -> DataFrame:
    """Return each file's ``path``, including empty files, and its ``content`` if Spark loaded it.

    Spark's reader keeps the full file listing on the driver, so it is only used as a fallback.
    """
    formats = [FORMATS[source]] if source else list(FORMATS.values())
    if _tasks_can_list(folder := Location(spark, path)):
        paths = repartition_for_parsing(
            _list_files_recursively(folder, formats), ["path"]
        )
        return paths.selectExpr("path", "binary(NULL) AS content")
    pattern = f"*.{{{','.join(formats)}}}.gz"
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    files = reader.load(path, "binaryFile")
    is_small = F.col("length") <= _HANDED_OVER_BYTES
    listed_paths = list_input_files(files).select(
        _url_decode(F.regexp_replace("uri", ":///", ":/"))
    )
    empty_files = (
        listed_paths.toDF("path")
        .join(files, "path", "anti")
        .withColumn("content", F.lit(b""))
    )
    large_files = repartition_for_parsing(
        files.where(~is_small).select("path"), ["path"]
    )
    return union_all(
        [files.where(is_small).select("path", "content"), empty_files, large_files],
        True,
    )


def read_chunks(
    spark: SparkSession,
    path: str,
    source: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read one or both sources as chunks (see ``unpacked``), with the file path as ``url``.

    ``fetched_at`` is null if the path does not match the archive layout. Decompression is streamed
    to avoid holding entire uncompressed files in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CHUNKS))

    def open_file(file: dict) -> BinaryIO:
        if file["content"] is not None:
            return io.BytesIO(file["content"])
        filesystem, fs_path = _resolve_unescaped_path(file["path"])
        return filesystem.open_input_stream(fs_path, compression=None)

    # On a corrupt file, Spark's built-in codec either fails the job or silently truncates the data.
    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with open_file(file) as compressed:
                for chunk in unpacked(compressed, chunk_bytes):
                    yield pa.RecordBatch.from_pylist(
                        [chunk | {"path": file["path"]}], schema
                    )

    group_segment, group, time = (
        F.regexp_extract("path", _LAYOUT, index) for index in (1, 2, 3)
    )
    is_elements = F.col("path").endswith(f".{FORMATS[ELEMENTS]}.gz")
    source_type = F.when(is_elements, ELEMENTS).otherwise(CATALOGUE)
    chunks = _load_compressed_files(spark, path, source).mapInArrow(decompress, _CHUNKS)
    return chunks.select(
        source_type.alias("source"),
        F.when(group_segment == "", source_type)
        .otherwise(_url_decode(group))
        .alias("name"),
        F.try_to_timestamp(time, F.lit("yyyy-MM-dd/HHmmssX")).alias("fetched_at"),
        "*",
    ).withColumnRenamed("path", "url")


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one response row. ``content`` is null for corrupt or empty files."""
    payloads = read_chunks(spark, path, chunk_bytes=-1)
    return payloads.selectExpr(*DOWNLOAD_KEY, "url", "200 AS status", "content")


def read_plain_file(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read an uncompressed file in chunks, with each task reading its own byte range."""
    file = Location(spark, path)
    uri = file.uri()
    num_chunks = max(math.ceil(file.usage().bytes / chunk_bytes), 1)

    @F.arrow_udf("binary")
    def read(chunk_numbers: pa.Array) -> pa.Array:
        filesystem, fs_path = resolve_arrow_path(uri)
        with filesystem.open_input_file(fs_path) as source:
            offsets = (chunk_no * chunk_bytes for chunk_no in chunk_numbers.to_pylist())
            return pa.array(
                [source.read_at(chunk_bytes, offset) for offset in offsets], pa.binary()
            )

    num_partitions = max(
        math.ceil(num_chunks / _CHUNKS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    chunks = spark.range(num_chunks, numPartitions=num_partitions).toDF("chunk_no")
    return chunks.withColumn("content", read("chunk_no"))
