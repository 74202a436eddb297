"""Read and write WARC archives as a table of record chunks.

A record is one or more rows keyed by ``record_id`` and ``chunk_no``, each with the record's
``warc_header`` and ``http_header`` and a size-limited chunk of its payload in ``data``. Reads and
writes both stream the payload, so a record may be larger than executor memory. The chunk table
can be filtered with Spark and written back out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.documents import text_or_empty
from skyledger.llm.warc_files import Chunk, field_pattern, read_file, write_files
from skyledger.operators.frames import lookup
from skyledger.session import materialized
from skyledger.sources.locations import Location

CHUNK_BYTES = 1 << 20

_ARCHIVES_SCHEMA = "path string, records long, bytes long"
_READ_CHUNKS_SCHEMA = (
    "path string, record_id string, chunk_no int, warc_header string, http_header binary, "
    "data binary, bytes_so_far long, sha1_so_far string, is_last boolean"
)

# The profile that WARC 1.1 defines for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header_field(name: str) -> Column:
    """Extract a field's value from ``warc_header``, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract("warc_header", field_pattern(name), 1), F.lit(""))


def _header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(date: str, page_id_col: str, copy_no: Column) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive the id of its response."""
    digest = F.md5(F.concat_ws("/", F.lit(date), "identity", copy_no, page_id_col))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload`` and flag duplicates as revisits of their ``original`` page."""
    df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    df = df.withColumns(
        {"size": F.length("payload"), "identity": F.sha2("payload", 256)}
    )
    candidates_df = materialized(
        df.where(F.col("size") >= min_revisit_bytes).select("page_id", "identity")
    )
    groups_df = candidates_df.groupBy("identity").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    # Include the page id in the join key so that heavily duplicated payloads do not cause skew.
    duplicates_df = lookup(
        candidates_df.distinct(), groups_df.where("copies > 1"), "identity"
    )
    join_key = F.struct("page_id", "identity").alias("page")
    is_revisit = "copies IS NOT NULL AND NOT (page_id <=> original AND copy = 1)"
    return (
        df.select("*", join_key)
        .join(duplicates_df.select(join_key, "original", "copies"), "page", "left")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("page").orderBy("url"))
        )
        .withColumn("is_revisit", F.expr(is_revisit))
    )


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response, and the others become revisits that refer to it and have no payload.

    Null html becomes an empty payload with one empty chunk. A null id is omitted from the header
    and ranks lowest. A null url becomes ``about:blank``, and line breaks in a url are
    percent-encoded. Pages and urls are never truncated. Duplicate rows each produce a record.
    Other columns are ignored, and an empty input produces no chunks.
    """
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = F.col("is_revisit")
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    records_df = _mark_revisits(pages, min_revisit_bytes).withColumns(
        {
            "record_id": _record_id(date, "page_id", F.col("copy")),
            "http_header": _header("HTTP/1.1 200 OK", http_fields).cast("binary"),
            "stored": F.when(is_revisit, 0).otherwise(F.col("size")),
        }
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(date, "original", F.lit(1))),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_header") + F.col("stored"),
    }
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("stored") - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    chunk_size = F.least(F.col("stored"), F.lit(chunk_bytes))
    chunks = F.transform(
        offsets, lambda offset: F.substring("payload", offset + 1, chunk_size)
    )
    return records_df.withColumn(
        "warc_header", _header("WARC/1.1", warc_fields)
    ).select(
        "record_id",
        "warc_header",
        "http_header",
        F.posexplode(chunks).alias("chunk_no", "data"),
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches of about ``CHUNK_BYTES`` each."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_size >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    file_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Eagerly write chunks to new ``.warc.gz`` files. Return ``path``, ``records`` and ``bytes``.

    Set ``in_order`` to skip the shuffle if each record's chunks are still contiguous and ordered,
    as returned by ``build_page_chunks`` and ``read_archives``. A missing or duplicate chunk, or a
    mismatch with the declared length or digest, raises an error. An empty input writes no files.

    File writes are atomic, and a retried task overwrites only its own files.
    """
    spark = chunks.sparkSession
    limit_arrow_batch_size(spark)
    target = Location(spark, folder)
    target.create_folder()
    prefix = f"{target.uri()}/{uuid.uuid4().hex}"
    schema = StructType.fromDDL(_ARCHIVES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch]
            for batch in batches
        )
        rows = (chunk for values in columns for chunk in map(Chunk, *values))
        task_prefix = f"{prefix}-{TaskContext.get().partitionId():05d}"
        return _to_record_batches(
            write_files(rows, task_prefix, file_bytes, compression_level),
            to_arrow_schema(schema),
        )

    binary_cols = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("http_header", "data")
    )
    output_df = chunks.select("record_id", "chunk_no", "warc_header", *binary_cols)
    if not in_order:
        output_df = output_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    return materialized(output_df.mapInArrow(write_partition, schema))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"))


def read_archives(
    archives: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    payloads: bool = True,
    verify: bool = True,
) -> DataFrame:
    """Read the files in the ``path`` column into a chunk table, using about one task per file.

    Each row also has its ``path`` and the payload's running ``bytes_so_far`` and ``sha1_so_far``,
    which cover the full payload when ``is_last`` is true. If ``payloads`` is false, the bytes are
    read and hashed but ``data`` is null. A truncated file raises an error, as does a mismatch with
    the declared SHA-1 if ``verify`` is set. Payloads are returned as stored, without decoding any
    HTTP encoding.
    """
    paths_df = archives.select("path").dropna()
    schema = StructType.fromDDL(_READ_CHUNKS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (path, *chunk[:-1], chunk.data if payloads else None, *progress)
            for batch in batches
            for path in batch["path"].to_pylist()
            for chunk, progress in read_file(path, chunk_bytes, verify)
        )
        return _to_record_batches(rows, to_arrow_schema(schema))

    return paths_df.repartition(max(paths_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with each revisit resolved to its response.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, and ``refers_to`` is the
    response's page id. All three are null for a revisit whose response is not in the input.
    """
    records_df = materialized(
        chunks.where("is_last").select(
            header_field("Page-ID").try_cast("long").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Refers-To").alias("target"),
            *("record_id", "bytes_so_far", "sha1_so_far", "chunk_no"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_info = F.struct("page_id", "bytes_so_far", "sha1_so_far")
    originals_df = records_df.where(~is_revisit).withColumn("full", payload_info)
    targets_df = originals_df.groupBy(F.col("record_id").alias("target")).agg(
        F.max("full").alias("full")
    )
    return originals_df.unionByName(
        lookup(records_df.where(is_revisit), targets_df, "target", "left")
    ).select(
        "page_id",
        F.col("full.bytes_so_far").alias("payload_bytes"),
        F.col("full.sha1_so_far").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
        "url",
        "record_id",
        (F.col("chunk_no") + 1).alias("n_chunks"),
    )
