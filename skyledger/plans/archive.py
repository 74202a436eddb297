"""Raw archive jobs: archive payloads, build a manifest, import files and replay into snapshots."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all
from skyledger.plans.ingest import PARSERS, log_results, store_parsed
from skyledger.session import run_concurrently, materialized
from skyledger.sources import chunks
from skyledger.sources.chunks import CHUNK_BYTES
from skyledger.sources.download_log import get_partition_dates
from skyledger.sources.lake import Lake
from skyledger.sources.payload_files import read_chunks, read_plain_file
from skyledger.sources.responses import (
    DOWNLOAD_KEY,
    PAYLOAD_WRITE_OPTIONS,
    with_single_chunk_metadata,
    get_rejected_payloads,
    filter_usable_payloads,
)


def archive_payloads(responses: DataFrame, lake: Lake) -> None:
    """Archive the raw bytes of every usable response, whether or not it parses."""

    def archive_source(source: str) -> None:
        lake.archives[source].append(
            with_single_chunk_metadata(filter_usable_payloads(responses, source))
        )

    run_concurrently(
        lake.spark, *(partial(archive_source, source) for source in lake.archives)
    )


def manifest(lake: Lake) -> DataFrame:
    """Return the checksum, size and first file of every archived payload, from the stored bytes.

    A multi-chunk payload uses the checksum recorded during decompression, if there is one.
    """
    archived_chunks = union_all(
        archive.read().selectExpr(
            *(*DOWNLOAD_KEY, "snapshot_date", "chunk_no"),
            "if(chunk_no = 0, sha2(content, 256), sha256) AS sha256",
            "octet_length(content) AS bytes",
            "input_file_name() AS location",
        )
        for archive in lake.archives.values()
    )
    return archived_chunks.groupBy(*DOWNLOAD_KEY, "snapshot_date").agg(
        F.max_by("sha256", "chunk_no").alias("sha256"),
        F.sum("bytes").alias("bytes"),
        F.min_by("location", "chunk_no").alias("location"),
    )


def _ingest_payloads(payloads: DataFrame, source: str, lake: Lake) -> DataFrame:
    """Parse, archive, store and log chunked payloads. Return each one's result and row count."""
    unparsed = payloads.select(*DOWNLOAD_KEY, "chunk_no", "content")
    parsed = materialized(
        chunks.parse(unparsed, PARSERS[source].FORMAT), PAYLOAD_WRITE_OPTIONS
    )
    days = get_partition_dates(parsed, "fetched_at")
    store = lake.snapshots[source]
    result_expr = "if(rejection IS NULL, 'written', 'rejected') AS result"
    results = parsed.filter("piece = 0").selectExpr(
        *DOWNLOAD_KEY, result_expr, "rejection", "position"
    )
    store_parsed(payloads, parsed, source, lake, days)
    log_results(results.withColumn("reason", F.col("rejection")), source, lake, days)
    stored = store.read(days).selectExpr(
        f"{store.name} AS name", "snapshot_at AS fetched_at"
    )
    counts = stored.groupBy(stored.columns).agg(F.count("*").alias("row_count"))
    return results.join(counts.hint("merge"), stored.columns, "left").fillna(
        0, "row_count"
    )


def import_plain_file(
    path: str,
    lake: Lake,
    source: str,
    name: str,
    fetched_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Import one JSON or CSV file of any size as a download, reading and parsing it in parallel.

    Returns one row with the ``result`` and the ``row_count``, or the ``rejection`` and ``position``.
    """
    metadata = {"source": source, "name": name, "fetched_at": fetched_at, "url": path}
    columns = {column: F.lit(value) for column, value in metadata.items()}
    payload = read_plain_file(lake.spark, path, chunk_bytes).withColumns(columns)
    return _ingest_payloads(
        payload.selectExpr("*", "string(NULL) AS sha256"), source, lake
    )


def _import_source(path: str, source: str, lake: Lake, chunk_bytes: int) -> DataFrame:
    decompressed = materialized(
        read_chunks(lake.spark, path, source, chunk_bytes), PAYLOAD_WRITE_OPTIONS
    )
    files = decompressed.filter("is_last").select(
        *DOWNLOAD_KEY, "url", "sha256", "bytes"
    )
    is_readable = F.isnotnull("sha256") & F.isnotnull("fetched_at")
    # The same download may appear in two subfolders; deduplicate by keeping the first path.
    selected_files = (
        files.filter(is_readable).groupBy(*DOWNLOAD_KEY).agg(F.min("url").alias("url"))
    )
    # Avoid broadcasting the full file list: anti-join on only the few files with orphaned chunks.
    dated_chunks = decompressed.filter(
        "chunk_no IS NOT NULL AND fetched_at IS NOT NULL"
    )
    chunked_files = dated_chunks.filter("chunk_no = 0").select("url")
    excluded_files = materialized(
        chunked_files.join(selected_files.hint("merge"), "url", "anti")
    )
    results = _ingest_payloads(
        dated_chunks.join(excluded_files, "url", "anti"), source, lake
    ).hint("merge")
    unreadable = files.filter(~is_readable).selectExpr(
        "*", "'unreadable' AS result", "0L AS row_count"
    )
    return (
        files.filter(is_readable)
        .join(results, list(DOWNLOAD_KEY))
        .unionByName(unreadable, True)
    )


def import_files(path: str, lake: Lake, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Import a folder of one gzip file per download without modifying it, and report per file.

    A file is ``unreadable`` if it is empty or corrupt or its path has no timestamp, ``rejected`` if
    its payload does not parse, and ``written`` otherwise. Rejected payloads are archived too.
    Payloads of any size are validated, archived and parsed in chunks. Every catalogue is imported,
    even if a day has several. Rerunning the import adds only new or repaired files.
    """
    tasks = (
        partial(_import_source, path, source, lake, chunk_bytes) for source in PARSERS
    )
    return union_all(run_concurrently(lake.spark, *tasks)).selectExpr(
        *DOWNLOAD_KEY, "result", "sha256", "bytes", "row_count", "url AS file"
    )


def replay(source_lake: Lake, target_lake: Lake) -> DataFrame:
    """Parse every archived payload into the snapshots of ``target_lake``; return those rejected.

    The rejected payloads are also recorded in the target lake's ingest log.
    """

    def replay_source(source: str) -> DataFrame:
        parser = PARSERS[source]
        payloads = (
            source_lake.archives[source]
            .read()
            .select(*DOWNLOAD_KEY, "chunk_no", "content")
        )
        parsed = materialized(
            chunks.parse(payloads, parser.FORMAT), PAYLOAD_WRITE_OPTIONS
        )
        target_lake.snapshots[source].append(parser.records(parsed))
        log_entries = get_rejected_payloads(parsed).withColumn(
            "result", F.lit("rejected")
        )
        target_lake.ingest_logs[source].append(log_entries.hint("rebalance"))
        return get_rejected_payloads(parsed)

    return union_all(
        run_concurrently(
            target_lake.spark, *(partial(replay_source, name) for name in PARSERS)
        )
    )


def build_replay_report(
    payloads: DataFrame, rejected: DataFrame, records: DataFrame
) -> DataFrame:
    """Count replayed payloads, rejected payloads and output rows per source, name and day."""
    key = ["source", "name", "snapshot_date"]
    payload_counts = (
        payloads.join(rejected, list(DOWNLOAD_KEY), "left")
        .groupBy(key)
        .agg(F.count("*").alias("payloads"), F.count("reason").alias("rejected"))
    )
    record_counts = records.groupBy(key).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("norad_cat_id").alias("objects"),
    )
    return payload_counts.join(record_counts, key, "left").fillna(
        0, ["row_count", "objects"]
    )
