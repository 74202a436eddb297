"""Classify captured HTTP responses, validate their payloads and extract the records.

A payload is accepted or rejected as a whole. Each arrives as one row and is parsed and validated
before its records are exploded, so validation needs no shuffle.
Payloads too large for a single row are split by :mod:`skyledger.sources.chunks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.frames import newest_per_key, with_pushdown_barrier

ELEMENTS, CATALOGUE = "gp", "satcat"
DOWNLOAD_KEY = tuple(schemas.DOWNLOAD.names)

# The source returns status 403 with this message when the elements have not changed.
NOT_MODIFIED_MESSAGE = b"has not updated since your last successful"

# Expected start of the catalogue's CSV header.
CATALOGUE_HEADER_PREFIX = b"OBJECT_NAME,"

# Parquet options for multi-megabyte rows. Readers decompress a whole row group at once, so groups
# are kept small, and the writer checks their size every few rows instead of every few hundred.
PAYLOAD_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#content": False,
}


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by source, name and fetch time."""
    return newest_per_key(responses, DOWNLOAD_KEY, "fetched_at")


def repartition_for_parsing(
    responses: DataFrame, key: Sequence[str] = DOWNLOAD_KEY
) -> DataFrame:
    """Repartition by ``key`` into a fixed number of partitions, which deduplication can reuse.

    Parsing is expensive relative to input size, so Spark must not coalesce the partitions by size.
    """
    num_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return responses.repartition(num_partitions, *key)


def classify(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (ok, not_modified or error) and the ``reason`` for an error.

    The body is checked too, because the source also returns error messages with status 200.
    """
    body = F.col("content")
    status = F.col("status")
    source = F.col("source")
    is_not_modified = (
        (source == ELEMENTS)
        & (status == 403)
        & F.contains(body, F.lit(NOT_MODIFIED_MESSAGE))
    )
    has_expected_prefix = F.when(
        source == ELEMENTS, body.cast("string").rlike(r"^\s*+\[")
    ).when(source == CATALOGUE, F.startswith(body, F.lit(CATALOGUE_HEADER_PREFIX)))
    is_usable = (status == 200) & has_expected_prefix
    outcome = (
        F.when(is_usable, "ok").when(is_not_modified, "not_modified").otherwise("error")
    )
    reason = (
        F.when(status.isNull(), "transport")
        .when(status != 200, "http_status")
        .otherwise("unexpected_body")
    )
    return responses.withColumn("outcome", outcome).withColumn(
        "reason", F.when(F.col("outcome") == "error", reason)
    )


def filter_usable_payloads(
    responses: DataFrame, source: str | None = None
) -> DataFrame:
    """Return deduplicated responses with a usable payload, optionally filtered by ``source``."""
    selected = (
        responses if source is None else responses.filter(F.col("source") == source)
    )
    usable = classify(selected).filter("outcome = 'ok'").drop("outcome", "reason")
    return deduplicate_responses(repartition_for_parsing(usable))


def with_validation_result(
    parsed: DataFrame, whole: Column, fault: str, valid: Column, first_position: int
) -> DataFrame:
    """Add ``rejection`` and the first invalid record's ``position`` to parsed payloads.

    ``whole`` is true if the payload's overall structure is valid; ``fault`` is the rejection reason
    otherwise. ``valid`` has one flag per record. Records are numbered from ``first_position``.
    """
    rejection = (
        F.when(~F.is_valid_utf8(F.col("content").cast("string")), "invalid_encoding")
        .when(~F.col("_whole"), fault)
        .when(F.col("_first_bad") > 0, "bad_record")
    )
    position = F.when(
        F.col("rejection") == "bad_record", F.col("_first_bad") - 1 + first_position
    )
    return (
        with_pushdown_barrier(
            parsed, _whole=whole, _first_bad=F.array_position(valid, False)
        )
        .withColumn("rejection", rejection)
        .withColumn("position", position)
    )


def get_accepted_records(parsed: DataFrame, first_position: int) -> DataFrame:
    """Explode accepted payloads into records with ``name``, ``snapshot_at`` and ``position``."""
    record_offset = "first_record" if "first_record" in parsed.columns else "0L"
    return (
        parsed.filter("rejection IS NULL")
        .selectExpr(
            "name", "fetched_at", f"{record_offset} AS earlier", "posexplode(records)"
        )
        .selectExpr(
            "col.*",
            "fetched_at AS snapshot_at",
            "name",
            f"earlier + pos + {first_position} AS position",
        )
    )


def with_single_chunk_metadata(payloads: DataFrame) -> DataFrame:
    """Add the chunk metadata columns required to archive single-row payloads."""
    return payloads.selectExpr("*", "0L AS chunk_no", "string(NULL) AS sha256")


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return rejected payloads with the reason and the position of the first invalid record."""
    return parsed.filter("rejection IS NOT NULL").selectExpr(
        *DOWNLOAD_KEY, "rejection AS reason", "position"
    )
