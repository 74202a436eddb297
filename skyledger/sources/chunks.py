"""Distributed parsing of arbitrarily large payloads.

A payload is a table of *chunks*: its bytes, split at arbitrary offsets, as ``content`` with a
zero-based ``chunk_no``. All other columns identify the payload. Whether a newline or comma is a
record delimiter depends on all preceding quotes and brackets, so parsing takes three steps:

1. Scan each chunk in every parser *mode* that it could start in, such as inside quotes.
2. Run a prefix scan over the results to resolve each chunk's actual mode and a record boundary.
3. Assemble the bytes between boundaries into *pieces*, each parsed as a small standalone payload.

Validation results and record positions are then combined across pieces to match a parse of the
whole payload. Only chunk metadata, never a large payload's full content, is collected in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import with_pushdown_barrier
from skyledger.session import materialized
from skyledger.sources.responses import PAYLOAD_WRITE_OPTIONS, repartition_for_parsing

CHUNK_BYTES = 1 << 20

# An unmatched quote can turn the rest of a payload into one record. Reject pieces above this size.
LONGEST_PIECE = 256 << 20

_CHUNKS_PER_BLOCK = 1024
_CHUNK = ["payload", "chunk_no"]
_PIECE = ["payload", "piece"]

# Rejection reasons in priority order. A payload reports the first that applies to any piece.
_FAULTS = [
    "invalid_encoding",
    "invalid_json",
    "missing_columns",
    "endless_record",
    "bad_record",
]


@dataclass(frozen=True)
class PayloadFormat:
    """Format-specific rules for splitting and parsing payloads.

    Prefixing text with ``openings[i]`` puts the scanner in mode ``i``; payloads start in mode 0.
    ``survey`` returns the ``mode`` and nesting ``depth`` at the end of the text, plus ``cut``: the
    ``depth`` and ``end`` offset of the first candidate record boundary, which is valid only at
    ``record_depth``. ``framed`` wraps a piece as a standalone payload, given flags for the first
    and last piece and, if ``has_header`` is set, the text of the first piece.
    """

    parse: Callable[[DataFrame], DataFrame]
    openings: Sequence[str]
    survey: Callable[[Column], Column]
    framed: Callable[[Column, Column, Column, Column], Column]
    record_depth: int = 0
    has_header: bool = False


def cut(payloads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each payload row into chunks of at most ``chunk_bytes``."""

    def split_content(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(content, start, chunk_bytes)
        )

    # Wrap the payload in an array to avoid copying it out of its row for every chunk.
    chunks = F.flatten(F.transform(F.array("content"), split_content))
    key_columns = (name for name in payloads.columns if name != "content")
    return payloads.select(
        *key_columns, F.posexplode(chunks).alias("chunk_no", "content")
    )


def _parser_state(mode: Column, depth: Column) -> Column:
    return F.struct(mode.alias("mode"), depth.cast("long").alias("depth"))


def _advance_state(scans: Column, state: Column) -> Column:
    """Advance ``state`` through the per-mode scan results of consecutive text segments."""

    def step(acc: Column, by_mode: Column) -> Column:
        return _parser_state(
            by_mode[acc.mode].mode, acc.depth + by_mode[acc.mode].depth
        )

    return F.aggregate(scans, state, step)


def _scan_chunks(chunks: DataFrame, kind: PayloadFormat) -> DataFrame:
    """Return a ``chunk`` struct per chunk: its number, ``size`` and ``by_mode`` scan results."""
    # ISO-8859-1 maps each byte to one character, and every byte is valid.
    decoded = with_pushdown_barrier(chunks, text=F.decode("content", "ISO-8859-1"))
    prefixes = F.lit(list(kind.openings))
    by_mode = F.transform(
        prefixes, lambda prefix: kind.survey(F.concat(prefix, "text"))
    )
    chunk = F.struct(
        "chunk_no", F.length("content").alias("size"), by_mode.alias("by_mode")
    )
    return decoded.select("payload", chunk.alias("chunk"))


def _with_start_state(scanned: DataFrame, num_modes: int) -> DataFrame:
    """Add each chunk's starting ``state`` with a prefix scan across blocks, then within each."""
    scans, zero = F.col("chunks.by_mode"), F.lit(0)
    block_scan = F.transform(
        F.lit([*range(num_modes)]),
        lambda mode: _advance_state(scans, _parser_state(mode, zero)),
    )
    window = Window.partitionBy("payload").orderBy("block")
    preceding = F.collect_list(block_scan).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    state = _advance_state(F.slice(scans, 1, F.col("place")), F.col("entry"))
    return (
        scanned.groupBy(
            "payload", F.expr(f"chunk.chunk_no div {_CHUNKS_PER_BLOCK} AS block")
        )
        .agg(F.sort_array(F.collect_list("chunk")).alias("chunks"))
        .withColumn("entry", _advance_state(preceding, _parser_state(zero, zero)))
        .select("*", F.posexplode("chunks").alias("place", "chunk"))
        .select("payload", "chunk.*", state.alias("state"))
    )


def _split_into_fragments(chunks: DataFrame, kind: PayloadFormat) -> DataFrame:
    """Assign each chunk's byte ranges to a ``piece``; add the payload's ``last`` piece number."""
    state = F.col("state")
    window = Window.partitionBy("payload")
    cuts = F.count("cut")
    boundary = F.col("by_mode")[state.mode].cut
    prefix = F.lit(list(kind.openings))[state.mode]
    end = F.when(
        state.depth + boundary.depth == kind.record_depth,
        boundary.end - F.length(prefix),
    )
    ranges_sql = "stack(2, cuts - 1, 0, cut, cuts, nvl(cut, 0), size - nvl(cut, 0))"
    return (
        _with_start_state(_scan_chunks(chunks, kind), len(kind.openings))
        .select(*_CHUNK, "size", end.alias("cut"))
        .withColumns(
            {"last": cuts.over(window), "cuts": cuts.over(window.orderBy("chunk_no"))}
        )
        .selectExpr(*_CHUNK, "last", f"{ranges_sql} AS (piece, start, length)")
        .filter("length IS NOT NULL")
        .withColumn(
            "is_endless",
            F.sum("length").over(Window.partitionBy(*_PIECE)) > LONGEST_PIECE,
        )
    )


def _assemble_pieces(chunks: DataFrame, kind: PayloadFormat) -> DataFrame:
    """Assemble complete records into standalone payloads of roughly one chunk each."""
    piece = F.col("piece")
    is_header = F.col("is_lead")
    text = F.substring("content", F.col("start") + 1, F.col("length")).cast("string")
    target_pieces = F.when(is_header, F.sequence(F.lit(0), "last")).otherwise(
        F.array("own")
    )
    # Take the join key from the materialized side. A constant key would cause a second shuffle.
    fragments = (
        materialized(_split_into_fragments(chunks, kind))
        .join(chunks, _CHUNK)
        .withColumn("content", F.when(~F.col("is_endless"), text))
        .withColumn("is_lead", (piece == 0) & F.lit(kind.has_header))
        .withColumnRenamed("piece", "own")
        .withColumn("piece", F.explode(target_pieces))
    )

    def concat_where(condition: Column) -> Column:
        parts = F.collect_list(F.when(condition, F.struct("chunk_no", "content")))
        return F.array_join(F.sort_array(parts).content, "")

    texts = concat_where(piece == F.col("own")).alias("body"), concat_where(
        is_header
    ).alias("lead")
    framed = kind.framed(
        F.col("body"), piece == 0, piece == F.col("last"), F.col("lead")
    )
    return (
        repartition_for_parsing(fragments, _PIECE)
        .groupBy(*_PIECE, "last")
        .agg(*texts, F.bool_or("is_endless").alias("is_endless"))
        .select(*_PIECE, "is_endless", framed.cast("binary").alias("content"))
    )


def _with_payload_validation(parsed: DataFrame) -> DataFrame:
    """Add record offsets across pieces, and reduce each invalid payload to one rejection row."""
    reason = F.when(F.col("is_endless"), "endless_record").otherwise(F.col("rejection"))
    counted = parsed.withColumns(
        {"rejection": reason, "count": F.array_size("records")}
    )
    pieces = materialized(counted.drop("content"), PAYLOAD_WRITE_OPTIONS)
    window = Window.partitionBy("payload")
    rejection = F.col("rejection")
    count = F.col("count")
    position = F.when(
        rejection == "bad_record", F.col("position") + F.col("first_record")
    )
    priority = F.array_position(F.lit(_FAULTS), rejection)
    error = F.when(
        rejection.isNotNull(), F.struct(priority, position.alias("position"), rejection)
    )
    validation_results = (
        pieces.withColumn(
            "first_record", F.sum(count).over(window.orderBy("piece")) - count
        )
        .withColumn("worst", F.min(error).over(window))
        .filter("worst IS NULL OR piece = 0")
        .select(*_PIECE, "first_record", "worst.rejection", "worst.position")
    )
    return pieces.select(*_PIECE, "records").join(
        materialized(validation_results), _PIECE
    )


def parse(chunks: DataFrame, kind: PayloadFormat) -> DataFrame:
    """Run the format's parser, returning one row per ``piece`` of each accepted payload.

    ``first_record`` is the number of records before the piece. ``chunks`` is read several times.
    """
    key = F.struct(
        *(name for name in chunks.columns if name not in ("chunk_no", "content"))
    )
    keyed = chunks.select(key.alias("payload"), "chunk_no", "content")
    multi_chunk_keys = materialized(keyed.filter("chunk_no = 1").select("payload"))
    single_chunks = repartition_for_parsing(
        keyed.join(multi_chunk_keys, "payload", "anti"), ["payload"]
    )
    parsed = kind.parse(single_chunks).drop("chunk_no", "content")
    parsed = parsed.selectExpr("*", "0L AS piece", "0L AS first_record")
    if not multi_chunk_keys.isEmpty():
        pieces = _assemble_pieces(keyed.join(multi_chunk_keys, "payload", "semi"), kind)
        parsed = parsed.unionByName(_with_payload_validation(kind.parse(pieces)))
    return parsed.selectExpr("payload.*", "* EXCEPT (payload)")
