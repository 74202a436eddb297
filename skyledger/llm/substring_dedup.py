"""Passage-level deduplication by hashing lines or paragraphs.

Texts are split into units, each unit is normalised and hashed, and the digests are grouped across
the corpus. The earliest occurrence of a unit, by ``doc_id`` and then by offset, is kept and all
others are removed. A passage can also begin and end inside a line, so sliding word windows are
deduplicated in the same way. The texts are shuffled twice: to hash the windows at the boundaries of
repeats, and to remove the duplicate spans.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import batches, word_windows
from skyledger.llm.documents import (
    doc_id_from_key,
    select_keyed_texts,
    transform_documents,
)
from skyledger.operators.frames import lookup, union_all
from skyledger.session import (
    materialized,
    releasing_shuffles,
    scratch_space,
    new_work_dir,
)

# A unit includes its trailing line break and any following blank lines.
_UNIT_SEPARATORS = {
    "line": re.compile(r"\n(?:[^\S\n]*+\n)*+"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*+\n)++"),
}

_UNITS_SCHEMA = "array<struct<start: int, end: int, words: int, high: long, low: long>>"
_SEGMENTS_SCHEMA = "array<struct<start: int, end: int, words: int, high: long, low: long, anchor: long>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int, source_id: long>>"


def _split_units(text: str, unit: str) -> Iterator[tuple[int, int, list[str]]]:
    """Yield the start offset, end offset and normalised words of each non-blank unit."""
    ends = (match.end() for match in _UNIT_SEPARATORS[unit].finditer(text))
    for start, end in pairwise([0, *ends, len(text)]):
        if words := unicodedata.normalize("NFKC", text[start:end]).casefold().split():
            yield start, end, words


def _hash_units(texts: pa.Array, unit: str) -> pa.Array:
    counts, spans, digests = [], [], bytearray()
    for text in texts.to_pylist():
        prev_count = len(spans)
        for start, end, words in _split_units(text, unit):
            spans.append((start, end, len(words)))
            digests += xxhash.xxh3_128_digest(" ".join(words).encode())
        counts.append(len(spans) - prev_count)
    start, end, words = np.array(spans, np.int32).reshape(-1, 3).T
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    units = batches.to_struct_array(
        start=start, end=end, words=words, high=high, low=low
    )
    return batches.lists(batches.counts_to_offsets(counts), units)


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all but the earliest occurrence of each unit, with the source document's id."""
    position = F.struct("key", "start")
    originals = (
        units.groupBy("high", "low")
        .agg(F.min(position).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr("high", "low AS original_low", "original")
    )
    return (
        lookup(units, originals, "high")
        .filter(
            (F.col("low") == F.col("original_low")) & (position > F.col("original"))
        )
        .select(
            "key",
            "start",
            "end",
            "words",
            doc_id_from_key("original.key").alias("source_id"),
        )
    )


def _stored(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint ``build_df()`` to Parquet and free its larger intermediate tables and shuffles."""
    path = new_work_dir(spark, "table")
    with scratch_space(spark), releasing_shuffles(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return lookup(segments, shared_anchors, "anchor")


def _find_duplicate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return spans that cover exactly the windows of ``width`` words that occurred earlier.

    Every window of a duplicate segment is itself a duplicate. Only the first occurrences of
    distinct segments that share an anchor need to be compared window by window.
    """

    @F.arrow_udf(_SEGMENTS_SCHEMA)
    def hash_segments(texts: pa.Array) -> pa.Array:
        return word_windows.segment_texts(texts, width)

    @F.arrow_udf(_UNITS_SCHEMA)
    def hash_windows(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        return word_windows.windows(texts, candidates, width)

    segments = texts.select("key", F.inline(hash_segments("text")))
    shared_segments = _stored(
        texts.sparkSession, lambda: _filter_shared_anchors(materialized(segments))
    )
    earliest = F.min(F.struct("key", "start", "end")).alias("earliest")
    distinct_segments = (
        shared_segments.groupBy("anchor", "high", "low")
        .agg(earliest)
        .select("anchor", "earliest.*")
    )
    candidates_by_key = _filter_shared_anchors(materialized(distinct_segments)).groupBy(
        "key"
    )
    candidates = materialized(
        candidates_by_key.agg(F.collect_list(F.struct("start", "end")).alias("chosen"))
    )
    windows = texts.join(candidates, "key").select(
        "key", F.inline(hash_windows("text", "chosen"))
    )
    return union_all(
        [
            materialized(_find_duplicate_units(shared_segments)),
            _find_duplicate_units(materialized(windows)),
        ]
    )


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.repartition("key")
        .distinct()
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .groupBy("key", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max(F.struct("words", "start", "source_id")).source_id.alias("source_id"),
        )
        .drop("stretch")
    )


def find_repeated_spans(
    docs: DataFrame, unit: str | None = "line", window: int | None = 25
) -> DataFrame:
    """Find the text spans whose units or windows have all occurred earlier.

    Returns the row's ``key``, half-open offsets ``start`` and ``end`` in code points of the
    original text, and ``source_id``, a document where the span's longest match occurred earlier.
    """
    if unit not in _UNIT_SEPARATORS and not (unit is None and window):
        raise ValueError(
            f"unit must be one of {', '.join(_UNIT_SEPARATORS)}, or None with a window"
        )
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    batches.limit_arrow_batch_size(spark)

    @F.arrow_udf(_UNITS_SCHEMA)
    def hash_units(texts: pa.Array) -> pa.Array:
        return _hash_units(texts, unit)

    units = texts.select("key", F.inline(hash_units("text")))
    duplicate_dfs = (
        [_stored(spark, lambda: _find_duplicate_units(materialized(units)))]
        if unit
        else []
    )
    if window:
        duplicate_dfs.append(
            _stored(spark, lambda: _find_duplicate_windows(texts, window))
        )
    with releasing_shuffles(spark):
        return materialized(_merge_spans(union_all(duplicate_dfs)))


def _remove_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    starts = [0, *(s["end"] for s in spans)]
    ends = [*(s["start"] for s in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends, strict=True))


def remove_repeated_passages(
    docs: DataFrame, unit: str | None = "line", window: int | None = 25
) -> DataFrame:
    """Return every row with deduplicated ``text``, ``removed_spans`` and ``n_removed_chars``.

    Every later occurrence of a ``line`` or ``paragraph`` is removed, regardless of length. Units
    are compared after Unicode normalisation, case folding and whitespace collapsing. Unless
    ``window`` is None, any duplicate of at least that many words is also removed from its first
    word to its last, regardless of line breaks. A duplicate may overlap its source, so a long
    periodic text keeps its first period. If ``unit`` is None, only window matches are removed and
    short repeated lines are kept.

    Null and empty texts are unchanged. Null ids sort last, and ties on id are broken by a hash of
    the text. A repeated row counts as a duplicate of the first. Texts are never truncated. Other
    columns pass through unless their names collide with the output columns, and an empty input
    produces an empty result.
    """
    span = F.struct("start", "end", "source_id")
    spans_by_key = find_repeated_spans(docs, unit, window).groupBy("key")
    doc_spans = spans_by_key.agg(F.sort_array(F.collect_list(span)).alias("spans"))

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        full_span = F.array(
            F.struct(F.lit(0), F.length("text"), doc_id_from_key("key"))
        ).cast(_SPANS_SCHEMA)
        duplicate_row_span = F.when(
            (F.col("copy") > 1) & F.col("text").rlike(r"(?U)\S"), full_span
        )
        df = df.join(doc_spans, "key", "left")
        df = df.withColumn(
            "removed_spans", F.coalesce(duplicate_row_span, "spans", F.array())
        )
        n_removed = F.aggregate(
            "removed_spans", F.lit(0), lambda acc, s: acc + s.end - s.start
        )
        # Only send texts that have spans to remove to the Python UDF.
        deduped_text = remove_spans(
            F.when(F.size("removed_spans") > 0, F.col("text")), "removed_spans"
        )
        return df.withColumns(
            {"text": F.coalesce(deduped_text, "text"), "n_removed_chars": n_removed}
        )

    return transform_documents(docs, deduplicate, "n_removed_chars", "removed_spans")
