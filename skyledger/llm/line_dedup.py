"""Deduplicate runs of lines with a suffix array, using only Spark expressions.

Each document is encoded as a sequence of line ids. Suffixes that start with the same run of lines
are adjacent in the suffix array and form a longest common prefix (LCP) interval. The earliest
suffix of an interval is treated as the original, and the run is removed from all the others.

Lines are split on ``\\n`` and trimmed before comparison. Blank lines are ignored and do not break
a run. "Earlier" means a smaller ``doc_id``, or a smaller line number within the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    doc_id_from_key,
    select_keyed_texts,
    transform_documents,
    text_or_empty,
)
from skyledger.llm.suffix_array import lcp_intervals, rank_suffixes, suffix_array
from skyledger.operators.frames import lookup, with_pushdown_barrier
from skyledger.session import materialized, releasing_shuffles

_RUNS_SCHEMA = "array<struct<start: int, end: int, source_id: long>>"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _non_blank_lines(lines: Column) -> Column:
    numbered_lines = F.transform(
        lines,
        lambda line, line_no: F.struct(
            line_no.alias("line_no"), _trim_line(line).alias("line")
        ),
    )
    return F.filter(numbered_lines, lambda entry: entry.line != "")


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with their line id as ``symbol``.

    A duplicate run cannot contain a unique line, so those are dropped, leaving gaps in ``position``.
    """
    exploded_lines = F.posexplode(_non_blank_lines(F.split("text", "\n"))).alias(
        "position", "one"
    )
    lines = materialized(
        select_keyed_texts(docs)
        .select(F.col("key").alias("sequence"), exploded_lines)
        .selectExpr(
            "sequence",
            "position",
            "length(one.line) AS chars",
            "substring(unhex(sha2(one.line, 256)), 1, 16) AS digest",
        )
    )
    duplicate_digests = (
        lines.groupBy("digest")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("digest")
    )
    symbols = duplicate_digests.select(
        "digest", F.monotonically_increasing_id().alias("symbol")
    )
    lines_by_doc = (
        lookup(lines, symbols, "digest").drop("digest").repartition("sequence")
    )
    return lines_by_doc.distinct()


def _candidate_sequences(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the segments of repeated lines that can contain a run, with candidate run lengths.

    The candidates starting at a line are the shortest run that meets the thresholds, plus longer
    runs that would not meet them without that line. Any other duplicate run is a union of these.
    """
    doc_window = Window.partitionBy("sequence").orderBy("position")
    lines = lines.withColumn(
        "stretch", F.col("position") - F.row_number().over(doc_window)
    )
    segment_window = Window.partitionBy("sequence", "stretch")
    ordered_window = segment_window.orderBy("position")
    segments = lines.withColumns(
        {
            "first": F.min("position").over(segment_window),
            "last": F.max("position").over(segment_window),
            "total": F.sum("chars").over(segment_window),
            "passed": F.sum("chars").over(ordered_window) - F.col("chars"),
        }
    ).filter(f"total >= {min_chars} AND last - first + 1 >= {min_lines}")
    remaining_lines = F.col("last") - F.col("position") + 1
    lines_needed = F.count("*").over(
        segment_window.orderBy("passed").rangeBetween(0, max(min_chars - 1, 0))
    )
    can_start_run = (remaining_lines >= min_lines) & (
        F.col("total") - F.col("passed") >= min_chars
    )
    shortest = F.when(can_start_run, F.greatest(lines_needed, F.lit(min_lines)))
    longest = F.greatest(
        "shortest", F.coalesce(F.lead("shortest").over(ordered_window), remaining_lines)
    )
    return segments.withColumn("shortest", shortest).select(
        "sequence",
        "position",
        "symbol",
        "first",
        "last",
        "shortest",
        longest.alias("longest"),
    )


def find_duplicate_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Find the maximal runs of lines that duplicate earlier ones, as ``key``, ``start`` and ``end``.

    Ranges are half-open and index a document's non-blank lines. Overlapping or adjacent runs are
    merged; ``source_id`` is the document in which the beginning of the run first occurred.
    """
    with releasing_shuffles(docs.sparkSession):
        suffixes = rank_suffixes(
            _candidate_sequences(_find_repeated_lines(docs), min_lines, min_chars)
        )
        sorted_suffixes = suffix_array(suffixes, "shortest", "longest")
        intervals = lcp_intervals(sorted_suffixes, F.sequence("shortest", "longest"))
    duplicates = (
        suffixes.join(intervals, "rank")
        .filter(F.struct("sequence", "position") > F.col("origin"))
        .selectExpr(
            "sequence AS key",
            "position AS start",
            "position + repeat_length AS end",
            "origin.sequence AS source",
        )
    )
    doc_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "source")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max(F.when(F.col("opens"), doc_id_from_key("source"))).alias("source_id"),
        )
        .drop("run")
    )


def _runs_to_line_numbers(runs: Column, line_numbers: Column) -> Column:
    def to_line_range(run: Column) -> Column:
        return F.struct(
            line_numbers[run.start], line_numbers[run.end - 1] + 1, run.source_id
        )

    return F.transform(runs, to_line_range).cast(_RUNS_SCHEMA)


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    starts = F.array_prepend(runs.end, 0)
    ends = F.array_append(runs.start, F.size(lines))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )


def _remove_duplicate_runs(
    df: DataFrame, docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Remove the duplicate runs found in ``docs`` from the texts of ``df``, in linear time."""
    runs = F.sort_array(F.collect_list(F.struct("start", "end", "source_id")))
    runs_by_doc = (
        find_duplicate_runs(docs, min_lines, min_chars)
        .groupBy("key")
        .agg(runs.alias("runs"))
    )
    lines = F.when(text_or_empty() == "", F.array()).otherwise(F.split("text", "\n"))
    is_duplicate_row = F.col("copy") > 1
    n_chars = F.length(F.array_join("filled.line", ""))
    remove_all_lines = (
        is_duplicate_row & (F.size("filled") >= min_lines) & (n_chars >= min_chars)
    )
    full_doc_run = F.array(
        F.struct(F.lit(0), F.size("filled"), doc_id_from_key("key"))
    ).cast(_RUNS_SCHEMA)
    derived_columns = {
        "lines": lines,
        "filled": F.when(
            is_duplicate_row | F.col("runs").isNotNull(),
            _non_blank_lines(F.col("lines")),
        ),
        "numbers": F.col("filled.line_no"),
        "chosen": F.coalesce(F.when(remove_all_lines, full_doc_run), "runs", F.array()),
        "removed_runs": _runs_to_line_numbers(F.col("chosen"), F.col("numbers")),
        "rest": _lines_outside_runs(F.col("lines"), F.col("removed_runs")),
    }
    df = df.join(runs_by_doc, "key", "left")
    for name, expr in derived_columns.items():
        df = with_pushdown_barrier(df, **{name: expr})
    return df.withColumns(
        {
            "text": F.when(F.col("text").isNotNull(), F.array_join("rest", "\n")),
            "n_lines": F.size("lines"),
            "n_removed_lines": F.size("lines") - F.size("rest"),
        }
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Remove every line in a run that duplicates an earlier run and meets the length thresholds.

    A run needs at least ``min_lines`` lines and ``min_chars`` characters. By default every duplicate
    line is removed, however short; with higher thresholds, short lines such as a closing brace are
    removed only as part of a longer run. The first occurrence of a line is always kept.
    Returns every row with its updated ``text``, its original ``n_lines``, ``n_removed_lines`` and
    ``removed_runs``: half-open ranges of zero-based original line numbers, with their source.

    Null and empty texts are unchanged and count as zero lines. Null ids sort last, and ties on id
    are broken by a hash of the text. Identical rows are treated as duplicates of the first one.
    Texts are never truncated. Other columns pass through unless their names collide with the added
    columns. An empty input returns an empty result.
    """
    added_columns = ("n_lines", "n_removed_lines", "removed_runs")
    return transform_documents(
        docs,
        lambda df: _remove_duplicate_runs(df, docs, min_lines, min_chars),
        *added_columns,
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that lose all their lines."""
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return transform_documents(
        docs,
        lambda df: _remove_duplicate_runs(df, docs, min_lines, min_chars).filter(
            should_keep
        ),
    )
