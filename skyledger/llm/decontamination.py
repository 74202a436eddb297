"""Detect benchmark items in documents, even when names, numbers and units have been changed.

Items and documents are normalised to templates and split into token windows, which are joined on
their hash. The first join uses *seeds*: windows widened until they contain enough fixed words and
are shared by few items. It aligns a document with an item, and a second join then looks up the
item's other windows at their expected offsets. A shared instruction or a run of numbers can
therefore extend a match but never start one. Aligned matches form a passage. A passage is a leak
if it is long enough and its slot substitutions are consistent: each value in the item has a single
replacement, and distinct names remain distinct.

Document windows are pre-filtered during the scan with Bloom filters built from the benchmark, so
very little data is shuffled. The filters are capped in size, and the benchmark itself is only
broadcast if Spark considers it small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import templates
from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.bloom import BloomFilter
from skyledger.llm.documents import (
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    text_or_empty,
)
from skyledger.llm.templates import Canonicaliser, WindowMatcher
from skyledger.operators.frames import lookup
from skyledger.session import materialized

# Maximum number of consecutive words that may be inserted into or deleted from a passage.
_MAX_ALIGNMENT_DRIFT = 4


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a leak. All lengths are in tokens.

    A passage must cover a whole item, or at least ``min_tokens`` or ``min_coverage`` of the item's
    *own* tokens. Own tokens are those outside any window shared by more than ``max_sharing`` items,
    where items that differ only in their slots count as one. A seed needs ``seed_words`` non-slot
    words, or ``item_words`` if it spans the whole item. An item with fewer is only matched with its
    original values.

    Short items can match by chance, so an item shorter than ``found_anywhere`` must match a whole
    sentence or line, and one shorter than ``found_as_sentence`` must match the whole document.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8
    max_sharing: int = 10
    seed_words: int = 4
    item_words: int = 3
    found_anywhere: int = 5
    found_as_sentence: int = 3


def _build_canonicaliser(items: DataFrame) -> Canonicaliser:
    spellings_udf = F.arrow_udf(
        templates.spellings, "array<struct<value: long, capitalised: boolean>>"
    )
    words = materialized(items.select(F.inline(spellings_udf("text"))).distinct())
    return Canonicaliser(
        lower_case=BloomFilter.of(words.filter("NOT capitalised"), "value"),
        capitalised=BloomFilter.of(words.filter("capitalised"), "value"),
    )


def _item_windows(
    items: DataFrame, canonicaliser: Canonicaliser, rule: LeakRule
) -> DataFrame:
    """Return every item's windows, with ``is_common`` set on those shared by too many items."""

    @F.arrow_udf(templates.ITEM_SCHEMA)
    def extract_windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            templates.items(batch, rule.window) for batch in canonicaliser.tokens(texts)
        )

    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    parsed_items = items.select(item_key, extract_windows("text").alias("cut")).select(
        "item", "cut.*"
    )
    windows = materialized(
        parsed_items.select("*", F.inline("windows")).drop("windows")
    )
    family_counts = windows.groupBy("window").agg(
        F.count_distinct("family").alias("sharing")
    )
    return (
        lookup(
            windows,
            family_counts.filter(F.col("sharing") > rule.max_sharing),
            "window",
            "left",
        )
        .withColumn("is_common", F.isnotnull("sharing"))
        .withColumnsRenamed({"start": "item_start", "slots": "item_slots"})
    )


def _select_seeds(windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Select the shortest distinctive window at each offset of an item.

    Within a family, a seed maps to a single item: the one with the fewest coincidentally equal values.
    """
    is_whole_item = F.col("size") == F.col("item_tokens")
    min_words = F.when(is_whole_item, rule.item_words).otherwise(rule.seed_words)
    is_distinctive = (F.col("words") >= F.least("size", min_words)) & (
        is_whole_item | ~F.col("is_common")
    )
    return (
        windows.filter(is_distinctive)
        .groupBy("item", "item_start", "reading", "family", "variety")
        .agg(F.min("size").alias("size"), F.min_by("window", "size").alias("window"))
        .groupBy("window", "size", "family")
        .agg(F.min(F.struct(-F.col("variety"), "item", "item_start")).alias("first"))
        .select("window", "size", "first.item", "first.item_start")
    )


def _comparison_windows(windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the standard-width windows, each with the offsets of the ``own`` tokens it contains."""
    start, size = F.col("item_start"), F.col("size")
    by_reading = Window.partitionBy("item", "reading")
    common_start = F.when(F.col("is_common"), start)
    bounds = {
        "own_from": F.greatest(
            start, F.max(common_start).over(by_reading.orderBy(start)) + size
        ),
        "own_to": F.least(
            start + size, F.min(common_start).over(by_reading.orderBy(start.desc()))
        ),
    }
    own_offsets = F.expr(
        "if(own_from < own_to, sequence(own_from, own_to - 1), array())"
    )
    annotated = (
        windows.filter(size <= rule.window)
        .repartition("item")
        .withColumns(bounds)
        .select(
            "item",
            "item_tokens",
            start,
            "window",
            size,
            "item_slots",
            own_offsets.alias("own"),
        )
    )
    own_counts = annotated.groupBy("item").agg(
        F.size(_union_arrays("own")).alias("own_tokens")
    )
    return annotated.distinct().join(own_counts, "item")


def _union_arrays(column: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(column)))


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Find the document windows that match an item's windows at a seed-aligned offset."""
    limit_arrow_batch_size(docs.sparkSession)
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    canonicaliser = _build_canonicaliser(items)
    windows = _item_windows(items, canonicaliser, rule)
    seeds, known_windows = (
        materialized(fn(windows, rule)) for fn in (_select_seeds, _comparison_windows)
    )
    matcher = WindowMatcher(
        known=BloomFilter.of(known_windows, "window"),
        width=rule.window,
        seeds=BloomFilter.of(seeds, "window"),
        sizes=seeds.agg(F.collect_set("size")).first()[0],
        anywhere=rule.found_anywhere,
        sentence=rule.found_as_sentence,
    )

    @F.arrow_udf(templates.WINDOWS_SCHEMA)
    def extract_windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            matcher.windows, canonicaliser.tokens(texts, matcher.needs_sentences)
        )

    doc_windows = select_keyed_texts(docs).select(
        "key", F.inline(extract_windows("text"))
    )
    doc_windows = materialized(doc_windows.select("key", "start", "window", "slots"))
    alignments = doc_windows.join(seeds, "window").selectExpr(
        "key", "item", "start - item_start AS shift"
    )
    expected = alignments.distinct().join(known_windows, "item")
    expected = expected.withColumn("start", F.col("item_start") + F.col("shift"))
    return expected.join(doc_windows.hint("merge"), ["key", "start", "window"])


def _align_matches(matches: DataFrame) -> DataFrame:
    """Assign each match a ``passage`` number and keep one shift per item window in each passage.

    If an item contains a repeating pattern, a window matches at several shifts. The shift with the
    most matches is taken as the correct alignment.
    """
    pair_keys, shift = ("key", "item"), F.col("shift")
    by_shift = Window.partitionBy(*pair_keys).orderBy(shift)
    by_support = Window.partitionBy(*pair_keys, "passage", "item_start").orderBy(
        F.desc("support"), shift
    )
    return (
        matches.repartition(*pair_keys)
        .distinct()
        .withColumn("opens", shift - F.lag(shift).over(by_shift) > _MAX_ALIGNMENT_DRIFT)
        .withColumn("passage", F.count_if("opens").over(by_shift))
        .withColumn("support", F.count("*").over(Window.partitionBy(*pair_keys, shift)))
        .withColumn("choice", F.rank().over(by_support))
        .filter("choice = 1")
    )


def _substitution_consistency(pairs: Column) -> Column:
    """Score distinct (old, new) value pairs: 1 for a consistent renaming, lower for each conflict."""
    name_pairs = F.filter(
        pairs, lambda pair: F.pmod(pair.slots, templates.KINDS) == templates.NAME
    )
    one_to_many = F.size(pairs) - F.size(F.array_distinct(pairs.item_slots))
    many_to_one = F.size(name_pairs) - F.size(F.array_distinct(name_pairs.slots))
    return F.greatest(
        1 - (one_to_many + many_to_one) / F.greatest(F.size(pairs), F.lit(1)),
        F.lit(0.0),
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each document passage that matches an item's template, with an ``is_leak`` flag.

    The other columns are the row ``key``, the ``item_id``, the passage's ``first_token``, the item's
    ``matched_tokens`` and their ``coverage``, the slot ``consistency``, and a ``reparameterised`` flag.
    """
    by_offset = Window.partitionBy("key", "item", "passage").orderBy("item_start")
    new_tokens = F.least(
        "size", F.col("item_start") - F.lag("item_start").over(by_offset)
    )
    matched_own = F.col("matched_own")
    coverage = F.col("matched_tokens") / F.col("item_tokens")
    total_own = F.col("own_tokens")
    meets_coverage = (total_own >= rule.window) & (
        matched_own >= rule.min_coverage * total_own
    )
    is_long_enough = (coverage == 1) | (matched_own >= rule.min_tokens) | meets_coverage
    return (
        _align_matches(_find_window_matches(docs, benchmark, rule))
        .withColumn("fresh", new_tokens)
        .groupBy("key", "item", "passage", "item_tokens", "own_tokens")
        .agg(
            F.min("start").alias("first_token"),
            F.sum("fresh").alias("matched_tokens"),
            F.size(_union_arrays("own")).alias("matched_own"),
            _union_arrays(F.arrays_zip("item_slots", "slots")).alias("swaps"),
        )
        .withColumns(
            {
                "coverage": coverage,
                "consistency": _substitution_consistency(F.col("swaps")),
            }
        )
        .select(
            *(
                "key",
                "item.item_id",
                "first_token",
                "matched_tokens",
                "coverage",
                "consistency",
            ),
            F.exists("swaps", lambda pair: pair.slots != pair.item_slots).alias(
                "reparameterised"
            ),
            (is_long_enough & (F.col("consistency") >= rule.min_consistency)).alias(
                "is_leak"
            ),
        )
    )


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the leaked ``item_ids``.

    ``coverage`` is the largest matched fraction of any leaked item, and ``reparameterised`` is true
    if any leak uses different values from its item. ``benchmark`` must have ``item_id`` and ``text``
    columns. For items that differ only in their slots, one representative is reported, along with
    any whose exact values were copied.

    Null and empty texts never match, on either side. An item with a null id still counts as
    contamination. Each row is evaluated independently on its full text, so null ids, ties and
    duplicate rows need no special handling. Other columns are ignored. An empty benchmark marks
    every row as clean, and empty ``docs`` produce an empty result.
    """
    leaks_by_key = find_passages(docs, benchmark, rule).filter("is_leak").groupBy("key")
    leak_summary = leaks_by_key.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select("doc_id", row_key().alias("key"))
        .join(leak_summary, "key", "left")
        .selectExpr(
            "doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0) AS coverage",
            "reparameterised IS TRUE AS reparameterised",
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``mark_leaks`` flags as contaminated, preserving all columns."""
    leaks = find_passages(docs, benchmark, rule).filter("is_leak")
    leaked_keys = broadcast_if_small(materialized(leaks.select("key").distinct()))
    return docs.join(leaked_keys, row_key() == leaked_keys["key"], "anti")
