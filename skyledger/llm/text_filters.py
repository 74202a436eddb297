"""Five heuristic document-level quality filters, and an audit of how they overlap.

    A  too few words          C  too many capitals     E  duplicate of an earlier text
    B  too few distinct words D  markup or code symbols

Words are split on ASCII whitespace and are case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import row_key, text_or_empty
from skyledger.llm.filter_audit import audit_filters
from skyledger.operators.frames import lookup, with_pushdown_barrier
from skyledger.session import materialized

FILTERS = "ABCDE"


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for filters ``A`` to ``D``. ``signs`` is a regular expression."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    signs: str = "[#$%&*|]"


def _with_duplicate_flag(df: DataFrame) -> DataFrame:
    """Add ``E``: whether a row with a smaller ``rank`` has the same ``digest``.

    The join key includes ``rank``, so duplicates of one text spread across tasks, avoiding skew.
    """
    first_occurrences = df.groupBy("digest").agg(
        F.min("rank").alias("rank"), F.lit(True).alias("is_first")
    )
    joined = df.join(first_occurrences.hint("merge"), ["digest", "rank"], "left")
    return joined.withColumn("E", F.isnull("is_first"))


def evaluate_filters(
    docs: DataFrame,
    group_col: Column,
    thresholds: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``group_col`` as ``part``, and failure flags ``A`` to ``E``.

    Null text is treated as empty, and texts are never truncated. Duplicates are detected across the
    whole table by SHA-256. Null ids sort last. Repeated rows and rows with the same id do not count
    as duplicates of each other. Other columns are ignored, and an empty input produces an empty
    result.
    """
    text = F.col("text")
    n_words = F.size("words").cast("long")
    df = docs.select(
        "doc_id",
        row_key().id.alias("rank"),
        group_col.alias("part"),
        text_or_empty().alias("text"),
    )
    df = with_pushdown_barrier(
        df, words=F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), 0)
    )
    n_distinct = F.size(F.array_distinct("words")).cast("long")
    n_capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    flagged = df.select(
        *("doc_id", "rank", "part"),
        (n_words < thresholds.min_words).alias("A"),
        (100 * n_distinct < thresholds.min_distinct_percent * n_words).alias("B"),
        (
            100 * n_capitals
            > thresholds.max_capital_percent * F.length(text).cast("long")
        ).alias("C"),
        text.rlike(thresholds.signs).alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return _with_duplicate_flag(materialized(flagged)).select(
        "doc_id", "part", *FILTERS
    )


def audit_text_filters(
    docs: DataFrame,
    labels: DataFrame,
    group_col: str = "lang",
    thresholds: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Run ``audit_filters`` on the five filters, counting the good and toxic documents they drop.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A document is good or toxic if any of its
    labels has a 1 in the corresponding column. Unlabelled documents are neither.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    labelled = lookup(
        evaluate_filters(docs, F.col(group_col), thresholds),
        doc_labels.hint("merge"),
        "doc_id",
        "left",
    )
    filter_cols, label_cols = (
        {name: F.col(name) for name in names} for names in (FILTERS, ("good", "toxic"))
    )
    return audit_filters(labelled, filter_cols, F.col("part"), label_cols)
