"""Exact deduplication with skew-safe salted aggregation, using only native Spark expressions.

Texts are duplicates if they are identical after removing ASCII whitespace. In each duplicate group,
the text with the most code points is kept, with ties broken by the smallest id.

Duplicates are aggregated in three stages: within each input partition, within each salted group,
and across salts. However many duplicates a text has, the final stage receives at most one row per
salt. Every stage groups by the content itself, so a digest collision never merges distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    doc_id_from_key,
    transform_documents,
    row_key,
    text_or_empty,
)
from skyledger.session import materialized

_WHITESPACE = " \t\n\v\f\r"


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _text_without_whitespace() -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), _WHITESPACE, text_or_empty()
    )


def _with_content_digest(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    rank = F.struct(
        (-F.length(text_or_empty())).alias("shortness"), row_key().alias("key")
    )
    content_df = docs.select(
        "doc_id", rank.alias("rank"), _text_without_whitespace().alias("content")
    )
    return content_df.withColumn("digest", digest(F.col("content")))


def _group_duplicates(hashed_df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with its ``digest``, ``winner`` and ``group_size``."""
    # Salt by partition id so that map-side aggregation collapses all duplicates within a partition.
    salted_df = hashed_df.withColumn("salt", F.spark_partition_id() % salts)
    partial_groups = salted_df.groupBy("digest", "content", "salt").agg(
        F.min("rank").alias("winner"), F.count("*").alias("copies")
    )
    return (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("copies").alias("group_size"))
    )


def mark_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and content ``digest``.

    Null, empty and whitespace-only texts form one group. Texts are compared in full, regardless of
    length. Null ids rank last. Identical rows each count towards ``group_size``, but at most one is
    kept. Other columns are ignored, and an empty input produces an empty result.
    """
    hashed_df = _with_content_digest(docs, digest)
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialized(
        _group_duplicates(hashed_df, salts).select(
            "digest",
            "winner",
            "group_size",
            F.when(has_collision, F.col("content")).alias("only"),
        )
    )
    # Join on the digest alone, so the content is only shuffled when there are digest collisions.
    members = hashed_df.join(groups, "digest")
    if not groups.filter(F.col("only").isNotNull()).isEmpty():
        members = members.filter(F.coalesce("only", "content") == F.col("content"))
    is_first = F.row_number().over(Window.partitionBy("rank").orderBy("rank")) == 1
    return members.select(
        "doc_id",
        doc_id_from_key("winner.key").alias("keep_id"),
        "group_size",
        (is_first & (F.col("rank") == F.col("winner"))).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, preserving all columns."""
    keys_to_keep = _group_duplicates(_with_content_digest(docs, _sha256), salts).select(
        "winner.key"
    )
    return transform_documents(
        docs, lambda df: df.filter("copy = 1").join(keys_to_keep, "key", "semi")
    )
