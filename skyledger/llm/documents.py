"""Row keys for documents, and helpers for applying operator results back to the input rows.

A document table has an integer ``doc_id``, a ``text`` column and any number of other columns. Ids
should be unique, but this is not required: rows are keyed by both their id and a hash of their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_ID_SENTINEL = 2**63 - 1

# Keys are 16 bytes each, so the broadcast hash table stays around 100 MB at this limit.
_MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def row_key() -> Column:
    """Return the key that identifies and orders rows: the id (nulls last), then the text hash."""
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    # Match the type the key has when read from a table, so joins avoid a cast and an extra shuffle.
    return F.struct(non_null_id, F.xxhash64("text")).cast(
        "struct<id: long, text_hash: long>"
    )


def doc_id_from_key(key: str) -> Column:
    """Extract the ``doc_id`` from a row key column."""
    return F.nullif(F.col(f"{key}.id"), F.lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``, replacing null texts with empty strings."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialised table of row keys if it is small, to avoid shuffling the texts."""
    return F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def transform_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *new_cols: str
) -> DataFrame:
    """Apply ``transform`` to join, filter or edit rows without colliding with the caller's columns.

    ``transform`` receives ``doc_id``, ``text``, ``key`` and ``copy``, a 1-based row number among rows
    with the same key. Other columns pass through under temporary aliases. The result has the columns
    of ``docs`` followed by ``new_cols``, which replace any existing columns of the same name.
    """
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"_carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    keyed_df = docs.toDF(*aliases).withColumn("key", row_key())
    keyed_df = keyed_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    original_cols = (
        F.col(alias).alias(name)
        for alias, name in zip(aliases, docs.columns, strict=True)
        if name.lower() not in new_cols
    )
    return transform(keyed_df).select(*original_cols, *new_cols)
