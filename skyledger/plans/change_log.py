"""Merge-on-read tables: a base table plus a change log of the full rows that changed since.

A plain table has to rewrite a folder to update one row. A change log suits jobs that update a few
rows scattered across a table, at the cost of a merge on read. The log is compacted into the base
once it reaches a fraction of the base's size, which keeps amortised write amplification low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators.differences import diff_rows
from skyledger.operators.frames import newest_per_key
from skyledger.sources.warehouse import Draft, Version

COMPACTION_RATIO = 0.5


def _base(table: str) -> str:
    return f"{table}_base"


def _log(table: str) -> str:
    return f"{table}_log"


def has_table(version: Version, table: str) -> bool:
    """Return whether the table exists, as either a plain or a merge-on-read table."""
    return table in version or _base(table) in version


def read_current_rows(version: Version, table: str) -> DataFrame:
    """Return a table's current rows in this version, applying its change log if it has one."""
    if table in version:
        return version[table]
    key_columns = list(names.PRIMARY_KEYS[table])
    changes = version[_log(table)]
    upserts = (
        newest_per_key(changes, key_columns, "run")
        .filter("action != 'deleted'")
        .drop("run", "action")
    )
    return upserts.unionByName(version[_base(table)].join(changes, key_columns, "anti"))


def register(version: Version) -> None:
    """Register each merge-on-read table as a temporary view under its table name."""
    for table in names.PRIMARY_KEYS:
        if _base(table) in version:
            read_current_rows(version, table).createOrReplaceTempView(table)


def empty_change_log(df: DataFrame) -> DataFrame:
    """Return an empty change log with the columns of ``df``, then ``action`` and ``run``."""
    return df.limit(0).withColumns({"action": F.lit(""), "run": F.lit(0)})


def init_change_log(draft: Draft, table: str) -> None:
    """Convert a plain table to a base table with an empty change log. No data is written."""
    if table in draft:
        draft.define(_log(table), empty_change_log(draft[table]).schema, [])
        draft.tables[_base(table)] = draft.tables.pop(table)


def fold(draft: Draft, table: str, share: float = COMPACTION_RATIO) -> None:
    """Compact the change log into the base if it has at least ``share`` of the base's row count."""
    if 0 < draft[_log(table)].count() >= share * draft[_base(table)].count():
        # Sort so that later runs can skip old epochs and versions using Parquet statistics.
        draft.replace(
            table,
            read_current_rows(draft, table).sortWithinPartitions(
                names.PRIMARY_KEYS[table][-1]
            ),
        )
        init_change_log(draft, table)


def record(
    draft: Draft, table: str, before: DataFrame, after: DataFrame, run_number: int
) -> str:
    """Append the diff of ``before`` and ``after`` to the change log and return the new folder.

    ``run_number`` must be greater than that of every run already logged.
    """
    init_change_log(draft, table)
    changes = diff_rows(before, after, names.PRIMARY_KEYS[table]).withColumn(
        "run", F.lit(run_number)
    )
    draft.append(_log(table), changes.select(draft[_log(table)].columns))
    return draft.folders(_log(table))[-1]
