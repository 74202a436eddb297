"""How two states of a keyed table differ: row by row, or summed up per column.

Keys are unique within each state, so the one join has no hot key. Null keys match each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import union_with_label

# Doubles closer than this are the same value, computed in another order.
TOLERANCE = 2e-11


def _join_on_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the whole row ``before`` and ``after``; null in the state that lacks it."""
    before = old.select(F.struct(*new.columns).alias("before"))
    after = new.select(F.struct(*new.columns).alias("after"))
    same_key = [F.col("before")[name].eqNullSafe(F.col("after")[name]) for name in key]
    return before.join(after, same_key, "full")


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows that differ, with their ``action``: inserted, updated or deleted.

    A deleted row has the values that it last had, and the others have their new ones.
    """
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("after"), "deleted")
        .otherwise("updated")
    )
    return (
        _join_on_key(old, new, key)
        .filter("before IS DISTINCT FROM after")
        .select(F.coalesce("after", "before").alias("row"), action.alias("action"))
        .select("row.*", "action")
    )


def compute_row_checksums(table: DataFrame, *kept: str) -> DataFrame:
    """A 96-bit checksum of each whole row, beside the ``kept`` columns.

    Hashes skip nulls, so where those are is hashed as well.
    """
    parts = ", ".join(f"`{name}`, isnull(`{name}`)" for name in table.columns)
    hashes = f"xxhash64({parts}) AS long_hash", f"hash({parts}) AS short_hash"
    return table.selectExpr(*kept, *hashes)


def compute_row_churn(states: Sequence[DataFrame]) -> DataFrame:
    """For each ``run`` from 1, the ``row_count`` of its state and the rows it added and removed.

    Whole rows are compared, so a changed one counts as both. All states meet in a single shuffle,
    of their ``fingerprints``.
    """
    states = [compute_row_checksums(state) for state in states]
    stacked = union_with_label("_run", dict(enumerate(states, start=1)))
    held = stacked.groupBy(states[0].columns).agg(
        F.expr("bit_or(shiftleft(1L, _run)) AS runs")
    )
    figures = (
        f"""struct({run} AS run, count_if(getbit(runs, {run}) = 1) AS row_count,
            count_if(getbit(runs, {run}) > getbit(runs, {run - 1})) AS rows_added,
            count_if(getbit(runs, {run}) < getbit(runs, {run - 1})) AS rows_removed)"""
        for run in range(1, len(states) + 1)
    )
    return held.selectExpr(f"array({', '.join(figures)}) AS figures").select(
        F.inline("figures")
    )


def compare_row_counts(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Each distinct row of either table, with how often it is ``in_original`` and ``in_copy``."""
    both = union_with_label("_is_copy", {False: original, True: copy})
    return both.groupBy(original.columns).agg(
        F.expr("count_if(NOT _is_copy) AS in_original"),
        F.expr("count_if(_is_copy) AS in_copy"),
    )


def diff_columns(
    old: DataFrame, new: DataFrame, key: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """One row per column outside the key, from one pass over both tables, even if they are empty.

    Each has the table's rows added, removed, changed and the same, the column's own changed values
    and, for doubles, the greatest change. A column that one side lacks counts as null there.
    """
    old, new = old.unionByName(new.limit(0), True), new.unionByName(old.limit(0), True)
    kinds = {name: kind for name, kind in new.dtypes if name not in key}

    # Columns stay flat here: with rows or flags nested, planning a wide table takes minutes.
    def side(rows: DataFrame, label: str) -> DataFrame:
        renamed = rows.toDF(*(f"{label}_{name}" for name in rows.columns))
        return renamed.withColumn(label, F.lit(True))

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"old_{name}"), F.col(f"new_{name}")

    def distance(name: str) -> Column:
        before, after = both(name)
        return (
            F.abs(after - before)
            if kinds[name] == "double"
            else F.lit(None).cast("double")
        )

    def identical(name: str) -> Column:
        before, after = both(name)
        return before.eqNullSafe(after)

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    is_matched = F.isnotnull("old") & F.isnotnull("new")
    unequal = {
        name: is_matched
        & ~identical(name)
        & ~(distance(name) < tolerance).eqNullSafe(True)
        for name in kinds
    }
    is_changed = F.greatest(F.lit(False), *unequal.values())
    columns = (
        F.struct(
            F.lit(name).alias("column_name"),
            count(differs).alias("values_changed"),
            F.max(F.when(differs, distance(name))).alias("max_difference"),
        )
        for name, differs in unequal.items()
    )
    rows = {
        "rows_added": F.isnull("old"),
        "rows_removed": F.isnull("new"),
        "rows_changed": is_changed,
        "rows_same": is_matched & ~is_changed,
    }
    return (
        side(old, "old")
        .join(side(new, "new"), list(map(identical, key)), "full")
        .agg(
            F.array(*columns).alias("columns"),
            *(count(rows[name]).alias(name) for name in rows),
        )
        .select(F.inline("columns"), *rows)
        .select("column_name", *rows, "values_changed", "max_difference")
    )
