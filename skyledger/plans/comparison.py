"""Diff two warehouses by primary key, to verify a rebuild or to see what a release changed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import names
from skyledger.operators.differences import TOLERANCE, diff_columns
from skyledger.operators.frames import union_with_label
from skyledger.session import run_concurrently, materialized
from skyledger.sources.warehouse import Version, Warehouse


@dataclass(frozen=True)
class ComparisonResult:
    """A ``report`` with a row per table and column, and whether the warehouses are ``equal``."""

    report: DataFrame
    equal: bool


def _get_table_schemas(version: Version) -> dict[str, dict[str, str]]:
    """Return the column names and types of each table that has a known primary key."""
    schemas = {
        name: dict(version.read(name, []).dtypes)
        for name in version
        if name in names.PRIMARY_KEYS
    }
    if not schemas:
        raise LookupError(f"no table to compare is published in {version.root.path}")
    return schemas


def compare(
    spark: SparkSession, old_path: str, new_path: str, tolerance: float = TOLERANCE
) -> ComparisonResult:
    """Compare the current versions of two warehouses without modifying either.

    Covers the tables in ``names.PRIMARY_KEYS``. A table missing from one side is treated as empty
    there and, like a missing column, makes the warehouses unequal. Doubles less than ``tolerance``
    apart are considered equal.
    """
    old_version = Warehouse(spark, old_path).current()
    new_version = Warehouse(spark, new_path).current()
    old_schemas = _get_table_schemas(old_version)
    new_schemas = _get_table_schemas(new_version)

    def diff_table(name: str) -> DataFrame:
        before = (
            old_version[name] if name in old_schemas else new_version.read(name, [])
        )
        after = new_version[name] if name in new_schemas else old_version.read(name, [])
        return materialized(
            diff_columns(before, after, names.PRIMARY_KEYS[name], tolerance)
        )

    tables = sorted(old_schemas | new_schemas)
    reports = run_concurrently(spark, *(partial(diff_table, name) for name in tables))
    report = union_with_label("table_name", dict(zip(tables, reports, strict=True)))
    rows_match = report.filter("rows_added + rows_removed + rows_changed > 0").isEmpty()
    return ComparisonResult(report, rows_match and old_schemas == new_schemas)
