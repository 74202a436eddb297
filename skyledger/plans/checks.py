"""Data quality checks that a warehouse must pass before it is published."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import names
from skyledger.functions.orbit import REGIMES
from skyledger.operators import elements, quality
from skyledger.operators.catalogue import OBJECT_TYPES
from skyledger.operators.encounters import MAX_CLOSING_KMS
from skyledger.operators.frames import union_all
from skyledger.operators.manoeuvres import CHANGE_TYPES
from skyledger.session import materialized
from skyledger.sources.tables import CATALOGUE, ELEMENTS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality rule: a predicate that flags violating rows, or a query that returns them."""

    kind: str
    table: str
    column: str | None
    offenders: Column | Callable[[DataFrame], DataFrame]
    severity: str = "error"

    @property
    def target(self) -> str:
        """The name of the checked table or column, as ``table`` or ``table.column``."""
        return f"{self.table}.{self.column}" if self.column else self.table


def unique(table: str, *key: str, column: str | None = None) -> Check:
    """Build a check that ``key`` is unique."""
    return Check("unique", table, column, partial(quality.duplicate_keys, key=key))


def not_null(table: str, column: str) -> Check:
    """Build a check that ``column`` contains no nulls."""
    return Check("not_null", table, column, F.isnull(column))


def in_range(table: str, column: str, lower_bound: float, upper_bound: float) -> Check:
    """Build a check that every value in ``column`` lies within the bounds."""
    return Check(
        "range",
        table,
        column,
        quality.is_out_of_range(column, lower_bound, upper_bound),
    )


def accepted(table: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that every value in ``column`` is one of ``values``."""
    return Check("accepted", table, column, quality.is_unaccepted(column, values))


def standard_checks(
    min_catalogue_rows: int = quality.MIN_CATALOGUE_ROWS,
) -> list[Check]:
    """Return the 24 checks on the warehouse tables and the two on the source snapshots."""
    bounds = quality.ELEMENT_BOUNDS
    completeness_rule = partial(
        quality.incomplete_catalogue, min_rows=min_catalogue_rows
    )
    return [
        Check("stable", ELEMENTS, None, quality.shrunken_download, severity="warn"),
        unique(names.ELEMENT_SETS, *elements.KEY_COLUMNS),
        *(not_null(names.ELEMENT_SETS, column) for column in elements.KEY_COLUMNS),
        *(in_range(names.ELEMENT_SETS, column, *bounds[column]) for column in bounds),
        Check("inverted", names.ELEMENT_SETS, None, quality.is_inverted()),
        not_null(names.ORBIT_CHANGES, "change_type"),
        accepted(names.ORBIT_CHANGES, "change_type", CHANGE_TYPES),
        Check("complete", CATALOGUE, None, completeness_rule),
        unique(names.LATEST_CATALOGUE, "norad_cat_id"),
        not_null(names.LATEST_CATALOGUE, "norad_cat_id"),
        accepted(names.LATEST_CATALOGUE, "object_type", OBJECT_TYPES),
        unique(names.CATALOGUE_CHANGES, "norad_cat_id", "snapshot_date"),
        unique(names.HISTORY, "norad_cat_id", "version"),
        unique(names.HISTORY, "norad_cat_id", "valid_from", column="valid_from"),
        not_null(names.HISTORY, "valid_from"),
        Check("contiguous", names.HISTORY, None, quality.history_gaps),
        unique(names.POPULATION, "snapshot_date", "object_type", "orbit_regime"),
        unique(names.OBJECTS, "norad_cat_id"),
        not_null(names.OBJECTS, "norad_cat_id"),
        accepted(names.OBJECTS, "orbit_regime", REGIMES),
        in_range(names.NAMED_APPROACHES, "miss_km", 0, 50),
        in_range(names.NAMED_APPROACHES, "relative_speed_kms", 0, MAX_CLOSING_KMS),
    ]


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks that apply to ``tables`` and return one row each, with its violation count.

    All predicates on one table share a scan, and all violations are counted in one aggregation.
    """
    checks_by_id = dict(enumerate(check for check in checks if check.table in tables))
    violation_dfs = []
    for table_name in dict.fromkeys(check.table for check in checks_by_id.values()):
        df = tables[table_name]
        rules = {
            check_id: check.offenders
            for check_id, check in checks_by_id.items()
            if check.table == table_name
        }
        violation_flags = [
            F.when(rule, check_id)
            for check_id, rule in rules.items()
            if isinstance(rule, Column)
        ]
        if violation_flags:
            invalid_df = df.filter(F.coalesce(*violation_flags).isNotNull())
            violation_dfs.append(
                invalid_df.select(F.explode(F.array(*violation_flags)).alias("broken"))
            )
        violation_dfs += [
            rule(df).selectExpr(f"{check_id} AS broken")
            for check_id, rule in rules.items()
            if not isinstance(rule, Column)
        ]
    results_sql = ", ".join(
        f"""struct('{check.kind}' AS check_kind, '{check.target}' AS target,
            count_if(broken = {check_id}) AS violations, '{check.severity}' AS severity)"""
        for check_id, check in checks_by_id.items()
    )
    return (
        union_all(violation_dfs)
        .agg(F.expr(f"array({results_sql}) AS results"))
        .selectExpr("inline(results)")
        .selectExpr("*", "violations = 0 AS passed")
    )


def check_warehouse(
    tables: Mapping[str, DataFrame],
    element_snapshots: DataFrame,
    catalogue_snapshots: DataFrame,
    min_catalogue_rows: int = quality.MIN_CATALOGUE_ROWS,
    catalogue_in_volumes: bool = False,
) -> DataFrame:
    """Run all standard checks on a warehouse's tables and source snapshots, and return the report.

    With ``catalogue_in_volumes``, the latest day's volumes are checked as a single catalogue.
    """
    if catalogue_in_volumes:
        catalogue_snapshots = quality.combine_daily_volumes(catalogue_snapshots)
    all_tables = {**tables, ELEMENTS: element_snapshots, CATALOGUE: catalogue_snapshots}
    checks = standard_checks(min_catalogue_rows)
    report = materialized(run_checks(all_tables, checks))
    # A snapshot check returns at most one violating row, whose metrics show by how much it failed.
    failed_sources = {row.target for row in report.filter("NOT passed").collect()} & {
        ELEMENTS,
        CATALOGUE,
    }
    for check in checks:
        if check.target in failed_sources:
            metrics = check.offenders(all_tables[check.table]).first().asDict()
            log.warning(
                "the newest download of %s is not %s: %s",
                check.table,
                check.kind,
                metrics,
            )
    return report


def all_passed(report: DataFrame, allow_warnings: bool = False) -> bool:
    """Log each failed check and return whether the report passes, optionally allowing warnings."""
    failures = report.filter("NOT passed").collect()
    for failure in failures:
        log.warning("check %s failed on %s: %d violations (%s)", *failure[:4])
    return all(allow_warnings and failure.severity == "warn" for failure in failures)
