"""Write-audit-publish: publish each warehouse version in place only if it passes validation."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators import quality
from skyledger.operators.catalogue import OBJECT_TYPES
from skyledger.operators.frames import scalar_subquery
from skyledger.plans import build, checks
from skyledger.session import run_concurrently
from skyledger.sources.warehouse import Version, Warehouse


@dataclass(frozen=True)
class SourceQualityMetrics:
    """Source data quality metrics for a candidate version."""

    bad_sets: int
    bad_types: int
    catalogue_rows: int
    active_stable: bool

    def acceptable(self, min_catalogue_rows: int) -> bool:
        """Return whether the metrics meet the requirements for publishing."""
        is_clean = not self.bad_sets and not self.bad_types
        return (
            is_clean
            and self.active_stable
            and self.catalogue_rows >= min_catalogue_rows
        )


def measure_source_quality(
    candidate: Version, elements: DataFrame, catalogue: DataFrame
) -> SourceQualityMetrics:
    """Count invalid element sets and unknown object types, and check the latest download sizes."""
    is_invalid = reduce(
        operator.or_,
        (
            quality.is_out_of_range(name, *bounds)
            for name, bounds in quality.ELEMENT_BOUNDS.items()
        ),
        quality.is_inverted(),
    )
    latest_catalogue = candidate[names.LATEST_CATALOGUE]
    invalid_types = quality.find_unaccepted_values(
        latest_catalogue, "object_type", OBJECT_TYPES
    )
    metrics = quality.latest_catalogue_row_count(catalogue).select(
        scalar_subquery(candidate[names.ELEMENT_SETS].filter(is_invalid), F.count("*")),
        scalar_subquery(invalid_types, F.count("*")),
        F.coalesce("row_count", F.lit(0)),
        scalar_subquery(quality.shrunken_download(elements), F.count("*") == 0),
    )
    return SourceQualityMetrics(*metrics.first())


def publish_if_valid(
    warehouse: Warehouse,
    elements: DataFrame,
    catalogue: DataFrame,
    today: date,
    min_catalogue_rows: int = quality.MIN_CATALOGUE_ROWS,
) -> SourceQualityMetrics:
    """Stage the next version and commit it only if it passes its checks.

    Source quality issues are the usual cause of rejection, so those metrics are checked first and
    returned. A rejected candidate advances no watermark, so the next run reprocesses its snapshots.
    """
    candidate = warehouse.draft()
    build.load(candidate, elements, catalogue, today)
    metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: measure_source_quality(candidate, elements, catalogue),
        lambda: build.build_derived_tables(candidate),
    )
    if metrics.acceptable(min_catalogue_rows) and checks.all_passed(
        checks.run_checks(candidate, checks.standard_checks())
    ):
        candidate.state["run_date"] = today.isoformat()
        candidate.commit()
    return metrics
