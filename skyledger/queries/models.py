"""Machine learning models trained on the snapshots.

The two predictive models write their holdout score, along with that of a constant baseline, to the
new directory ``report_to``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import elements, learning
from skyledger.operators.frames import create_small_dataframe
from skyledger.queries.objects import latest_catalogue
from skyledger.sources import run_reports, tables


def _write_model_report(
    title: str, result: learning.EvaluationResult, report_to: str | None
) -> DataFrame:
    spark = result.predictions.sparkSession
    metrics = (result.score, result.baseline)
    report = create_small_dataframe(spark, [metrics], "score double, baseline double")
    run_reports.deliver(title, report, report_to)
    return result.predictions


def reentry_time_model(
    spark: SparkSession, folder: str, report_to: str | None = None
) -> DataFrame:
    """Predict days until re-entry for objects in very low orbit, training on past re-entries."""
    snapshots = tables.read_element_snapshots(spark, folder)
    element_sets = elements.element_sets(snapshots, ("bstar", "mean_motion_dot"))
    result = learning.predict_days_left(element_sets, latest_catalogue(spark, folder))
    return _write_model_report("held-out error in days", result, report_to)


def object_type_model(
    spark: SparkSession, folder: str, report_to: str | None = None
) -> DataFrame:
    """Predict the type of every object, training on objects with a known type."""
    result = learning.predict_object_types(latest_catalogue(spark, folder))
    return _write_model_report("held-out accuracy", result, report_to)


def orbit_family_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster similar orbits into eight families, independently of the predefined regimes."""
    observations = elements.to_observations(
        tables.read_element_snapshots(spark, folder)
    )
    orbits = elements.get_latest_elements(
        observations, (*elements.SHAPE_COLUMNS, "inclination")
    )
    return learning.cluster_orbit_families(orbits)
