"""Evaluate the ML models on objects held out from training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import elements, learning
from skyledger.queries import models, objects, orbits
from skyledger.sources import tables
from tests.builders import at, catalogue_table, element, element_table, listing
from tests.compare import values


def test_object_type_classifier_beats_majority_baseline_without_label_leakage(
    spark, sample_tables
):
    catalogue_df = objects.latest_catalogue(spark, sample_tables)
    result = learning.predict_object_types(catalogue_df)
    predictions = result.predictions.toArrow().to_pandas()
    holdout = predictions[predictions.held_out & predictions.label.notna()]
    assert (
        len(predictions) == catalogue_df.count()
        and predictions.confidence.between(0, 1).all()
    )
    assert result.score == pytest.approx(
        (holdout.label == holdout.predicted_type).mean()
    )
    assert result.score >= result.baseline + 0.15

    relabelled_df = catalogue_df.withColumn(
        "object_type", F.expr("if(norad_cat_id % 5 = 0, 'R/B', 'PAY')")
    )
    assert learning.predict_object_types(relabelled_df).score == 0


def test_days_left_model_beats_median_baseline(spark, large_tables):
    element_sets_df = elements.element_sets(
        tables.read_element_snapshots(spark, large_tables)
    )
    result = learning.predict_days_left(
        element_sets_df, objects.latest_catalogue(spark, large_tables)
    )
    predictions = result.predictions.toArrow().to_pandas()
    holdout = predictions[predictions.held_out].dropna()
    assert (predictions.predicted_days >= 0).all()
    assert result.score == pytest.approx(
        (holdout.actual_days - holdout.predicted_days).abs().mean()
    )
    assert result.score <= 0.85 * result.baseline


def test_decay_rate_uses_previous_element_set_above_altitude_threshold(spark):
    rows = [element(1, height_km=320.0), element(1, at(2), height_km=240.0), element(2)]
    low_altitude_df = learning.low_altitude_sets(
        elements.element_sets(element_table(spark, rows))
    )
    assert values(low_altitude_df, "epoch", "round(sink, 6)") == {(at(2), 40.0)}


def test_predictions_are_null_without_training_data(spark):
    catalogue_df = catalogue_table(spark, [listing(5), listing(6, object_type="UNK")])
    predicted_types_df = learning.predict_object_types(catalogue_df).predictions
    assert values(predicted_types_df) == {
        (5, True, "PAY", None, None),
        (6, False, None, None, None),
    }
    element_sets_df = elements.element_sets(
        element_table(spark, [element(6, height_km=200.0)])
    )
    predicted_days_df = learning.predict_days_left(
        element_sets_df, catalogue_df
    ).predictions
    assert values(predicted_days_df.drop("epoch")) == {(6, False, None, None)}


def test_orbit_family_clusters_are_compact_and_converged(spark, large_tables):
    clusters_df = models.orbit_family_clusters(spark, large_tables)
    latest_df = orbits.latest_elements(spark, large_tables)
    rows = clusters_df.join(latest_df, "norad_cat_id").toArrow().to_pandas()
    features = np.column_stack(
        [np.log(rows.mean_motion), rows.eccentricity, rows.inclination]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(rows.family) == set(range(8))
    centroids = np.array(
        [scaled_features[rows.family == family].mean(axis=0) for family in range(8)]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assert rows.distance.to_numpy() == pytest.approx(
        distances[rows.index, rows.family], abs=1e-6
    )
    assert (distances.argmin(axis=1) == rows.family).mean() >= 0.99
    assert (rows.distance**2).sum() <= 0.2 * (scaled_features**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_cluster_count_is_capped_by_distinct_orbit_count(spark, distinct):
    inclinations = [10.0] * 200 + [
        10.0 + 1e-3 * 5**exponent for exponent in range(1, distinct)
    ]
    elements_df = element_table(
        spark,
        (
            element(n, inclination=inclination)
            for n, inclination in enumerate(inclinations)
        ),
    )
    result_df = (
        learning.cluster_orbit_families(elements_df)
        .groupBy("family")
        .agg(F.max("distance") < 1e-9)
    )
    assert values(result_df.toDF("family", "exact")) == {
        (family, True) for family in range(distinct)
    }
