"""Spark ML models: re-entry regression, object type classification and orbit clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.decay import WATCH_PERIGEE_KM
from skyledger.operators.frames import lookup
from skyledger.operators.quality import ELEMENT_BOUNDS, is_out_of_range
from skyledger.operators.sequences import with_previous
from skyledger.session import materialized

LABELS = ("PAY", "R/B", "DEB")

# Split by object so that no object leaks from the training set into the holdout set.
_HOLDOUT_EXPR = "norad_cat_id % 5 = 0 AS held_out"
_SEED = 1957


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for every row, with holdout scores for the model and a constant baseline."""

    predictions: DataFrame
    score: float | None = None
    baseline: float | None = None


def _build_feature_vector(*feature_exprs: str) -> Column:
    """Build a feature vector for tree models, imputing nulls with a sentinel below any real value."""
    imputed_exprs = (f"coalesce(double({expr}), -1e9d)" for expr in feature_exprs)
    return array_to_vector(F.expr(f"array({', '.join(imputed_exprs)})")).alias(
        "features"
    )


def low_altitude_sets(sets: DataFrame) -> DataFrame:
    """Return the low-perigee element sets with their decay rate (``sink``) in km per day.

    The rate is measured against the object's previous valid set, regardless of its altitude.
    """
    valid_df = sets.filter(
        "mean_motion > 0 AND eccentricity >= 0 AND eccentricity < 0.25"
    )
    valid_df = valid_df.filter("perigee_km >= 0")
    is_low = F.col("perigee_km") < WATCH_PERIGEE_KM
    decaying_df = lookup(
        valid_df,
        valid_df.filter(is_low).select("norad_cat_id").distinct(),
        "norad_cat_id",
    )
    gap_days = utc.elapsed("previous.epoch", "epoch", utc.DAY)
    return (
        with_previous(
            decaying_df, "norad_cat_id", "epoch", ("epoch", "semi_major_axis_km")
        )
        .filter(is_low)
        .withColumn(
            "sink",
            F.expr("previous.semi_major_axis_km - semi_major_axis_km") / gap_days,
        )
    )


def predict_days_left(sets: DataFrame, catalogue: DataFrame) -> EvaluationResult:
    """Predict days until re-entry for each low-altitude element set, scored by mean absolute error.

    The features are the set's altitude, drag terms and decay rate since the previous set. The
    latest catalogue is used only for labels.
    """
    days_left = F.datediff("decay_date", utc.day_of("epoch")).cast("long")
    features_df = materialized(
        low_altitude_sets(sets)
        .withColumn("headroom", F.expr("(perigee_km + apogee_km) / 2 - 100"))
        .transform(
            lookup,
            catalogue.select("norad_cat_id", "decay_date"),
            "norad_cat_id",
            "left",
        )
        .select(
            "norad_cat_id",
            "epoch",
            F.expr(_HOLDOUT_EXPR),
            F.when(days_left >= 0, days_left).alias("actual_days"),
            _build_feature_vector(
                "perigee_km",
                "headroom",
                "bstar",
                "mean_motion_dot",
                "sink",
                "try_divide(headroom, sink)",
                "try_divide(headroom, mean_motion_dot)",
            ),
        )
    )
    output_columns = ("norad_cat_id", "epoch", "held_out", "actual_days")
    train_df = features_df.filter("NOT held_out AND actual_days IS NOT NULL")
    # Integer day counts have low cardinality, so an exact median needs little memory.
    median_days = train_df.agg(F.median("actual_days")).first()[0]
    if median_days is None:
        return EvaluationResult(
            features_df.selectExpr(*output_columns, "double(NULL) AS predicted_days")
        )
    regressor = RandomForestRegressor(
        labelCol="actual_days",
        numTrees=20,
        maxDepth=6,
        featureSubsetStrategy="0.6",
        seed=_SEED,
    )
    predictions_df = regressor.fit(train_df).transform(features_df)
    predictions_df = predictions_df.selectExpr(
        *output_columns, "prediction AS predicted_days"
    )
    mae_df = predictions_df.filter("held_out").selectExpr(
        "avg(abs(actual_days - predicted_days))",
        f"avg(abs(actual_days - {median_days}d))",
    )
    return EvaluationResult(predictions_df, *mae_df.first())


def predict_object_types(catalogue: DataFrame) -> EvaluationResult:
    """Predict the type of each object in the latest catalogue from its size, orbit and launch date.

    Scored by accuracy against a majority-class baseline.
    """
    labels_sql = f"array({', '.join(map(repr, LABELS))})"
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    features_df = materialized(
        catalogue.select(
            "norad_cat_id",
            F.expr(_HOLDOUT_EXPR),
            F.expr(
                f"if(array_contains({labels_sql}, object_type), object_type, NULL) AS label"
            ),
            F.expr(f"array_position({labels_sql}, object_type) - 1d").alias(
                "class", metadata=label_metadata
            ),
            _build_feature_vector(
                "rcs_m2",
                "period_min",
                "inclination",
                "apogee_km",
                "perigee_km",
                "apogee_km - perigee_km",
                "unix_date(launch_date)",
            ),
        )
    )
    output_columns = ("norad_cat_id", "held_out", "label")
    train_df = features_df.filter("NOT held_out AND label IS NOT NULL")
    majority_label = train_df.agg(F.mode("label", deterministic=True)).first()[0]
    if majority_label is None:
        null_exprs = ("string(NULL) AS predicted_type", "double(NULL) AS confidence")
        return EvaluationResult(features_df.selectExpr(*output_columns, *null_exprs))
    classifier = RandomForestClassifier(
        labelCol="class", numTrees=20, maxDepth=7, seed=_SEED
    )
    predictions_df = (
        classifier.fit(train_df)
        .transform(features_df)
        .select(
            *output_columns,
            F.expr(f"{labels_sql}[int(prediction)] AS predicted_type"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    )
    accuracy_df = predictions_df.filter("held_out").selectExpr(
        "avg(int(label = predicted_type))", f"avg(int(label = '{majority_label}'))"
    )
    return EvaluationResult(predictions_df, *accuracy_df.first())


_CLUSTERING_FEATURES = {
    "size": "ln(mean_motion)",
    "shape": "eccentricity",
    "tilt": "inclination",
}


def _standardise_features(orbits: DataFrame) -> DataFrame:
    for name in ("mean_motion", "eccentricity", "inclination"):
        orbits = orbits.filter(~is_out_of_range(name, *ELEMENT_BOUNDS[name]))
    feature_exprs = (
        f"{expr} AS {feature}" for feature, expr in _CLUSTERING_FEATURES.items()
    )
    unscaled_df = materialized(orbits.selectExpr("norad_cat_id", *feature_exprs))
    build_stats_sql = (
        "struct(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), NULL))".format
    )
    feature_stats = zip(
        _CLUSTERING_FEATURES,
        unscaled_df.selectExpr(*map(build_stats_sql, _CLUSTERING_FEATURES)).first(),
        strict=True,
    )
    return unscaled_df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in feature_stats
        }
    )


def _centroid_distances_sql(centroids: list[list[float]]) -> str:
    """Build SQL for an array of the Euclidean distances from a point to each centroid."""
    squared_distances = (
        " + ".join(
            f"pow({feature} - ({coord!r}d), 2)"
            for feature, coord in zip(_CLUSTERING_FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"array({', '.join(f'sqrt({expr})' for expr in squared_distances)})"


def _fit_k_means(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return up to ``num_clusters`` centroids, fitted on deduplicated points weighted by count."""
    weighted_df = materialized(
        points.groupBy(*_CLUSTERING_FEATURES)
        .count()
        .select(_build_feature_vector(*_CLUSTERING_FEATURES), "count")
    )
    centroids = [
        point.features.toArray() for point in weighted_df.take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        k_means = KMeans(
            k=num_clusters, weightCol="count", maxIter=200, tol=1e-3, seed=_SEED
        )
        centroids = k_means.fit(weighted_df).clusterCenters()
    return [centroid.tolist() for centroid in centroids]


def _with_nearest_centroid(
    points: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    return points.selectExpr(
        "*",
        f"{_centroid_distances_sql(centroids)} AS gaps",
        "array_min(gaps) AS gap",
        "int(array_position(gaps, gap)) - 1 AS family",
    )


def cluster_orbit_families(orbits: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster orbits with k-means on standardised log mean motion, eccentricity and inclination.

    Expects one orbit per object and drops those with out-of-range elements. Returns fewer than
    ``num_clusters`` clusters only if there are fewer distinct orbits.
    """
    points = _standardise_features(orbits)
    centroids = _fit_k_means(points, num_clusters)
    if not centroids:
        return points.selectExpr("norad_cat_id", "0 AS family", "0d AS distance")
    cluster_mean = F.array(*map(F.avg, _CLUSTERING_FEATURES))
    farthest_point = F.max(F.array("gap", *_CLUSTERING_FEATURES))
    while True:
        by_cluster = _with_nearest_centroid(points, centroids).groupBy("family")
        cluster_stats = sorted(
            by_cluster.agg(
                cluster_mean.alias("mean"), farthest_point.alias("farthest")
            ).collect()
        )
        centroids = [centroids[row.family] for row in cluster_stats]
        # K-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        max_distance, *new_centroid = max(row.farthest for row in cluster_stats)
        if len(centroids) == num_clusters or max_distance == 0:
            break
        centroids.append(new_centroid)
    distance_expr = f"{_centroid_distances_sql([row.mean for row in cluster_stats])}[family] AS distance"
    return _with_nearest_centroid(points, centroids).selectExpr(
        "norad_cat_id", "family", distance_expr
    )
