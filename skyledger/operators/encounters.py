"""Find close approaches in a table of positions and velocities on a common time grid.

Motion is assumed to be linear within half a step of each grid time. An *encounter* is a step at
which two objects pass within the distance threshold. A pair's closest encounter is its *close
approach*, unless the pair is co-moving at any step, as docked vehicles are.

The search functions take raw states and filter them with :func:`filter_valid_states`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc, vectors
from skyledger.functions.vectors import POSITION, STATE, VELOCITY
from skyledger.operators import grid, twins
from skyledger.operators.frames import lookup, with_pushdown_barrier
from skyledger.session import materialized

PAIR_KEY = ("norad_a", "norad_b")
_PAIR_KEY_EXPRS = ("a.norad_cat_id AS norad_a", "b.norad_cat_id AS norad_b")

# Worst case: two objects approaching head-on, each just under escape velocity.
MAX_CLOSING_KMS = 22.0


@dataclass(frozen=True)
class Screening:
    """Time step, miss distance threshold and co-moving speed threshold used for screening."""

    step_s: float = 20.0
    threshold_km: float = 5.0
    co_moving_kms: float = 0.01

    def __post_init__(self) -> None:
        if min(self.step_s, self.threshold_km, self.co_moving_kms) <= 0:
            raise ValueError(
                "the step, the threshold and the co-moving speed must be positive"
            )

    @property
    def search_km(self) -> float:
        """Maximum separation at a grid time that still allows an encounter within half a step."""
        return self.threshold_km + MAX_CLOSING_KMS * self.step_s / 2

    @property
    def shell_km(self) -> float:
        """Thickness of the altitude shells used to bucket objects before pairwise comparison."""
        return 20.0 + 4 * self.threshold_km


def find_first_failures(states: DataFrame) -> DataFrame:
    """Return the first step with an error as ``cutoff``, for each object that reports one."""
    return (
        states.filter("error != 0")
        .groupBy("norad_cat_id")
        .agg(F.min("step").alias("cutoff"))
    )


def filter_valid_states(
    states: DataFrame, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated finite states before each object's cutoff, by default its first error."""
    return (
        states.filter(vectors.all_finite(STATE))
        .dropDuplicates(["norad_cat_id", "step"])
        .join(
            find_first_failures(states) if cutoffs is None else cutoffs,
            "norad_cat_id",
            "left",
        )
        .filter("cutoff IS NULL OR step < cutoff")
        .drop("error", "cutoff")
    )


def summarise_tracked_objects(states: DataFrame) -> DataFrame:
    """Materialize one summary row per object.

    Objects with identical trajectories are grouped by a checksum of their distinct states and by
    their exact trajectory bounds. ``leader`` is the group's representative and ``twins`` its size.
    ``failed_at`` is the first step with an error, and ``flew`` is true if any state is valid.
    """
    row_hash = F.xxhash64("step", "ts", "error", *(F.isnull(name) for name in STATE))
    row_hash = F.xxhash64(row_hash, *STATE)
    is_finite = vectors.all_finite(STATE)
    deduplicated_df = states.dropDuplicates(["norad_cat_id", "step"])
    objects = deduplicated_df.groupBy("norad_cat_id").agg(
        F.min("ts").alias("first_ts"),
        F.min(F.when(is_finite, F.col("step"))).alias("first_finite"),
        F.min(F.when(F.col("error") != 0, F.col("step"))).alias("failed_at"),
        F.sum(F.shiftright(row_hash, 32)).alias("high_sum"),
        F.sum(row_hash.bitwiseAND(2**32 - 1)).alias("low_sum"),
        F.min("x").alias("least_x"),
        F.max("x").alias("greatest_x"),
    )
    return materialized(
        twins.with_representative(objects, objects.columns[1:]).selectExpr(
            "norad_cat_id",
            "leader",
            "twins",
            "first_ts",
            "failed_at",
            "failed_at IS NOT NULL AS skipped",
            "coalesce(first_finite < failed_at, first_finite IS NOT NULL) AS flew",
        )
    )


def representative_cutoffs(objects: DataFrame) -> DataFrame:
    """Return cutoffs that keep only representative ``objects``, each until its first error."""
    cutoff_expr = f"if(norad_cat_id = leader, failed_at, {-(2**63)}L) AS cutoff"
    return objects.selectExpr("norad_cat_id", cutoff_expr).filter("cutoff IS NOT NULL")


def _join_neighbours(
    states: DataFrame, cutoffs: DataFrame | None, spans: list[grid.Span]
) -> DataFrame:
    spatial_grid = grid.Grid("norad_cat_id", "step", spans)
    skewed_cells = spatial_grid.crowded_cells(states.filter(vectors.all_finite(STATE)))
    return spatial_grid.neighbours(filter_valid_states(states, cutoffs), skewed_cells)


def _join_within_radius(
    states: DataFrame, cutoffs: DataFrame | None, radius_km: float
) -> DataFrame:
    """Self-join states within ``radius_km`` per step as ``a`` and ``b``, adding ``distance_km``."""
    cell_km = max(3 * radius_km, 200.0)
    spans = [grid.linear_span(F.col(axis), radius_km / 2, cell_km) for axis in POSITION]
    return (
        _join_neighbours(states, cutoffs, spans)
        .withColumn("distance_km", vectors.length(vectors.offset("a", "b", POSITION)))
        .filter(F.col("distance_km") <= radius_km)
    )


def _is_co_moving(screening: Screening) -> Column:
    relative_speed = vectors.length(vectors.offset("a", "b", VELOCITY))
    return (F.col("distance_km") < screening.threshold_km) & (
        relative_speed < screening.co_moving_kms
    )


def proximity_pairs(
    states: DataFrame, radius_km: float = Screening().search_km
) -> DataFrame:
    """Return all pairs at most ``radius_km`` apart at each step."""
    return _join_within_radius(states, None, radius_km).selectExpr(
        "a.step", *_PAIR_KEY_EXPRS, "distance_km"
    )


def near_steps(
    states: DataFrame,
    screening: Screening = Screening(),
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Return each step and pair within the search radius, with a ``co_moving`` flag."""
    nearby_df = _join_within_radius(states, cutoffs, screening.search_km)
    return nearby_df.withColumn("co_moving", _is_co_moving(screening)).selectExpr(
        "a.step", *_PAIR_KEY_EXPRS, "co_moving"
    )


def co_moving_pairs(
    states: DataFrame,
    screening: Screening = Screening(),
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Return pairs that are below both the distance and relative speed thresholds at some step."""
    return (
        _join_within_radius(states, cutoffs, screening.threshold_km)
        .filter(_is_co_moving(screening))
        .groupBy(*map(F.expr, _PAIR_KEY_EXPRS))
        .agg(
            F.count("*").alias("slow_steps"),
            F.min("a.step").alias("first_step"),
            F.max("a.step").alias("last_step"),
            F.min("distance_km").alias("min_distance_km"),
        )
    )


def refine_encounters(
    candidates_df: DataFrame, screening: Screening = Screening()
) -> DataFrame:
    """Compute each candidate's closest approach and keep those within the threshold.

    Input rows hold the pair key, a ``step``, and the timestamped states ``a`` and ``b``.
    ``tca`` is computed from ``a.ts`` and ``tca_b`` from ``b.ts``, in case the timestamps differ.
    """
    relative_position, relative_velocity = (
        vectors.offset("a", "b", names) for names in (POSITION, VELOCITY)
    )
    half_step = screening.step_s / 2
    relative_speed = vectors.length(relative_velocity)
    tca_offset_s = vectors.time_of_closest_approach(
        relative_position, relative_velocity, -half_step, half_step
    )
    with_offset_df = with_pushdown_barrier(
        candidates_df.filter(vectors.length(relative_position) <= screening.search_km),
        relative_speed_kms=relative_speed,
        wait_s=F.when(relative_speed < screening.co_moving_kms, 0.0).otherwise(
            tca_offset_s
        ),
    )
    return with_offset_df.select(
        "step",
        *PAIR_KEY,
        utc.add_seconds("a.ts", F.col("wait_s")).alias("tca"),
        utc.add_seconds("b.ts", F.col("wait_s")).alias("tca_b"),
        vectors.length(
            vectors.extrapolate_position(
                relative_position, relative_velocity, F.col("wait_s")
            )
        ).alias("miss_km"),
        "relative_speed_kms",
        (F.col("relative_speed_kms") < screening.co_moving_kms).alias("co_moving"),
    ).filter(F.col("miss_km") < screening.threshold_km)


def _swept_spans(screening: Screening) -> list[grid.Span]:
    """Return the cell and shell spans of a state's path over a step, padded by half the threshold.

    The extent is capped at the search radius, which bounds candidates at any reported speed.
    """
    position = vectors.vector(POSITION)
    velocity = vectors.vector(VELOCITY)
    half_step = screening.step_s / 2
    margin = screening.threshold_km / 2
    bounding_box = [
        grid.linear_span(
            coordinate,
            F.least(F.abs(axis_velocity) * half_step, F.lit(screening.search_km))
            + margin,
            5 * screening.search_km,
        )
        for coordinate, axis_velocity in zip(position, velocity, strict=True)
    ]
    radius_squared = vectors.dot(position, position)
    radial_term = F.abs(vectors.dot(position, velocity)) * half_step
    min_radius = F.try_divide(radius_squared - radial_term, F.sqrt(radius_squared))
    max_radius = F.sqrt(
        radius_squared
        + 2 * radial_term
        + vectors.dot(velocity, velocity) * half_step**2
    )
    return [
        *bounding_box,
        grid.shell_span(min_radius - margin, max_radius + margin, screening.shell_km),
    ]


def encounters(
    states: DataFrame,
    screening: Screening = Screening(),
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per step and pair that passes within the threshold."""
    candidates_df = _join_neighbours(states, cutoffs, _swept_spans(screening)).select(
        "a.step",
        *map(F.expr, _PAIR_KEY_EXPRS),
        *(
            F.struct([f"{side}.{name}" for name in ("ts", *STATE)]).alias(side)
            for side in "ab"
        ),
    )
    # Reference ts on both sides so column pruning keeps them identical and the shuffle is reused.
    return refine_encounters(
        candidates_df.filter("a.ts IS NOT NULL OR b.ts IS NOT NULL"), screening
    )


def closest_per_pair(encounters_df: DataFrame) -> DataFrame:
    """Return each pair's closest encounter, the earliest on ties, and whether any was co-moving.

    The output has the same columns as the input, so it can be merged with new encounters.
    """
    return (
        encounters_df.groupBy(*PAIR_KEY)
        .agg(
            F.expr(
                "min(struct(miss_km, step, tca, tca_b, relative_speed_kms)) AS closest"
            ),
            F.expr("bool_or(co_moving) AS co_moving"),
        )
        .selectExpr(*PAIR_KEY, "closest.*", "co_moving")
    )


def close_approaches(pairs: DataFrame) -> DataFrame:
    """Filter out co-moving pairs and round miss distance to 1 m and relative speed to 1 m/s."""
    return pairs.filter("NOT co_moving").selectExpr(
        *PAIR_KEY,
        "tca",
        "round(miss_km, 3) AS miss_km",
        "round(relative_speed_kms, 3) AS relative_speed_kms",
    )


def enrich_approaches(approaches: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the name, type and owner of both objects, or nulls for uncatalogued objects."""
    output_columns = ["screened_at", "tca", "miss_km", "relative_speed_kms"]
    for side in "ab":
        side_columns = [
            f"{prefix}_{side}" for prefix in ("norad", "object", "type", "owner")
        ]
        lookup_df = objects.selectExpr(
            "norad_cat_id", "object_name", "object_type", "owner"
        )
        approaches = lookup(
            approaches, lookup_df.toDF(*side_columns), side_columns[0], "left"
        )
        output_columns += side_columns
    return approaches.selectExpr(*output_columns)


def count_by_owner_pair(enriched_df: DataFrame) -> DataFrame:
    """Count close approaches per unordered pair of owners."""
    owner_args = "coalesce(owner_a, 'UNKNOWN'), coalesce(owner_b, 'UNKNOWN')"
    return (
        enriched_df.selectExpr(
            f"least({owner_args}) AS owner_1",
            f"greatest({owner_args}) AS owner_2",
            "'DEB' IN (type_a, type_b) AS has_debris",
            "miss_km",
            "posexplode(array(norad_a, norad_b)) AS (side, norad_cat_id)",
        )
        .groupBy("owner_1", "owner_2")
        .agg(
            F.expr("count_if(side = 0) AS approaches"),
            F.expr("count_if(side = 0 AND has_debris) AS with_debris"),
            F.expr("count(DISTINCT norad_cat_id) AS objects"),
            F.expr("min(miss_km) AS closest_km"),
        )
    )
