"""Compare sketch-based estimates with exact results."""

import math

import pytest

from skyledger.operators import tracking
from skyledger.queries import tracking as queries
from tests.compare import query_duckdb, records

DATED_SNAPSHOTS_SQL = "SELECT *, snapshot_at::DATE AS snapshot_date FROM gp_snapshots"


def index_by_group_and_day(rows):
    return {(row.pop("source_group"), row.pop("snapshot_date")): row for row in rows}


def test_distinct_counts_are_exact_at_low_cardinality(spark, sample_tables):
    exact = query_duckdb(
        sample_tables,
        f"""
        SELECT source_group, day AS snapshot_date,
               count(*) FILTER (seen = day) AS row_count,
               count(DISTINCT norad_cat_id) FILTER (seen = day) AS objects,
               count(DISTINCT (norad_cat_id, epoch)) FILTER (seen = day) AS element_sets,
               count(DISTINCT norad_cat_id) AS objects_7d,
               count(DISTINCT (norad_cat_id, epoch)) AS element_sets_7d
        FROM (SELECT DISTINCT source_group, snapshot_date AS day FROM ({DATED_SNAPSHOTS_SQL}))
        JOIN (SELECT * RENAME (snapshot_date AS seen) FROM ({DATED_SNAPSHOTS_SQL})) USING (source_group)
        WHERE seen BETWEEN day - 6 AND day GROUP BY ALL
        """,
    )
    estimates = records(queries.approx_distinct_tracking(spark, sample_tables))
    assert index_by_group_and_day(estimates) == index_by_group_and_day(exact)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    snapshots = spark.range(600_000).selectExpr(
        "'active' AS source_group",
        "id div 2 + id % 2 * 100000 AS norad_cat_id",
        "timestamp_seconds(id % 2 * 86400) AS snapshot_at",
        "snapshot_at AS epoch",
    )
    sketches = tracking.build_daily_sketches(snapshots)
    assert sketches.selectExpr("max(length(objects))").first()[0] < 140_000
    latest = records(
        tracking.estimate_distinct_counts(sketches).orderBy("snapshot_date")
    )[-1]
    assert list(latest.values())[2:] == pytest.approx(
        [3e5, 3e5, 3e5, 4e5, 6e5], rel=0.03
    )


def test_age_quantile_rank_error_is_within_half_a_percent(spark, large_tables):
    exact = index_by_group_and_day(
        query_duckdb(
            large_tables,
            f"""SELECT source_group, snapshot_date,
                       list_sort(list((epoch_us(snapshot_at) - epoch_us(epoch)) / 3600e6)) AS ages
                FROM ({DATED_SNAPSHOTS_SQL}) GROUP BY ALL""",
        )
    )
    estimates = index_by_group_and_day(
        records(queries.approx_element_age_quantiles(spark, large_tables))
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        ages = exact[key]["ages"]
        assert (row["row_count"], row["max_age_hours"]) == (len(ages), ages[-1])
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(ages)), 1)
            max_rank = min(math.ceil((percentile + 0.5) / 100 * len(ages)), len(ages))
            assert (
                ages[min_rank - 1] <= row[f"p{percentile}_hours"] <= ages[max_rank - 1]
            )
