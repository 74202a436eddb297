"""Queries that build, refresh, validate, publish and export a warehouse in a new directory."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import names
from skyledger.operators.frames import (
    union_with_label,
    get_max_timestamp,
    create_small_dataframe,
)
from skyledger.plans import build, checks, export, publish, refresh
from skyledger.plans.incremental import filter_through_day
from skyledger.queries import approaches, decay, manoeuvres, objects, orbits, quality
from skyledger.queries.maintenance import weekly_run_days
from skyledger.session import run_concurrently, new_work_dir
from skyledger.sources import documents, run_reports, tables
from skyledger.sources.lake import Lake
from skyledger.sources.locations import Location
from skyledger.sources.warehouse import Warehouse


def _build_warehouse(spark: SparkSession, folder: str) -> str:
    """Build a new warehouse with all twelve tables and return its path."""
    path = new_work_dir(spark, "warehouse")
    refresh.build_from_tables(spark, folder, path).commit()
    return path


def warehouse_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and validate all twelve tables from all snapshots, and return their sizes."""
    version = refresh.rebuild(spark, folder, new_work_dir(spark, "warehouse"))
    return build.table_sizes({name: version[name] for name in names.TABLES})


TABLES_SQL = {
    names.ELEMENT_SETS: orbits.ELEMENT_SETS_SQL,
    names.LATEST_CATALOGUE: objects.LATEST_CATALOGUE_SQL,
    names.CATALOGUE_CHANGES: objects.CATALOGUE_CHANGES_SQL,
    names.POPULATION: objects.ORBIT_POPULATION_SQL,
    names.HISTORY: objects.OBJECT_HISTORY_SQL,
    names.OBJECTS: objects.CURRENT_OBJECTS_SQL,
    names.ORBIT_CHANGES: manoeuvres.ORBIT_CHANGES_SQL,
    names.REENTRIES: decay.REENTRIES_SQL,
    names.REENTRY_WATCH: decay.REENTRY_WATCH_SQL,
    names.LAUNCHES: objects.LAUNCHES_BY_YEAR_SQL,
    names.OWNERS: objects.OWNERS_IN_ORBIT_SQL,
    names.NAMED_APPROACHES: approaches.NAMED_CLOSE_APPROACHES_SQL,
}
_ALL_TABLES = ", ".join(
    f"{name} AS ({table_sql})" for name, table_sql in TABLES_SQL.items()
)
_WITHOUT_IDS = (names.POPULATION, names.LAUNCHES, names.OWNERS, names.NAMED_APPROACHES)

TABLE_SIZES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           {"NULL" if name in _WITHOUT_IDS else "count(DISTINCT norad_cat_id)"} AS objects
    FROM ({table_sql})
    """ for name, table_sql in TABLES_SQL.items())


def warehouse_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run weekly incremental refreshes and return the table sizes after each run."""
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    run_dates = weekly_run_days(snapshots[1])
    sizes = {}
    for run, run_date in enumerate(run_dates, start=1):
        inputs = [
            filter_through_day(df, run_date) if run_date < run_dates[-1] else df
            for df in snapshots
        ]
        with warehouse.transaction() as txn:
            build.update_tables(txn, *inputs, run_date)
        sizes[run] = build.table_sizes(txn)
    return union_with_label("run", sizes).drop("objects")


TABLE_SIZES_PER_RUN_SQL = " UNION ALL ".join(
    f"""(
    WITH clock AS (SELECT {objects.TODAY_SQL} - {days_ago} AS today),
    elements AS (FROM gp_snapshots SEMI JOIN clock
                 ON {days_ago} = 0 OR (snapshot_at AT TIME ZONE 'UTC')::DATE <= today),
    catalogue AS (FROM satcat_snapshots SEMI JOIN clock
                  ON (snapshot_at AT TIME ZONE 'UTC')::DATE <= today)
    SELECT {run} AS run, '{name}' AS table_name, count(*) AS row_count
    FROM (WITH gp_snapshots AS (FROM elements), satcat_snapshots AS (FROM catalogue)
          FROM ({TABLES_SQL[name].replace(objects.TODAY_SQL, "(FROM clock)")}))
    )"""
    for run, days_ago in enumerate((14, 7, 0, 0), start=1)
    for name in names.LOADED_TABLES + names.DERIVED_TABLES
)


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled refresh on the snapshots and new responses, and return the table sizes."""
    lake = Lake(spark, new_work_dir(spark, "lake"))
    lake.add_snapshots(
        tables.read_element_snapshots(spark, folder),
        tables.read_catalogue_snapshots(spark, folder),
    )
    version = refresh.refresh(
        spark, lake.root.path, tables.download_responses(spark, folder)
    ).version
    output_tables = {name: version[name] for name in (*names.TABLES, names.APPROACHES)}
    output_tables.update(
        bronze_gp=lake.elements.read(), bronze_satcat=lake.catalogue.read()
    )
    return build.table_sizes(output_tables).drop("objects")


def quality_report(
    spark: SparkSession, folder: str, report_to: str | None = None
) -> DataFrame:
    """Build the warehouse and run all 26 data quality checks on it and on the snapshots.

    The overall ``passed`` flag and failure count are written to the new directory ``report_to``.
    """
    txn = refresh.build_from_tables(spark, folder, new_work_dir(spark, "warehouse"))
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    report = checks.check_warehouse(txn, *snapshots)
    summary = report.selectExpr(
        "bool_and(passed) AS passed", "count_if(NOT passed) AS failures"
    )
    run_reports.deliver("warehouse checks", summary, report_to)
    return report


QUALITY_REPORT_SQL = f"""
WITH {_ALL_TABLES},
checks (check_kind, target, violations) AS (VALUES
    ('unique', 'fct_element_sets',
     (SELECT count(*) - count(DISTINCT (norad_cat_id, epoch)) FROM fct_element_sets)),
    ('unique', 'stg_satcat_latest',
     (SELECT count(*) - count(DISTINCT norad_cat_id) FROM stg_satcat_latest)),
    ('unique', 'stg_satcat_changes',
     (SELECT count(*) - count(DISTINCT (norad_cat_id, snapshot_date)) FROM stg_satcat_changes)),
    ('unique', 'dim_object', (SELECT count(*) - count(DISTINCT norad_cat_id) FROM dim_object)),
    ('unique', 'dim_object_history',
     (SELECT count(*) - count(DISTINCT (norad_cat_id, version)) FROM dim_object_history)),
    ('unique', 'dim_object_history.valid_from',
     (SELECT count(*) - count(DISTINCT (norad_cat_id, valid_from)) FROM dim_object_history)),
    ('unique', 'mart_orbit_population',
     (SELECT count(*) - count(DISTINCT (snapshot_date, object_type, orbit_regime))
      FROM mart_orbit_population)),
    ('not_null', 'fct_element_sets.norad_cat_id',
     (SELECT count(*) FROM fct_element_sets WHERE norad_cat_id IS NULL)),
    ('not_null', 'fct_element_sets.epoch',
     (SELECT count(*) FROM fct_element_sets WHERE epoch IS NULL)),
    ('not_null', 'stg_satcat_latest.norad_cat_id',
     (SELECT count(*) FROM stg_satcat_latest WHERE norad_cat_id IS NULL)),
    ('not_null', 'dim_object.norad_cat_id',
     (SELECT count(*) FROM dim_object WHERE norad_cat_id IS NULL)),
    ('not_null', 'dim_object_history.valid_from',
     (SELECT count(*) FROM dim_object_history WHERE valid_from IS NULL)),
    ('not_null', 'fct_orbit_changes.change_type',
     (SELECT count(*) FROM fct_orbit_changes WHERE change_type IS NULL)),
    ('range', 'fct_element_sets.eccentricity',
     (SELECT count(*) FROM fct_element_sets WHERE eccentricity NOT BETWEEN 0 AND 0.9999)),
    ('range', 'fct_element_sets.inclination',
     (SELECT count(*) FROM fct_element_sets WHERE inclination NOT BETWEEN 0 AND 180)),
    ('range', 'fct_element_sets.mean_motion',
     (SELECT count(*) FROM fct_element_sets WHERE mean_motion NOT BETWEEN 0.05 AND 17.5)),
    ('range', 'fct_element_sets.perigee_km',
     (SELECT count(*) FROM fct_element_sets WHERE perigee_km NOT BETWEEN -200 AND 500000)),
    ('range', 'mart_close_approaches.miss_km',
     (SELECT count(*) FROM mart_close_approaches WHERE miss_km NOT BETWEEN 0 AND 50)),
    ('range', 'mart_close_approaches.relative_speed_kms',
     (SELECT count(*) FROM mart_close_approaches WHERE relative_speed_kms NOT BETWEEN 0 AND 22)),
    ('accepted', 'stg_satcat_latest.object_type',
     (SELECT count(*) FROM stg_satcat_latest
      WHERE object_type NOT IN ('PAY', 'R/B', 'DEB', 'UNK'))),
    ('accepted', 'dim_object.orbit_regime',
     (SELECT count(*) FROM dim_object
      WHERE orbit_regime NOT IN ('LEO', 'MEO', 'GEO', 'HEO', 'OTHER'))),
    ('accepted', 'fct_orbit_changes.change_type',
     (SELECT count(*) FROM fct_orbit_changes
      WHERE change_type NOT IN ('raise', 'lower', 'plane_change'))),
    ('contiguous', 'dim_object_history',
     (SELECT count(*) FROM dim_object_history AS a JOIN dim_object_history AS b USING (norad_cat_id)
      WHERE b.version = a.version + 1 AND a.valid_to IS DISTINCT FROM b.valid_from)),
    ('inverted', 'fct_element_sets',
     (SELECT count(*) FROM fct_element_sets WHERE perigee_km > apogee_km + 0.001)),
    ('complete', 'satcat_snapshots',
     (SELECT 1 - count(*) FROM ({quality.CATALOGUE_COMPLETENESS_SQL}) WHERE is_latest AND passed)),
    ('stable', 'gp_snapshots',
     (SELECT count(*) FROM ({quality.GROUP_COUNT_STABILITY_SQL})
      WHERE source_group = 'active' AND is_latest AND NOT passed))
)
SELECT *, if(check_kind = 'stable', 'warn', 'error') AS severity, violations = 0 AS passed
FROM checks
"""


def gated_publish(
    spark: SparkSession, folder: str, min_catalogue_rows: int = 1
) -> DataFrame:
    """Try to publish every five days and return each run's check results and current version."""
    elements = tables.read_element_snapshots(spark, folder)
    catalogue = tables.read_catalogue_snapshots(spark, folder)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    latest_date = get_max_timestamp(elements).date()
    runs = []
    for run_date in (
        latest_date - timedelta(days=days_ago) for days_ago in (15, 10, 5, 0)
    ):
        inputs = filter_through_day(elements, run_date), filter_through_day(
            catalogue, run_date
        )
        check_results = publish.publish_if_valid(
            warehouse, *inputs, run_date, min_catalogue_rows
        )
        published_date = warehouse.current().state.get("run_date")
        published_date = published_date and date.fromisoformat(published_date)
        runs.append(
            (
                run_date,
                *astuple(check_results),
                published_date == run_date,
                published_date,
            )
        )
    return create_small_dataframe(
        spark,
        runs,
        "run_date date, bad_sets long, bad_types long, catalogue_rows long, "
        "active_stable boolean, published boolean, current_version date",
    )


PUBLICATION_ATTEMPTS_SQL = f"""
WITH runs AS (
    SELECT coalesce((max(snapshot_at) AT TIME ZONE 'UTC')::DATE, DATE '1970-01-01')
           - unnest([15, 10, 5, 0]) AS run_date
    FROM gp_snapshots
),
found AS (
    SELECT run_date,
        (SELECT count(*) FROM ({orbits.ELEMENT_SETS_SQL})
         WHERE first_seen_at < until AND (perigee_km > apogee_km + 0.001 OR (norad_cat_id, epoch)
             IN (SELECT (norad_cat_id, epoch) FROM ({quality.RANGE_VIOLATIONS_SQL})))) AS bad_sets,
        (SELECT count(*) FROM (SELECT arg_max_null(object_type, snapshot_at) AS newest
                               FROM satcat_snapshots WHERE snapshot_at < until
                               GROUP BY norad_cat_id)
         WHERE newest NOT IN ('PAY', 'R/B', 'DEB', 'UNK')) AS bad_types,
        coalesce((SELECT count(*) FROM satcat_snapshots WHERE snapshot_at < until
                  GROUP BY snapshot_at ORDER BY snapshot_at DESC LIMIT 1), 0) AS catalogue_rows,
        (SELECT arg_max(passed, snapshot_at) FROM ({quality.GROUP_COUNT_STABILITY_SQL})
         WHERE source_group = 'active' AND snapshot_at < until) IS NOT FALSE AS active_stable
    FROM (SELECT *, (run_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS until FROM runs)
)
SELECT *, bad_sets = 0 AND bad_types = 0 AND active_stable AND catalogue_rows >= 1 AS published,
       max(run_date) FILTER (published) OVER (ORDER BY run_date) AS current_version
FROM found
"""


def export_orbits_document(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``orbits.json`` from a new warehouse, and read it back as one row per value."""
    warehouse_path = new_work_dir(spark, "warehouse")
    output_dir = new_work_dir(spark, "site")
    table_builders = {
        names.ELEMENT_SETS: orbits.element_sets,
        names.OBJECTS: objects.current_objects,
        names.NAMED_APPROACHES: approaches.named_close_approaches,
    }
    with Warehouse(spark, warehouse_path).transaction() as txn:

        def write_table(name: str) -> None:
            txn.replace(name, table_builders[name](spark, folder))

        run_concurrently(
            spark, *(partial(write_table, name) for name in table_builders)
        )
    export.export_orbits(spark, warehouse_path, output_dir)
    orbits_file = Location(spark, output_dir) / export.ORBITS_FILE
    return documents.read_table_document(orbits_file, export.FEED_JSON_KEY)


def export_stats_document(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``stats.json`` from a new warehouse, and read it back as one row per value."""
    warehouse_path = _build_warehouse(spark, folder)
    output_dir = new_work_dir(spark, "site")
    export.export_stats(spark, warehouse_path, output_dir)
    return documents.read_document(Location(spark, output_dir) / export.STATS_FILE)


# Example ad hoc query, valid in both Spark SQL and DuckDB: per owner, count the in-orbit
# objects that manoeuvre and those with an upcoming close approach.
FLEET_ACTIVITY = """
WITH moves AS (
    SELECT norad_cat_id, count(*) AS manoeuvres FROM fct_orbit_changes GROUP BY norad_cat_id
),
passes AS (
    SELECT norad_cat_id, min(miss_km) AS miss_km
    FROM (SELECT norad_a AS norad_cat_id, miss_km FROM mart_close_approaches
          UNION ALL SELECT norad_b, miss_km FROM mart_close_approaches) AS sides
    GROUP BY norad_cat_id
)
SELECT owner,
       count(*) AS in_orbit,
       count(manoeuvres) AS manoeuvring,
       CAST(coalesce(sum(manoeuvres), 0) AS BIGINT) AS manoeuvres,
       count(miss_km) AS at_risk,
       min(miss_km) AS closest_km
FROM dim_object LEFT JOIN moves USING (norad_cat_id) LEFT JOIN passes USING (norad_cat_id)
WHERE is_in_orbit
GROUP BY owner
"""


def adhoc_warehouse_sql(
    spark: SparkSession, folder: str, statement: str = FLEET_ACTIVITY
) -> DataFrame:
    """Publish a warehouse, reopen it by path, and run a SQL statement against its tables."""
    return Warehouse(spark, _build_warehouse(spark, folder)).current().sql(statement)


FLEET_ACTIVITY_SQL = f"WITH {_ALL_TABLES} SELECT * FROM ({FLEET_ACTIVITY})"
