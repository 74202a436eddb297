"""Warehouse table names, as analysts use them in SQL."""

# Loaded incrementally from new snapshots.
ELEMENT_SETS = "fct_element_sets"
LATEST_CATALOGUE = "stg_satcat_latest"
CATALOGUE_CHANGES = "stg_satcat_changes"
POPULATION = "mart_orbit_population"
LOADED_TABLES = (ELEMENT_SETS, LATEST_CATALOGUE, CATALOGUE_CHANGES, POPULATION)

# Rebuilt from the loaded tables whenever they change.
HISTORY = "dim_object_history"
OBJECTS = "dim_object"
ORBIT_CHANGES = "fct_orbit_changes"
REENTRIES = "fct_reentries"
REENTRY_WATCH = "mart_reentry_watch"
LAUNCHES = "mart_launches_by_year"
OWNERS = "mart_owners_in_orbit"
DERIVED_TABLES = (
    HISTORY,
    OBJECTS,
    ORBIT_CHANGES,
    REENTRIES,
    REENTRY_WATCH,
    LAUNCHES,
    OWNERS,
)

# Overwritten by each screening run: the raw pairs, and the pairs with both objects' details.
APPROACHES = "close_approaches"
NAMED_APPROACHES = "mart_close_approaches"

CHECK_RESULTS = "check_results"

TABLES = (*LOADED_TABLES, *DERIVED_TABLES, NAMED_APPROACHES)

# The columns that uniquely identify a row in each table.
PRIMARY_KEYS = {
    ELEMENT_SETS: ("norad_cat_id", "epoch"),
    LATEST_CATALOGUE: ("norad_cat_id",),
    CATALOGUE_CHANGES: ("norad_cat_id", "snapshot_date"),
    POPULATION: ("snapshot_date", "object_type", "orbit_regime"),
    HISTORY: ("norad_cat_id", "version"),
    OBJECTS: ("norad_cat_id",),
    ORBIT_CHANGES: ("norad_cat_id", "epoch"),
    REENTRIES: ("norad_cat_id",),
    REENTRY_WATCH: ("norad_cat_id",),
    LAUNCHES: ("launch_year",),
    OWNERS: ("owner",),
    APPROACHES: ("norad_a", "norad_b"),
    NAMED_APPROACHES: ("norad_a", "norad_b"),
}
