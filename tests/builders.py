"""Builders for test rows and payloads. All objects, owners and URLs are synthetic."""

import csv
import io
import json
import math
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas

START = datetime(2026, 3, 1, tzinfo=UTC)

CSV_HEADER = (
    "OBJECT_NAME,OBJECT_ID,NORAD_CAT_ID,OBJECT_TYPE,OPS_STATUS_CODE,OWNER,LAUNCH_DATE,LAUNCH_SITE,"
    "DECAY_DATE,PERIOD,INCLINATION,APOGEE,PERIGEE,RCS,DATA_STATUS_CODE,ORBIT_CENTER,ORBIT_TYPE"
)
NOT_MODIFIED_BODY = b"GP data has not updated since your last successful download."

INPUT_TABLES = {
    "gp_snapshots": schemas.ELEMENT_SNAPSHOTS,
    "satcat_snapshots": schemas.CATALOGUE_SNAPSHOTS,
    "download_responses": schemas.RESPONSES,
    "state_vectors": schemas.STATE_VECTORS,
    "snapshot_files": schemas.SNAPSHOT_FILES,
}


def at(days=0.0, **kwargs):
    return START + timedelta(days=days, **kwargs)


def day(number):
    return at(number).date()


def mean_motion_at_altitude(height_km):
    """Return mean motion (rev/day) for a semi-major axis of equatorial radius + ``height_km``."""
    return math.sqrt(398600.4418 / (6378.137 + height_km) ** 3) * 86400 / math.tau


def element(norad, epoch=START, seen=None, height_km=550.0, **values):
    return {
        "norad_cat_id": norad,
        "object_name": f"OBJECT {norad}",
        "object_id": "2020-001A",
        "epoch": epoch,
        "mean_motion": mean_motion_at_altitude(height_km),
        "eccentricity": 0.0001,
        "inclination": 53.0,
        "ra_of_asc_node": 0.0,
        "arg_of_pericenter": 0.0,
        "mean_anomaly": 0.0,
        "ephemeris_type": 0,
        "classification_type": "U",
        "element_set_no": 999,
        "rev_at_epoch": 1,
        "bstar": 0.0,
        "mean_motion_dot": 0.0,
        "mean_motion_ddot": 0.0,
        "source_group": "active",
        "snapshot_at": seen or epoch,
    } | values


def listing(norad, seen=START, **values):
    return {
        "object_name": f"OBJECT {norad}",
        "object_id": "2020-001A",
        "norad_cat_id": norad,
        "object_type": "PAY",
        "ops_status_code": "+",
        "owner": "AAA",
        "launch_date": date(2020, 1, 15),
        "launch_site": "SITE",
        "decay_date": None,
        "period_min": 95.6,
        "inclination": 53.0,
        "apogee_km": 552.0,
        "perigee_km": 548.0,
        "rcs_m2": 2.5,
        "data_status_code": None,
        "orbit_center": "EA",
        "orbit_type": "ORB",
        "snapshot_at": seen,
    } | values


def state(
    norad, step=0, position=(7000.0, 0.0, 0.0), velocity=(0.0, 7.5, 0.0), error=0
):
    values = (norad, step, at(seconds=20 * step), *position, *velocity, error)
    return dict(zip(schemas.STATE_VECTORS.names, values, strict=True))


def response(content, name="active", fetched=START, source="gp", status=200):
    values = (source, name, fetched, f"https://example.org/{name}", status, content)
    return dict(zip(schemas.RESPONSES.names, values, strict=True))


def json_record(row, **overrides):
    record = {name.upper(): row[name] for name in schemas.ELEMENTS.names}
    return record | {"EPOCH": row["epoch"].replace(tzinfo=None).isoformat()} | overrides


def json_payload(*rows):
    return json.dumps([json_record(row) for row in rows]).encode()


def csv_payload(*rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(list(row.values())[:-1] for row in rows)
    return f"{CSV_HEADER}\r\n{buffer.getvalue()}".encode()


def _create_dataframe(spark, schema, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def element_table(spark, rows):
    return _create_dataframe(spark, schemas.ELEMENT_SNAPSHOTS, rows)


def catalogue_table(spark, rows):
    return _create_dataframe(spark, schemas.CATALOGUE_SNAPSHOTS, rows)


def state_table(spark, rows):
    return _create_dataframe(spark, schemas.STATE_VECTORS, rows)


def response_table(spark, rows):
    return _create_dataframe(spark, schemas.RESPONSES, rows)


def write_rows(path, schema, rows):
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(folder, **rows):
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name, schema in INPUT_TABLES.items():
        write_rows(folder / f"{name}.parquet", schema, rows.get(name, []))
    return str(folder)
