"""Explicit input schemas. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# One element set from the source, with the fields of an Orbit Mean-Elements Message (OMM).
ELEMENTS = _build_schema(
    norad_cat_id=LongType(),
    object_name=StringType(),
    object_id=StringType(),
    epoch=TimestampType(),
    mean_motion=DoubleType(),
    eccentricity=DoubleType(),
    inclination=DoubleType(),
    ra_of_asc_node=DoubleType(),
    arg_of_pericenter=DoubleType(),
    mean_anomaly=DoubleType(),
    ephemeris_type=LongType(),
    classification_type=StringType(),
    element_set_no=LongType(),
    rev_at_epoch=LongType(),
    bstar=DoubleType(),
    mean_motion_dot=DoubleType(),
    mean_motion_ddot=DoubleType(),
)
ELEMENT_SNAPSHOTS = _build_schema(
    ELEMENTS, source_group=StringType(), snapshot_at=TimestampType()
)

# One entry of the satellite catalogue.
CATALOGUE = _build_schema(
    norad_cat_id=LongType(),
    object_name=StringType(),
    object_id=StringType(),
    object_type=StringType(),
    ops_status_code=StringType(),
    owner=StringType(),
    launch_date=DateType(),
    launch_site=StringType(),
    decay_date=DateType(),
    period_min=DoubleType(),
    inclination=DoubleType(),
    apogee_km=DoubleType(),
    perigee_km=DoubleType(),
    rcs_m2=DoubleType(),
    data_status_code=StringType(),
    orbit_center=StringType(),
    orbit_type=StringType(),
)
CATALOGUE_SNAPSHOTS = _build_schema(CATALOGUE, snapshot_at=TimestampType())

# Stored catalogue rows also record their source volume; null means the full catalogue.
CATALOGUE_VOLUMES = _build_schema(CATALOGUE_SNAPSHOTS, name=StringType())

DOWNLOAD = _build_schema(
    source=StringType(), name=StringType(), fetched_at=TimestampType()
)
RESPONSES = _build_schema(
    DOWNLOAD, url=StringType(), status=IntegerType(), content=BinaryType()
)
INGEST_LOG = _build_schema(
    DOWNLOAD, result=StringType(), reason=StringType(), position=LongType()
)

# Large payloads are chunked across rows; the last chunk holds the checksum covering all chunks.
ARCHIVE = _build_schema(
    DOWNLOAD,
    url=StringType(),
    content=BinaryType(),
    chunk_no=LongType(),
    sha256=StringType(),
)

STATE_VECTORS = _build_schema(
    norad_cat_id=LongType(),
    step=LongType(),
    ts=TimestampType(),
    x=DoubleType(),
    y=DoubleType(),
    z=DoubleType(),
    vx=DoubleType(),
    vy=DoubleType(),
    vz=DoubleType(),
    error=IntegerType(),
)

SNAPSHOT_FILES = _build_schema(
    file_path=StringType(),
    source=StringType(),
    name=StringType(),
    snapshot_at=TimestampType(),
    landed_at=TimestampType(),
)
