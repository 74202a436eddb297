"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.session import configure_session

ELEMENTS = "gp_snapshots"
CATALOGUE = "satcat_snapshots"


def _read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    return (
        configure_session(spark).read.schema(schema).parquet(f"{folder}/{name}.parquet")
    )


def read_element_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read orbital element snapshots, with one row per element set per download."""
    return _read_table(spark, folder, ELEMENTS, schemas.ELEMENT_SNAPSHOTS)


def read_catalogue_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read satellite catalogue snapshots, with one full snapshot per download."""
    return _read_table(spark, folder, CATALOGUE, schemas.CATALOGUE_SNAPSHOTS)


def download_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw HTTP responses that have not been validated or parsed."""
    return _read_table(spark, folder, "download_responses", schemas.RESPONSES)


def state_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the supplied positions and velocities, sampled on a common time grid."""
    return _read_table(spark, folder, "state_vectors", schemas.STATE_VECTORS)


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the time at which each download's file arrived in the store."""
    return _read_table(spark, folder, "snapshot_files", schemas.SNAPSHOT_FILES)
