"""Data lake directory layout.

    raw/SOURCE/         exact bytes of every usable download
    ingest_log/SOURCE/  ingestion outcome of every response
    bronze/SOURCE/      typed snapshots
    warehouse/          tables from the latest build
    published/          compact copies of the versions that passed their checks
    restored/           start date of complete snapshot history after a restore from releases

The sources are ``gp`` and ``satcat``. They share no tables, so they can be ingested concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.session import run_concurrently, configure_session
from skyledger.sources.download_log import DownloadLog
from skyledger.sources.locations import Location
from skyledger.sources.responses import CATALOGUE, ELEMENTS, PAYLOAD_WRITE_OPTIONS
from skyledger.sources.warehouse import Warehouse


class Lake:
    """All tables written by the jobs, under one root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure_session(spark)
        self.root = root = Location(spark, str(path))
        self.archives, self.ingest_logs = {}, {}
        for source in (ELEMENTS, CATALOGUE):
            self.archives[source] = DownloadLog(
                root / f"raw/{source}",
                schemas.ARCHIVE,
                "name",
                "fetched_at",
                PAYLOAD_WRITE_OPTIONS,
            )
            self.ingest_logs[source] = DownloadLog(
                root / f"ingest_log/{source}", schemas.INGEST_LOG, "name", "fetched_at"
            )
        self.elements = DownloadLog(
            root / f"bronze/{ELEMENTS}",
            schemas.ELEMENT_SNAPSHOTS,
            "source_group",
            "snapshot_at",
        )
        self.catalogue = DownloadLog(
            root / f"bronze/{CATALOGUE}",
            schemas.CATALOGUE_VOLUMES,
            "name",
            "snapshot_at",
        )
        self.snapshots = {ELEMENTS: self.elements, CATALOGUE: self.catalogue}
        self.warehouse = Warehouse(spark, (root / "warehouse").path)
        self.published = Warehouse(spark, (root / "published").path)

    def add_snapshots(
        self, elements: DataFrame, catalogue: DataFrame, singly: bool = False
    ) -> None:
        """Append typed snapshots, skipping downloads that are already stored."""
        if "name" not in catalogue.columns:
            catalogue = catalogue.withColumn("name", F.lit(None).cast("string"))
        run_concurrently(
            self.spark,
            lambda: self.elements.append(elements, singly=singly),
            lambda: self.catalogue.append(catalogue, singly=singly),
        )

    def _whole_from(self) -> date:
        return min(
            map(date.fromisoformat, (self.root / "restored").names()), default=date.min
        )

    def require_days_from(self, start_date: date) -> None:
        """Raise ``LookupError`` if snapshots from ``start_date`` onward were not fully restored."""
        if start_date < self._whole_from():
            raise LookupError(
                f"this needs snapshots that {self.root.path} lacks: restore in full"
            )

    @contextmanager
    def restoring(self, start_date: date) -> Iterator[None]:
        """Wrap a restore that must add all snapshots from ``start_date`` onward.

        The restored range is marked complete only after the block succeeds.
        """
        if not any(table.last_batches() for table in self.snapshots.values()):
            (self.root / "restored").publish_text(
                date.max.isoformat(), "", replace=True
            )
        yield
        if start_date < self._whole_from():
            (self.root / "restored").publish_text(start_date.isoformat(), "")

    def snapshot_rows(self) -> DataFrame:
        """Return the download key, date and object ID of every snapshot row in both sources."""
        common_cols = ("snapshot_at", "snapshot_date", "norad_cat_id")
        elements = self.elements.read().selectExpr(
            f"'{ELEMENTS}' AS source", "source_group AS name", *common_cols
        )
        catalogue = self.catalogue.read().selectExpr(
            f"'{CATALOGUE}' AS source",
            f"coalesce(name, '{CATALOGUE}') AS name",
            *common_cols,
        )
        return elements.unionByName(catalogue)
