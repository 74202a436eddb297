"""Append-only Parquet tables of downloads: the raw archive and the typed snapshots.

    snapshot_date=2026-03-01/batch=3/part-*.parquet
    _merged/snapshot_date=2026-03-01/batch=2/part-*.parquet

The source keeps no history, so these tables are the only copy of it. Downloads arrive in batches,
numbered within each date partition. Each batch is staged and then atomically renamed, so Parquet
readers and file streams never see a partial download. If two writers race for the same batch
number, the second fails instead of storing a duplicate.

Compaction copies a partition's batches into one under ``_merged``, using the last batch number.
This module reads it instead of the originals. Plain Parquet readers skip it, avoiding duplicates.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions import utc
from skyledger.operators.frames import empty, union_all
from skyledger.session import run_concurrently, materialized
from skyledger.sources.locations import (
    TARGET_FILE_BYTES,
    Location,
    Usage,
    get_total_usage,
)

_MERGED_MARKER = "_merged"
_BATCH_PATH_PATTERN = r"snapshot_date=([\d-]+)/batch=(\d+)"

DateFilter = Collection[date] | None


def _folder(day: date | str, batch: int | str) -> str:
    return f"snapshot_date={day}/batch={batch}"


def _list_batches(root: Location, days: DateFilter) -> dict[date, list[int]]:
    """Return batch numbers by date, listing only the partitions in ``days`` (all if None)."""
    patterns = ",".join(
        _folder(day, "*") for day in (["*"] if days is None else set(days))
    )
    batches_by_day = defaultdict(list)
    for path in root.matching(f"{{{patterns}}}") if patterns else ():
        day, batch = re.search(f"{_BATCH_PATH_PATTERN}$", path).groups()
        batches_by_day[date.fromisoformat(day)].append(int(batch))
    return batches_by_day


def get_partition_dates(df: DataFrame, timestamp_col: str) -> list[date]:
    """Return the sorted, distinct UTC dates in ``timestamp_col``, for use as a partition filter."""
    return sorted(df.agg(F.collect_set(utc.day_of(timestamp_col))).first()[0])


@dataclass(frozen=True)
class DownloadLog:
    """An append-only table of downloads, each keyed by the ``name`` and ``time`` columns."""

    location: Location
    schema: StructType
    name: str
    time: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def _merged_through(self, days: DateFilter = None) -> dict[date, int]:
        return {
            day: max(batches)
            for day, batches in _list_batches(
                self.location / _MERGED_MARKER, days
            ).items()
        }

    def last_batches(self, days: DateFilter = None) -> dict[date, int]:
        """Return the latest batch number of each date partition, without listing data files."""
        latest = self._merged_through(days)
        for day, batches in _list_batches(self.location, days).items():
            latest[day] = max(latest.get(day, 0), *batches)
        return latest

    def _folders(self, days: DateFilter = None) -> dict[date, list[str]]:
        """Return active folders by date: the latest compacted batch and any uncompacted ones."""
        merged = self._merged_through(days)
        folders = {
            day: [f"{_MERGED_MARKER}/{_folder(day, batch)}"]
            for day, batch in merged.items()
        }
        for day, batches in _list_batches(self.location, days).items():
            unmerged = (
                _folder(day, batch) for batch in batches if batch > merged.get(day, 0)
            )
            folders.setdefault(day, []).extend(unmerged)
        return folders

    def usage(self, days: DateFilter = None) -> dict[date, Usage]:
        """Return the count and total size of active data files in each date partition."""
        folders = self._folders(days)
        return {day: get_total_usage(self.location, folders[day]) for day in folders}

    def read(self, days: DateFilter = None) -> DataFrame:
        """Read the current rows, with ``snapshot_date`` and ``batch`` for partition pruning.

        If ``days`` is given, file listing is limited to those partitions.
        """
        spark = self.location.spark
        by_root = defaultdict(list)
        schema = (
            StructType(list(self.schema))
            .add("snapshot_date", "date")
            .add("batch", "long")
        )
        for day, (first, *rest) in sorted(self._folders(days).items()):
            if first.startswith(_MERGED_MARKER):
                by_root[_MERGED_MARKER].append(first)
            by_root[""] += (
                rest if first.startswith(_MERGED_MARKER) else [f"snapshot_date={day}"]
            )
        tables = [
            spark.read.schema(schema)
            .option("basePath", (self.location / root).path)
            .parquet(*((self.location / folder).path for folder in folders))
            for root, folders in by_root.items()
            if folders
        ]
        return union_all(tables) if tables else empty(spark, schema)

    def read_recent(
        self, min_downloads: int, condition: Column | str = "true"
    ) -> DataFrame:
        """Read rows matching ``condition``, covering at least the latest ``min_downloads``.

        Falls back to the full table if the last stored week has too few matching downloads.
        """
        days = sorted(self.last_batches())
        recent = self.read([day for day in days if days[-1] - day <= utc.WEEK]).filter(
            condition
        )
        has_enough_downloads = (
            recent.select(self.time).distinct().count() >= min_downloads
        )
        return recent if has_enough_downloads else self.read().filter(condition)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream of complete downloads, in write order.

        Compaction emits no duplicates: a compacted batch is read only if originals were deleted.
        """
        existing_batches = _list_batches(self.location, None)
        fallback_folders = []
        for day, last_batch in self._merged_through().items():
            if not set(existing_batches[day]).issuperset(range(1, last_batch + 1)):
                fallback_folders.append(_folder(day, last_batch))
        merged_folder = F.regexp_extract(
            "_metadata.file_path",
            f"/{_MERGED_MARKER}/({_BATCH_PATH_PATTERN})/[^/]*$",
            1,
        )
        reader = self.location.spark.readStream.schema(self.schema)
        partition_glob = (
            self.location / f"{{snapshot_date=*,{_MERGED_MARKER}/snapshot_date=*}}"
        )
        df = reader.option("recursiveFileLookup", True).parquet(partition_glob.path)
        return df.filter(merged_folder.isin("", *fallback_folders))

    def _in_batches(self, df: DataFrame, singly: bool) -> DataFrame:
        dated = df.withColumn("snapshot_date", utc.day_of(self.time))
        if not singly:
            return dated.withColumn("batch", F.lit(1))
        keyed = dated.withColumn(
            "_download", F.struct("snapshot_date", self.time, self.name)
        )
        window = Window.partitionBy("_download.snapshot_date").orderBy("_download")
        batches = (
            keyed.select("_download")
            .distinct()
            .withColumn("batch", F.rank().over(window))
        )
        # Materialize the batch numbers so Spark knows their size and can join without a shuffle.
        numbered = keyed.join(materialized(batches), "_download").drop("_download")
        return numbered.hint("rebalance", "snapshot_date", "batch")

    def append(
        self, df: DataFrame, days: DateFilter = None, singly: bool = False
    ) -> None:
        """Append all rows of the downloads in ``df``, skipping downloads that already exist.

        Only the partitions in ``days`` are read; if omitted, the dates are derived from ``df``.
        Writes one batch per date, or one per download if ``singly`` is set.
        """
        df, latest = df.selectExpr(*self.schema.names), {}
        if self.location.exists():
            latest = self.last_batches(
                get_partition_dates(df, self.time) if days is None else days
            )
        if latest:
            key = F.struct(self.name, self.time)
            # Materialize the keys so Spark knows their size and can broadcast them if small.
            existing_keys = materialized(
                self.read(latest).select(key.alias("_stored")).distinct()
            )
            df = df.join(existing_keys, key == F.col("_stored"), "left_anti")
        partition_cols = ("snapshot_date", "batch")
        df = self._in_batches(df, singly)
        sorted_df = df.sortWithinPartitions(*partition_cols, self.name, self.time)
        writer = sorted_df.write.partitionBy(*partition_cols).options(**self.options)
        with self.location.staging() as staging:
            writer.parquet(staging.path, compression="zstd")
            for day, batches in sorted(_list_batches(staging, None).items()):
                partition = f"snapshot_date={day}"
                if day not in latest and not (self.location / partition).exists():
                    (staging / partition).move_to(self.location / partition)
                    continue
                (self.location / partition).create_folder()
                for batch in sorted(batches):
                    target = self.location / _folder(day, latest.get(day, 0) + batch)
                    (staging / _folder(day, batch)).move_to(target)

    def _merge(self, day: date, last_batch: int, num_files: int) -> None:
        df = (
            self.read([day])
            .filter(F.col("batch") <= last_batch)
            .select(self.schema.names)
        )
        # An object's values change little between downloads, so this sort order compresses best.
        sorted_df = df.coalesce(num_files).sortWithinPartitions(
            self.schema.names[0], self.time
        )
        with self.location.staging() as staging:
            sorted_df.write.options(**self.options).parquet(
                staging.path, compression="zstd"
            )
            (self.location / _MERGED_MARKER / f"snapshot_date={day}").create_folder()
            staging.move_to(self.location / _MERGED_MARKER / _folder(day, last_batch))

    def compact(
        self, age_days: int = 7, file_bytes: int = TARGET_FILE_BYTES
    ) -> list[date]:
        """Compact partitions more than ``age_days`` older than the latest; return all such dates.

        Partitions at or below their target file count are not rewritten. Nothing is deleted.
        """
        latest = self.last_batches()
        latest_day, tasks = max(latest, default=None), []
        old_days = sorted(day for day in latest if (latest_day - day).days > age_days)
        merged = self._merged_through(old_days)
        for day, usage in self.usage(
            [day for day in old_days if latest[day] > merged.get(day, 0)]
        ).items():
            if usage.files > (num_files := math.ceil(usage.bytes / file_bytes)):
                tasks.append(partial(self._merge, day, latest[day], num_files))
        run_concurrently(self.location.spark, *tasks)
        return old_days

    def superseded(self) -> list[str]:
        """List the folders superseded by compaction. Only plain Parquet readers still need them."""
        merged = self._merged_through()
        return sorted(
            f"{root}{_folder(day, batch)}"
            for root in ("", f"{_MERGED_MARKER}/")
            for day, batches in _list_batches(self.location / root, merged).items()
            for batch in batches
            if batch < merged[day] or (batch == merged[day] and not root)
        )


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned Parquet dataset, merging file schemas to handle schema evolution.

    Columns are matched by name and are null where missing. Partition columns are included.
    """
    return spark.read.parquet(path, mergeSchema=True)
