"""Daily releases: portable folders with everything needed to resume on another machine.

    2026-03-01.000004/release.json   the release manifest
                      gp/, satcat/   the day's snapshots, as plain Parquet
                      warehouse/     an optional compacted copy of the warehouse

A release is staged, published with a single rename, and immutable afterwards. When a day gets more
data, it gets a new *edition*. Editions are numbered across all days in publication order.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import names
from skyledger.operators.frames import empty
from skyledger.plans import build, compaction, incremental, progress
from skyledger.session import run_concurrently
from skyledger.sources.lake import Lake
from skyledger.sources.locations import TARGET_FILE_ROWS, Location
from skyledger.sources.warehouse import Version, Warehouse

_RELEASE_NAME_PATTERN = re.compile(r"(\d{4}-\d\d-\d\d)\.(\d+)")
_CONTENTS = "release.json"
_WAREHOUSE = "warehouse"


@dataclass(frozen=True)
class Release:
    """One edition of a day's data. ``contents`` holds row counts and any warehouse metadata."""

    day: date
    edition: int
    folder: Location
    contents: dict[str, Any]

    def warehouse(self) -> Version:
        """Return the released warehouse version, which may have no tables."""
        return Warehouse(self.folder.spark, (self.folder / _WAREHOUSE).path).current()


def list_releases(spark: SparkSession, path: str) -> list[Release]:
    """List all releases in a folder, ordered by day and edition."""
    root, releases = Location(spark, path), []
    for match in filter(None, map(_RELEASE_NAME_PATTERN.fullmatch, root.names())):
        manifest = json.loads((root / match[0] / _CONTENTS).read_text())
        releases.append(
            Release(
                date.fromisoformat(match[1]), int(match[2]), root / match[0], manifest
            )
        )
    return releases


def _describe_warehouse(warehouse: Version, lake: Lake, day: date) -> dict[str, str]:
    """Return the warehouse's build ID and the earliest day whose snapshots it still needs."""
    loaded_days = (
        loaded_day
        for source in lake.snapshots
        for loaded_day in progress.get_watermarks(warehouse.state, source)
    )
    if (last_day := max(loaded_days, default=day)) > day:
        raise ValueError(
            f"a warehouse with snapshots of {last_day} can't be released for {day}"
        )
    required_days = [
        days[0] for days in build.get_days_to_load(warehouse, lake).values() if days
    ]
    required_days += (
        incremental.first_unloaded_day(warehouse, table)
        for table in incremental.DAILY_TABLES
    )
    build_id = hashlib.sha256(
        json.dumps(warehouse.tables, sort_keys=True).encode()
    ).hexdigest()
    return {"build": build_id, "needs_from": min([day, *required_days]).isoformat()}


def publish(
    lake: Lake, path: str, days: Collection[date], warehouse: Version | None = None
) -> list[date]:
    """Publish the snapshots for ``days``, including ``warehouse`` with the last day if given.

    Returns the days that got a new edition. Days whose latest edition is up to date are skipped,
    so an interrupted call can be completed by retrying it.
    """
    if not days:
        return []
    lake.require_days_from(min(days))
    root = Location(lake.spark, path)
    existing = list_releases(lake.spark, path)
    snapshots = {source: store.read(days) for source, store in lake.snapshots.items()}
    manifests: dict[date, dict] = {
        day: dict.fromkeys(snapshots, 0) for day in sorted(days)
    }
    for source, df in snapshots.items():
        for day, count in df.groupBy("snapshot_date").count().collect():
            manifests[day][source] = count
    if warehouse:
        manifests[max(days)][_WAREHOUSE] = _describe_warehouse(
            warehouse, lake, max(days)
        )
    latest_manifests = {release.day: release.contents for release in existing}
    pending_days = [
        day
        for day, manifest in manifests.items()
        if not manifest.items() <= latest_manifests.get(day, {}).items()
    ]
    if not pending_days:
        return []

    edition = 1 + max((release.edition for release in existing), default=0)
    with root.staging() as staging:

        def write_partition(day: date, source: str) -> None:
            df = snapshots[source].filter(F.col("snapshot_date") == day)
            num_files = math.ceil(manifests[day][source] / TARGET_FILE_ROWS)
            # The store is already partitioned by day, so no shuffle is needed. An object's rows
            # change little between downloads, so this sort order compresses best.
            sorted_df = df.coalesce(num_files).sortWithinPartitions(
                "norad_cat_id", "snapshot_at"
            )
            writer = sorted_df.drop("snapshot_date", "batch").write
            writer.parquet(
                (staging / day.isoformat() / source).path, compression="zstd"
            )

        non_empty_partitions = [
            (day, source)
            for day in pending_days
            for source in snapshots
            if manifests[day][source]
        ]
        run_concurrently(
            lake.spark,
            *(
                partial(write_partition, *partition)
                for partition in non_empty_partitions
            ),
        )
        for day in pending_days:
            folder = staging / day.isoformat()
            (folder / _CONTENTS).write_text(json.dumps(manifests[day]))
            if _WAREHOUSE in manifests[day]:
                target = Warehouse(lake.spark, (folder / _WAREHOUSE).path)
                compaction.copy_version(
                    warehouse, target, progress.without_watermarks(warehouse.state)
                )
            folder.move_to(root / f"{day}.{edition:06d}")
    return pending_days


def _find_restore_point(releases: Sequence[Release]) -> tuple[Release | None, date]:
    """Return the latest release with a warehouse, if it is intact, and the first day to restore."""
    base_release = next(
        (release for release in reversed(releases) if _WAREHOUSE in release.contents),
        None,
    )
    if not base_release or not all(
        map(
            base_release.warehouse().is_intact,
            names.LOADED_TABLES + names.DERIVED_TABLES,
        )
    ):
        return None, date.min
    revised_days = (
        release.day for release in releases if release.edition > base_release.edition
    )
    return base_release, min(
        [
            date.fromisoformat(base_release.contents[_WAREHOUSE]["needs_from"]),
            *revised_days,
        ]
    )


def _read_released_rows(
    releases: Collection[Release], lake: Lake, source: str
) -> DataFrame:
    schema = lake.snapshots[source].schema
    paths = [
        (release.folder / source).path
        for release in releases
        if release.contents[source]
    ]
    df = (
        lake.spark.read.schema(schema).parquet(*paths)
        if paths
        else empty(lake.spark, schema)
    )
    if (actual := df.count()) != (
        expected := sum(release.contents[source] for release in releases)
    ):
        raise ValueError(
            f"the releases hold {actual} rows of {source}, but list {expected}"
        )
    return df


def restore(path: str, lake: Lake, full: bool = False) -> Release | None:
    """Restore a data folder from releases, without modifying them, so that refreshes can resume.

    Restores the latest released warehouse and returns its release. Snapshots are restored from the
    first day that warehouse needs, or from an earlier day that has since had a new edition. If
    ``full`` is set, or the warehouse is missing or lacks a table, all snapshots are restored and
    the next refresh rebuilds the warehouse.
    """
    if not (releases := list_releases(lake.spark, path)):
        raise LookupError(f"there are no releases in {path}")
    base_release, first_day = (
        (None, date.min) if full else _find_restore_point(releases)
    )
    latest_editions = {
        release.day: release for release in releases if release.day >= first_day
    }.values()
    snapshots = [
        _read_released_rows(latest_editions, lake, source) for source in lake.snapshots
    ]
    with lake.restoring(first_day):
        lake.add_snapshots(*snapshots)

    local_version = lake.warehouse.current()
    if base_release is None and local_version:
        lake.warehouse.draft(from_scratch=True).commit()
    elif (
        base_release
        and local_version.state.get("restored") != base_release.contents[_WAREHOUSE]
    ):
        released_version = base_release.warehouse()
        state = released_version.state | {"restored": base_release.contents[_WAREHOUSE]}
        compaction.copy_version(released_version, lake.warehouse, state)
    return base_release
