"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet can't be updated in place, and an interrupted overwrite loses the table. Every write
therefore goes to a new folder, and a small numbered manifest lists the folders in each table.
Readers use the latest manifest, so changes only become visible when the next one is written.
Manifest paths are relative, so a warehouse can be copied to another location.

    versions/0000000007.json
    tables/dim_object/<write id>/part-*.parquet

Tables are copy-on-write: the data files contain exactly the table's rows, with no merge on read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.frames import empty
from skyledger.sources.locations import Location, Usage

_DATA_DIR_PATTERN = "/(tables/[^/]+/[0-9a-f]{32}(/part=[^/]+)?)/[^/]+$"


def _manifest_path(number: int) -> str:
    return f"versions/{number:010d}.json"


@dataclass(eq=False)
class Version(Mapping[str, DataFrame]):
    """A warehouse snapshot mapping table names to DataFrames, plus lightweight job ``state``."""

    root: Location
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"no table {name} in version {self.number} of {self.root.path}"
            )
        return self.read(name, self.folders(name))

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.tables))

    def __len__(self) -> int:
        return len(self.tables)

    def folders(self, name: str) -> list[str]:
        """Return the relative paths of a table's immutable data folders."""
        return self.tables[name]["folders"] if name in self else []

    def folders_with(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the folders containing rows matched by ``row_filter`` (a filter or a join)."""
        if not self.folders(name):
            return []
        folder = F.regexp_extract("_metadata.file_path", _DATA_DIR_PATTERN, 1)
        matched_folders = row_filter(self[name].withColumn("_folder", folder)).agg(
            F.collect_set("_folder")
        )
        return sorted(map(unquote, matched_folders.first()[0]))

    def read(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read a table's rows from the given folders."""
        spark = self.root.spark
        schema = StructType.fromJson(self.tables[name]["schema"])
        paths = [(self.root / folder).path for folder in folders]
        return (
            spark.read.schema(schema).parquet(*paths) if paths else empty(spark, schema)
        )

    def written_since(self, base_version: Version, name: str) -> DataFrame:
        """Return the rows of a table that were appended or rewritten after ``base_version``."""
        return self.read(
            name, sorted({*self.folders(name)} - {*base_version.folders(name)})
        )

    def is_intact(self, name: str) -> bool:
        """Return whether the table is in the manifest and all its folders still exist."""
        return name in self and all(
            (self.root / path).exists() for path in self.folders(name)
        )

    def files(self, name: str) -> DataFrame:
        """Return the ``length`` in bytes of each of the table's data files without opening them."""
        spark = self.root.spark
        paths = [(self.root / path).path for path in self.folders(name)]
        if not paths:
            return empty(spark, StructType().add("length", "long"))
        return spark.read.load(paths, "binaryFile").select("length")

    def register(self) -> None:
        """Register each table as a temporary view with the same name."""
        if not self.tables:
            raise LookupError(f"nothing is published in {self.root.path}")
        for name, table in self.items():
            table.createOrReplaceTempView(name)

    def sql(self, statement: str, **arguments: Any) -> DataFrame:
        """Run SQL against this version's tables, binding ``arguments`` to ``:name`` parameters."""
        self.register()
        return self.root.spark.sql(statement, arguments)


@dataclass(eq=False)
class Draft(Version):
    """An uncommitted version that can read its own writes. Others see them after ``commit``."""

    created: set[str] = field(default_factory=set)

    def write(
        self, name: str, rows: DataFrame, part: Column | None = None
    ) -> list[str]:
        """Stage rows in a new folder, or one per ``part`` value, and return the relative paths."""
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        if part is None:
            rows.write.parquet((self.root / folder).path, compression="zstd")
            new_folders = [folder]
        else:
            writer = rows.withColumn("part", part).write.partitionBy("part")
            writer.parquet((self.root / folder).path, compression="zstd")
            new_folders = [
                f"{folder}/{entry}" for entry in (self.root / folder).names()
            ]
        self.created.update(new_folders)
        return new_folders

    def define(self, name: str, schema: StructType, folders: list[str]) -> None:
        """Set the schema and data folders of table ``name``."""
        self.tables[name] = {"schema": schema.jsonValue(), "folders": folders}

    def rewrite(
        self,
        name: str,
        folders: Collection[str],
        rows: DataFrame,
        part: Column | None = None,
    ) -> None:
        """Replace the given ``folders`` of a table with ``rows``, retaining its other folders."""
        retained_folders = [
            folder for folder in self.folders(name) if folder not in folders
        ]
        self.define(name, rows.schema, retained_folders + self.write(name, rows, part))

    def replace(self, name: str, rows: DataFrame, part: Column | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.define(name, rows.schema, self.write(name, rows, part))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` without rewriting existing data."""
        self.rewrite(name, (), rows)

    def commit(self) -> Version:
        """Commit the draft. Fails if another job has committed since the draft was opened."""
        manifest = json.dumps(
            {"tables": self.tables, "state": self.state}, sort_keys=True
        )
        versions = self.root / "versions"
        name = f"{self.number:010d}.json"
        if (versions.last_name("[0-9]*.json") or "") > name:
            raise FileExistsError(
                f"a version after {self.number} exists in {self.root.path}"
            )
        versions.publish_text(name, manifest)
        for orphan_folder in self.created.difference(*map(self.folders, self)):
            (self.root / orphan_folder).remove()
            self.created.remove(orphan_folder)
        return Version(self.root, self.number, **json.loads(manifest))


class Warehouse:
    """A versioned table store under one root folder.

    Jobs that commit repeatedly can set ``keep`` to run ``retire`` after each commit. Only data
    written by this instance's own transactions is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self.spark, self.keep = spark, keep
        self.root = Location(spark, str(path))
        self._committed: set[int] = set()
        self._created: set[str] = set()

    def version(self, number: int) -> Version:
        """Load a committed version. Older versions stay readable until ``retire`` expires them."""
        manifest = (self.root / _manifest_path(number)).read_text()
        return Version(self.root, number, **json.loads(manifest))

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been committed."""
        latest_manifest = (self.root / "versions").last_name("[0-9]*.json")
        return (
            self.version(int(latest_manifest.removesuffix(".json")))
            if latest_manifest
            else Version(self.root)
        )

    def numbers(self) -> list[int]:
        """Return the unexpired version numbers in ascending order."""
        return [
            int(name.removesuffix(".json")) for name in (self.root / "versions").names()
        ]

    def _kept(self, keep: int) -> list[int]:
        return self.numbers()[-max(keep, 1) :]

    def _read_by(self, version_numbers: Collection[int]) -> set[str]:
        versions = map(self.version, version_numbers)
        return {
            f for version in versions for name in version for f in version.folders(name)
        }

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List folders from older versions that the latest ``keep`` versions no longer reference.

        Data from other runs is never deleted here: only its owner knows if it still has readers.
        """
        unused = self._read_by(self.numbers()) - self._read_by(self._kept(keep))
        return sorted(
            (self.root / name).path for name in unused if (self.root / name).exists()
        )

    def left_behind(self, keep: int = 2) -> Usage:
        """Return the count and size of data files unreferenced by the latest ``keep`` versions."""
        if not (self.root / "tables").exists():
            return Usage(0, 0)
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        files = reader.load((self.root / "tables").path, "binaryFile")
        by_folder = files.groupBy(F.regexp_extract("path", _DATA_DIR_PATTERN, 1))
        referenced = self._read_by(self._kept(keep))
        folder_stats = by_folder.agg(F.count("*"), F.sum("length"))
        unused = [
            Usage(*stats)
            for folder, *stats in folder_stats.collect()
            if folder not in referenced
        ]
        return Usage(
            sum(usage.files for usage in unused), sum(usage.bytes for usage in unused)
        )

    def retire(self, keep: int) -> int:
        """Expire this instance's versions older than the latest ``keep``; return the bytes freed.

        Manifests are deleted first so that they never reference missing files.
        """
        for number in self._committed.difference(self._kept(keep)):
            (self.root / _manifest_path(number)).remove()
            self._committed.remove(number)
        freed_bytes = 0
        for folder in self._created - self._read_by(self._kept(keep)):
            freed_bytes += (self.root / folder).usage()[1]
            (self.root / folder).remove()
            self._created.remove(folder)
        return freed_bytes

    def draft(self, from_scratch: bool = False) -> Draft:
        """Open a draft based on the current version, or an empty one if ``from_scratch`` is set."""
        base = self.current()
        contents = () if from_scratch else (base.tables, base.state)
        return Draft(self.root, base.number + 1, *contents)

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield a draft and commit it on exit, unless the block raises or makes no changes."""
        draft = self.draft()
        initial_contents = dict(draft.tables), dict(draft.state)
        yield draft
        if (draft.tables, draft.state) != initial_contents:
            draft.commit()
            self._committed.add(draft.number)
            self._created |= draft.created
            if self.keep is not None:
                self.retire(self.keep)
