"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Target size of a data file.
TARGET_FILE_BYTES = 128 * 2**20

# One task sorts a file's rows, which can take hundreds of times their on-disk size in memory.
TARGET_FILE_ROWS = 1_000_000


class Usage(NamedTuple):
    """Data file count and total size in bytes."""

    files: int
    bytes: int


def get_total_usage(root: Location, folders: Iterable[str]) -> Usage:
    """Return the combined storage usage of ``folders`` under ``root``."""
    usages = [(root / folder).usage() for folder in folders]
    return Usage(
        sum(usage.files for usage in usages), sum(usage.bytes for usage in usages)
    )


def _to_jvm_sequence(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a JVM array as a Scala sequence to avoid a Py4J call per element."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files that Spark skips."""
    spark = df.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris = _to_jvm_sequence(spark, df._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(uris, string_encoder)
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Location.uri`` to a PyArrow file system and path for use in Python tasks."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _concatenate_parts(parts: Sequence[str], whole: str, batches: Iterator) -> Iterator:
    filesystem, path = resolve_arrow_path(whole)
    with filesystem.open_output_stream(path, compression=None) as target:
        for part in parts:
            with filesystem.open_input_stream(
                resolve_arrow_path(part)[1], compression=None
            ) as source:
                shutil.copyfileobj(source, target)
    return batches


@dataclass(frozen=True)
class Location:
    """A file or folder path. ``location / name`` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _array(self, class_name: str, items: Sequence[JavaObject]) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(items)
        )
        array[:] = items
        return array

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is portable across machines and libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def full_path(self) -> str:
        """Return the fully qualified, unescaped path, as Spark reports it for binary files."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def create_folder(self) -> None:
        """Create this folder and its parents if they don't exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this folder that match a glob ``pattern``."""
        if not (entries := self._glob(pattern)):
            return []
        paths = _to_jvm_sequence(
            self.spark, self._hadoop("FileUtil").stat2Paths(entries)
        )
        return paths.mkString("\0").split("\0")

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order matching a glob, without fetching the others."""
        entries = self._glob(pattern)
        return entries[-1].getPath().getName() if entries else None

    def usage(self) -> Usage:
        """Return this folder's data file count and total size in bytes."""
        size = self._system.getContentSummary(self._path).getLength()
        return Usage(len(self._glob("[!_.]*")), size)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return self._system.globStatus((self / pattern)._path) or []

    def move_to(self, target: Location, replace: bool = False) -> None:
        """Rename atomically. Fails if the target exists, unless ``replace`` is set."""
        if replace and self._system.getUri().getScheme() == "file":
            # Only this rename API removes the target's stale checksum when the source has none.
            local_fs = self._hadoop("LocalFileSystem")(
                self._hadoop("RawLocalFileSystem")()
            )
            if local_fs.rename(self._path, target._path):
                return
        rename = self._hadoop("Options$Rename")
        options = self._array(
            "Options$Rename", [rename.OVERWRITE if replace else rename.NONE]
        )
        context = self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)

    def read_text(self) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def publish_text(self, name: str, text: str, replace: bool = False) -> None:
        """Atomically write a small text file to this folder."""
        with self.staging() as staging:
            (staging / name).write_text(text)
            (staging / name).move_to(self / name, replace)

    def joined(self, names: Sequence[str]) -> Location:
        """Concatenate files in this staging folder and return the output location.

        File systems with native concat support, such as HDFS, relink blocks without copying
        data. On others, an executor streams the bytes through a small buffer.
        """
        files = (self / name for name in names)
        parts = [
            file for file in files if self._system.getFileStatus(file._path).getLen()
        ]
        target = self / "joined"
        if self._system.hasPathCapability(self._path, "fs.capability.paths.concat"):
            target.write_text("")
            self._system.concat(
                target._path, self._array("Path", [part._path for part in parts])
            )
        else:
            copy_parts = partial(
                _concatenate_parts, [part.uri() for part in parts], target.uri()
            )
            self.spark.range(1, numPartitions=1).mapInArrow(
                copy_parts, "id long"
            ).collect()
        return target

    def remove(self) -> None:
        """Delete this folder. Use only on folders the caller created this run under a new name."""
        self._system.delete(self._path, True)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a temporary staging subfolder that is hidden from readers and deleted on exit."""
        folder = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            folder.remove()
