"""Compaction of tables into fewer, sorted files, either in place or into a warehouse copy."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.differences import compute_row_checksums
from skyledger.operators.frames import create_small_dataframe, union_all
from skyledger.session import run_concurrently
from skyledger.sources.lake import Lake
from skyledger.sources.locations import (
    TARGET_FILE_BYTES,
    TARGET_FILE_ROWS,
    get_total_usage,
)
from skyledger.sources.warehouse import Draft, Version, Warehouse

# Maximum number of small folders per bin left uncompacted, excluding the table's latest folder.
_SMALL_FOLDERS = 2


def _bin_pack_folders(
    source: Version, folders: list[str], file_bytes: int
) -> list[list[str]]:
    """Group small folders into bins of about ``file_bytes``. Each large folder gets its own bin."""
    bins, current_bin, bin_bytes = [], [], 0
    for folder in folders:
        if (folder_bytes := (source.root / folder).usage().bytes) >= file_bytes:
            bins.append([folder])
            continue
        if not current_bin or bin_bytes >= file_bytes:
            bins.append(current_bin := [])
            bin_bytes = 0
        current_bin.append(folder)
        bin_bytes += folder_bytes
    return bins


def _repartition_to_file_size(
    source: Version, name: str, folders: list[str], file_bytes: int
) -> DataFrame:
    usage = get_total_usage(source.root, folders)
    df = source.read(name, folders)
    num_partitions = max(min(usage.files, math.ceil(usage.bytes / file_bytes)), 1)
    if num_partitions < usage.files:
        num_partitions = max(
            num_partitions, min(usage.files, math.ceil(df.count() / TARGET_FILE_ROWS))
        )
    # Key columns come first in every table. Range partitioning on them avoids skew even within a
    # single object's rows, compresses well, and enables file skipping.
    sort_columns = df.columns[:4]
    return df.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def compact_small_folders(
    draft: Draft, tables: Iterable[str], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small folders so that a table's file count scales with its size, not its run count.

    The latest folder is excluded, because it is the one the next run is most likely to rewrite.
    """

    def compact_bin(name: str, bin_folders: list[str]) -> list[str]:
        if len(bin_folders) <= _SMALL_FOLDERS:
            return bin_folders
        return draft.write(
            name, _repartition_to_file_size(draft, name, bin_folders, file_bytes)
        )

    def compact_table(name: str) -> None:
        *older_folders, latest_folder = draft.folders(name)
        tasks = (
            partial(compact_bin, name, bin_folders)
            for bin_folders in _bin_pack_folders(draft, older_folders, file_bytes)
        )
        folders = chain(*run_concurrently(draft.root.spark, *tasks))
        draft.define(name, draft[name].schema, [*folders, latest_folder])

    fragmented_tables = (
        name for name in tables if len(draft.folders(name)) > _SMALL_FOLDERS + 1
    )
    run_concurrently(
        draft.root.spark, *(partial(compact_table, name) for name in fragmented_tables)
    )


def copy_version(
    source_version: Version,
    target: Warehouse,
    state: Mapping[str, Any],
    file_bytes: int = TARGET_FILE_BYTES,
) -> Version:
    """Copy all tables to ``target``, bin-packing small folders, and commit them with ``state``.

    Folders are immutable, so those already copied to the target are reused. The cost of publishing
    after a refresh therefore scales with what the refresh wrote, not with the whole history.
    """
    previous_copies = target.current().state.get("copies", {})
    copies = {}
    draft = target.draft(from_scratch=True)

    def copy_bin(name: str, bin_folders: list[str]) -> str:
        cache_key = hashlib.sha256(" ".join([name, *bin_folders]).encode()).hexdigest()
        if (
            cache_key in previous_copies
            and (target.root / previous_copies[cache_key]).exists()
        ):
            copies[cache_key] = previous_copies[cache_key]
        else:
            (copies[cache_key],) = draft.write(
                name,
                _repartition_to_file_size(
                    source_version, name, bin_folders, file_bytes
                ),
            )
        return copies[cache_key]

    def copy_table(name: str) -> None:
        bins = _bin_pack_folders(
            source_version, source_version.folders(name), file_bytes
        )
        tasks = (partial(copy_bin, name, bin_folders) for bin_folders in bins)
        draft.define(
            name, source_version[name].schema, run_concurrently(target.spark, *tasks)
        )

    run_concurrently(
        target.spark, *(partial(copy_table, name) for name in source_version)
    )
    draft.state.update(state, copies=copies)
    return draft.commit()


def compact(
    spark: SparkSession,
    source: str,
    destination: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> Version:
    """Write a compacted copy of a warehouse as a version that replaces the destination's tables.

    Files superseded by the new copy are orphaned, not deleted: see ``Warehouse.left_behind``.
    """
    if not (source_version := Warehouse(spark, source).current()):
        raise LookupError(f"nothing is published in {source}")
    return copy_version(
        source_version, Warehouse(spark, destination), source_version.state, file_bytes
    )


def compact_snapshots(
    lake: Lake, age_days: int = 7, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the data lake's old daily partitions. Return per-day file counts before and after."""

    def compact_source(source: str) -> list[tuple]:
        store = lake.snapshots[source]
        usage_before = store.usage()
        compacted_days = set(store.compact(age_days, file_bytes))
        usage_after = usage_before | store.usage(compacted_days)
        return [
            (
                source,
                day,
                day in compacted_days,
                usage_before[day].files,
                usage_after[day].files,
            )
            for day in usage_before
        ]

    source_stats = run_concurrently(
        lake.spark, *(partial(compact_source, source) for source in lake.snapshots)
    )
    stats_ddl = "compacted boolean, files_before long, files_after long"
    return create_small_dataframe(
        lake.spark,
        chain(*source_stats),
        f"source string, snapshot_date date, {stats_ddl}",
    )


def compare_copies(source: Version, copy: Version) -> DataFrame:
    """Report per table the copy's row count, unmatched row count, and each side's files and bytes."""

    def union_both_versions(
        read_table: Callable[[Version, str], DataFrame],
    ) -> DataFrame:
        return union_all(
            read_table(version, name).selectExpr(
                f"'{name}' AS table_name", f"{version is copy} AS copied", "*"
            )
            for name in source
            for version in (source, copy)
        )

    checksum_counts = (
        union_both_versions(lambda version, name: compute_row_checksums(version[name]))
        .groupBy("table_name", "long_hash", "short_hash")
        .agg(
            F.expr("count_if(copied) AS in_copy"),
            F.expr("count_if(NOT copied) AS in_source"),
        )
    )
    table_names_df = create_small_dataframe(
        source.root.spark, zip(source), "table_name string"
    )
    return (
        union_all(
            [table_names_df, checksum_counts, union_both_versions(Version.files)],
            fill_missing=True,
        )
        .groupBy("table_name")
        .agg(
            F.expr("sum(in_copy) AS row_count"),
            F.expr("sum(abs(in_copy - in_source)) AS rows_differing"),
            F.expr("count_if(NOT copied) AS files_before"),
            F.expr("count_if(copied) AS files_after"),
            F.expr("sum(length) FILTER (WHERE NOT copied) AS bytes_before"),
            F.expr("sum(length) FILTER (WHERE copied) AS bytes_after"),
        )
        .fillna(0)
    )
