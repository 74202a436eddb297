"""Ingest captured responses into the raw archive and the typed snapshot store.

Ingestion is idempotent: every store skips downloads it already contains, and the ingest log is
written last. An interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.frames import union_all
from skyledger.session import run_concurrently, materialized
from skyledger.sources import catalogue_csv, element_json
from skyledger.sources.download_log import get_partition_dates
from skyledger.sources.lake import Lake
from skyledger.sources.responses import (
    CATALOGUE,
    DOWNLOAD_KEY,
    ELEMENTS,
    PAYLOAD_WRITE_OPTIONS,
    with_single_chunk_metadata,
    classify,
    deduplicate_responses,
)

log = logging.getLogger(__name__)

PARSERS = {ELEMENTS: element_json, CATALOGUE: catalogue_csv}

_ARCHIVED_CONDITION = "result IN ('written', 'rejected')"


@dataclass(frozen=True)
class IngestResult:
    """A ``report`` with one row per response, response counts by result, and the total row count."""

    report: DataFrame
    results: dict[str, int]
    rows: int

    @property
    def failed(self) -> bool:
        """Whether any response failed or was rejected."""
        return bool({"failed", "rejected"} & self.results.keys())


def _summarise_ingest(
    source: str, report: DataFrame, row_count_col: str
) -> IngestResult:
    report = materialized(report)
    totals = sorted(
        report.groupBy("result").agg(F.count("*"), F.sum(row_count_col)).collect()
    )
    summary = IngestResult(
        report,
        results={result: response_count for result, response_count, _ in totals},
        rows=sum(row_count or 0 for _, _, row_count in totals),
    )
    level, status = (
        (logging.WARNING, "FAILED in part")
        if summary.failed
        else (logging.INFO, "done")
    )
    log.log(
        level,
        "%s ingestion %s: %d rows, responses %s",
        source,
        status,
        summary.rows,
        summary.results,
    )
    return summary


def _filter_by_source(responses: DataFrame, source: str) -> DataFrame:
    return responses.filter(F.col("source") == source)


def _classify_new_responses(
    responses: DataFrame, source: str, lake: Lake, days: Sequence[date]
) -> DataFrame:
    """Parse the source's responses that are not yet logged and add a ``result`` column."""
    logged = lake.ingest_logs[source].read(days)
    deduplicated = deduplicate_responses(_filter_by_source(responses, source))
    new_responses = classify(deduplicated.join(logged, list(DOWNLOAD_KEY), "left_anti"))
    payloads = new_responses.withColumn(
        "content", F.expr("if(outcome = 'ok', content, NULL)")
    )
    result = (
        F.when(F.col("outcome") == "not_modified", "unchanged")
        .when(F.col("outcome") == "error", "failed")
        .when(F.isnotnull("rejection"), "rejected")
        .otherwise("written")
    )
    return materialized(
        PARSERS[source].parse(payloads).withColumn("result", result),
        PAYLOAD_WRITE_OPTIONS,
    )


def store_parsed(
    chunks: DataFrame, parsed: DataFrame, source: str, lake: Lake, days: Sequence[date]
) -> None:
    """Archive the raw payload ``chunks`` and store the records of the accepted ``parsed`` data."""
    run_concurrently(
        lake.spark,
        lambda: lake.archives[source].append(chunks, days),
        lambda: lake.snapshots[source].append(PARSERS[source].records(parsed), days),
    )


def store_classified(
    classified: DataFrame, source: str, lake: Lake, days: Sequence[date]
) -> None:
    """Archive, store and log parsed responses according to their ``result``."""
    archived = with_single_chunk_metadata(classified.filter(_ARCHIVED_CONDITION))
    store_parsed(archived, classified.filter("result = 'written'"), source, lake, days)
    log_results(classified, source, lake, days)


def log_results(
    classified: DataFrame, source: str, lake: Lake, days: Sequence[date]
) -> None:
    """Append each response's result to the source's ingest log."""
    entries = classified.selectExpr(
        *DOWNLOAD_KEY,
        "result",
        "CASE result WHEN 'failed' THEN reason WHEN 'rejected' THEN rejection END AS reason",
        "if(result = 'rejected', position, NULL) AS position",
    )
    lake.ingest_logs[source].append(entries.hint("rebalance"), days)


def _read_log_entries(
    responses: DataFrame, source: str, lake: Lake, days: Sequence[date]
) -> DataFrame:
    entries = lake.ingest_logs[source].read(days)
    return entries.join(
        _filter_by_source(responses, source), list(DOWNLOAD_KEY), "left_semi"
    )


def store_elements(responses: DataFrame, lake: Lake) -> list[date]:
    """Store each element response independently and return the partition dates."""
    days = get_partition_dates(_filter_by_source(responses, ELEMENTS), "fetched_at")
    store_classified(
        _classify_new_responses(responses, ELEMENTS, lake, days), ELEMENTS, lake, days
    )
    return days


def build_element_report(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join element log entries with the number of rows stored for each response."""
    stored_keys = snapshots.selectExpr(
        "source_group AS name", "snapshot_at AS fetched_at"
    )
    return entries.join(
        stored_keys.groupBy(stored_keys.columns).count(), stored_keys.columns, "left"
    ).selectExpr(
        "name",
        "fetched_at",
        "result",
        "coalesce(count, 0) AS objects_written",
        f"{_ARCHIVED_CONDITION} AS archived",
    )


def summarise_by_group(report: DataFrame) -> DataFrame:
    """Aggregate an element report by source group."""
    results = ("written", "unchanged", "failed", "rejected")
    return report.groupBy("name").agg(
        *(F.count_if(F.col("result") == result).alias(result) for result in results),
        F.expr("sum(objects_written) AS objects_written"),
        F.expr("max(if(result = 'written', fetched_at, NULL)) AS last_written_at"),
    )


def ingest_elements(responses: DataFrame, lake: Lake) -> IngestResult:
    """Store the element responses first, then report their results, including any failures."""
    days = store_elements(responses, lake)
    report = build_element_report(
        _read_log_entries(responses, ELEMENTS, lake, days), lake.elements.read(days)
    )
    return _summarise_ingest(ELEMENTS, report, "objects_written")


def _held(lake: Lake, days: Sequence[date], external: DataFrame | None) -> DataFrame:
    """Return the volume and fetch time of each stored catalogue, including empty ones."""
    logged = lake.ingest_logs[CATALOGUE].read(days).filter("result = 'written'")
    downloads = [
        lake.catalogue.read(days).selectExpr("name", "snapshot_at AS fetched_at"),
        logged.select("name", "fetched_at"),
    ]
    if external is not None:
        external = external.filter(utc.day_of("snapshot_at").isin(*days))
        downloads.append(
            external.selectExpr("string(NULL) AS name", "snapshot_at AS fetched_at")
        )
    return union_all(downloads)


def _skip_daily_duplicates(classified: DataFrame, existing: DataFrame) -> DataFrame:
    """Mark duplicate downloads for the same volume and day as 'skipped'.

    An existing download takes precedence; otherwise the first valid one is kept. An existing
    catalogue with a null name is a full catalogue and covers every volume for that day.
    """
    valid = classified.filter("result = 'written'").selectExpr(
        "name", "fetched_at", "true AS is_new"
    )
    daily_cutoffs = materialized(
        existing.withColumn("is_new", F.lit(False))
        .unionByName(valid)
        .groupBy("name", utc.day_of("fetched_at").alias("day"))
        .agg(F.expr("min(struct(is_new, fetched_at)).fetched_at AS closed_at"))
    )
    full_catalogue_days = daily_cutoffs.filter("name IS NULL").selectExpr(
        "day", "true AS closed_for_all"
    )
    skip_condition = """closed_for_all OR fetched_at > closed_at
        OR (fetched_at < closed_at AND result = 'written')"""
    return (
        classified.withColumn("day", utc.day_of("fetched_at"))
        .join(daily_cutoffs, ["name", "day"], "left")
        .join(full_catalogue_days, "day", "left")
        .withColumn("result", F.expr(f"if({skip_condition}, 'skipped', result)"))
    )


def store_catalogue(
    responses: DataFrame, lake: Lake, held_elsewhere: DataFrame | None = None
) -> list[date]:
    """Store the first valid catalogue response per volume and UTC day, and return the input dates.

    Days with rows in the ``held_elsewhere`` snapshots are treated as already stored.
    """
    days = get_partition_dates(_filter_by_source(responses, CATALOGUE), "fetched_at")
    classified = _classify_new_responses(responses, CATALOGUE, lake, days)
    store_classified(
        _skip_daily_duplicates(classified, _held(lake, days, held_elsewhere)),
        CATALOGUE,
        lake,
        days,
    )
    return days


def ingest_catalogue(
    responses: DataFrame, lake: Lake, held_elsewhere: DataFrame | None = None
) -> IngestResult:
    """Store one catalogue per volume and day, and report the result of every response."""
    days = store_catalogue(responses, lake, held_elsewhere)
    counts = (
        lake.catalogue.read(days)
        .groupBy("name", F.col("snapshot_at").alias("fetched_at"))
        .agg(
            F.expr("count(*) AS objects"),
            F.expr("count_if(decay_date IS NULL) AS in_orbit"),
        )
    )
    report = (
        _read_log_entries(responses, CATALOGUE, lake, days)
        .join(counts, ["name", "fetched_at"], "left")
        .selectExpr(
            "name",
            "fetched_at",
            "snapshot_date",
            "result",
            "if(result = 'written', coalesce(objects, 0), NULL) AS objects",
            "if(result = 'written', coalesce(in_orbit, 0), NULL) AS in_orbit",
        )
    )
    return _summarise_ingest(CATALOGUE, report, "objects")


def ingest_all(responses: DataFrame, lake: Lake) -> list[IngestResult]:
    """Ingest the element and catalogue responses concurrently."""
    return run_concurrently(
        lake.spark,
        lambda: ingest_elements(responses, lake),
        lambda: ingest_catalogue(responses, lake),
    )
