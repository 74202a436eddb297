"""Parse captured responses into typed snapshots. Queries that write data use a new work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.differences import compute_row_checksums, compare_row_counts
from skyledger.operators.frames import union_with_label, scalar_subquery
from skyledger.plans import archive, compaction, ingest
from skyledger.session import materialized, new_work_dir
from skyledger.sources import catalogue_csv, chunks, element_json, responses, tables
from skyledger.sources.lake import Lake
from skyledger.sources.responses import (
    CATALOGUE,
    DOWNLOAD_KEY,
    ELEMENTS,
    PAYLOAD_WRITE_OPTIONS,
)


def _load_payloads(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return responses.filter_usable_payloads(
        tables.download_responses(spark, folder), source
    )


def _create_temp_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_work_dir(spark, "lake"))


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response as ok, not modified, or an error with a reason."""
    classified = responses.classify(tables.download_responses(spark, folder))
    return classified.select(*DOWNLOAD_KEY, "outcome", "reason").distinct()


# Casting a BLOB to TEXT preserves printable ASCII and escapes all other bytes.
CLASSIFY_RESPONSES_SQL = r"""
SELECT DISTINCT source, name, fetched_at,
       CASE WHEN source = 'gp' AND status = 403
                 AND contains(content::TEXT, 'has not updated since your last successful')
                THEN 'not_modified'
            WHEN source = 'gp' AND status = 200
                 AND regexp_matches(content::TEXT, '^( |\\x0[9A-D])*\[') THEN 'ok'
            WHEN source = 'satcat' AND status = 200
                 AND starts_with(content::TEXT, 'OBJECT_NAME,') THEN 'ok'
            ELSE 'error' END AS outcome,
       CASE WHEN outcome <> 'error' THEN NULL
            WHEN status IS NULL THEN 'transport'
            WHEN status <> 200 THEN 'http_status'
            ELSE 'unexpected_body' END AS reason
FROM download_responses
"""


def parse_element_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse element payloads into typed records, skipping payloads with any errors."""
    return element_json.records(
        element_json.parse(_load_payloads(spark, folder, ELEMENTS))
    )


def parse_catalogue_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse catalogue payloads into typed records, skipping payloads with any errors."""
    return catalogue_csv.records(
        catalogue_csv.parse(_load_payloads(spark, folder, CATALOGUE))
    )


def _parse_in_chunks(
    payloads: DataFrame, payload_format: chunks.PayloadFormat, chunk_bytes: int
) -> DataFrame:
    chunked = chunks.cut(payloads.select(*DOWNLOAD_KEY, "content"), chunk_bytes)
    return chunks.parse(materialized(chunked, PAYLOAD_WRITE_OPTIONS), payload_format)


def parse_element_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = 1 << 15
) -> DataFrame:
    """Return the same records as ``parse_element_payloads``, parsing chunks in parallel."""
    payloads = _load_payloads(spark, folder, ELEMENTS)
    return element_json.records(
        _parse_in_chunks(payloads, element_json.FORMAT, chunk_bytes)
    )


def parse_catalogue_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = 1 << 15
) -> DataFrame:
    """Return the same records as ``parse_catalogue_payloads``, parsing chunks in parallel."""
    payloads = _load_payloads(spark, folder, CATALOGUE)
    return catalogue_csv.records(
        _parse_in_chunks(payloads, catalogue_csv.FORMAT, chunk_bytes)
    )


def payload_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payload that fails parsing, with the reason and its first invalid record."""
    parsed_elements = element_json.parse(_load_payloads(spark, folder, ELEMENTS))
    parsed_catalogue = catalogue_csv.parse(_load_payloads(spark, folder, CATALOGUE))
    return responses.get_rejected_payloads(parsed_elements).unionByName(
        responses.get_rejected_payloads(parsed_catalogue)
    )


def archive_raw_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw bytes of each usable download and return the manifest with checksums."""
    lake = _create_temp_lake(spark)
    archive.archive_payloads(tables.download_responses(spark, folder), lake)
    return archive.manifest(lake)


def replay_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the downloads, rebuild a snapshot store from the archive alone, and report counts."""
    archive_lake = _create_temp_lake(spark)
    rebuilt_lake = _create_temp_lake(spark)
    archive.archive_payloads(tables.download_responses(spark, folder), archive_lake)
    rejected = archive.replay(archive_lake, rebuilt_lake)
    return archive.build_replay_report(
        archive.manifest(archive_lake), rejected, rebuilt_lake.snapshot_rows()
    )


def ingest_element_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Archive, parse and store the element downloads, and report the outcome of each."""
    return ingest.ingest_elements(
        tables.download_responses(spark, folder), _create_temp_lake(spark)
    ).report


def ingest_catalogue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first valid catalogue per volume and new day; report each download's outcome."""
    raw_responses = tables.download_responses(spark, folder)
    existing = tables.read_catalogue_snapshots(spark, folder)
    return ingest.ingest_catalogue(
        raw_responses, _create_temp_lake(spark), held_elsewhere=existing
    ).report


def write_snapshot_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load downloads over a week old, rerun with all of them, and summarise the stored rows."""
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    week_ago = utc.add_duration(F.max("snapshot_at"), -utc.WEEK)
    lake = _create_temp_lake(spark)
    lake.add_snapshots(
        *(
            df.filter(F.col("snapshot_at") < scalar_subquery(df, week_ago))
            for df in snapshots
        )
    )
    lake.add_snapshots(*snapshots)
    return (
        lake.snapshot_rows()
        .groupBy("source", "name", "snapshot_at", "snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("norad_cat_id").alias("objects"),
        )
    )


STORED_DOWNLOADS_SQL = """
SELECT source, name, snapshot_at, (snapshot_at AT TIME ZONE 'UTC')::DATE AS snapshot_date,
       count(*) AS row_count, count(DISTINCT norad_cat_id) AS objects
FROM (
    SELECT 'gp' AS source, source_group AS name, snapshot_at, norad_cat_id FROM gp_snapshots
    UNION ALL
    SELECT 'satcat', 'satcat', snapshot_at, norad_cat_id FROM satcat_snapshots
)
GROUP BY ALL
"""


def compact_snapshot_store(
    spark: SparkSession, folder: str, age_days: int = 7
) -> DataFrame:
    """Write downloads separately, compact old partitions, and reconcile each day with the input."""
    snapshots = tables.read_element_snapshots(
        spark, folder
    ), tables.read_catalogue_snapshots(spark, folder)
    lake, reports = _create_temp_lake(spark), {}
    lake.add_snapshots(*snapshots, singly=True)
    file_counts = compaction.compact_snapshots(lake, age_days)
    lake.add_snapshots(*snapshots)
    for (source, store), input_df in zip(
        lake.snapshots.items(), snapshots, strict=True
    ):
        input_df = input_df.withColumn("snapshot_date", utc.day_of("snapshot_at"))
        key_cols = [
            name for name in (store.name, store.time) if name in input_df.columns
        ]
        download_key, dfs = F.struct(*key_cols), (
            input_df,
            store.read().select(input_df.columns),
        )
        reports[source] = (
            compare_row_counts(
                *(compute_row_checksums(df, "snapshot_date", *key_cols) for df in dfs)
            )
            .groupBy("snapshot_date")
            .agg(
                F.count_distinct(F.when(F.col("in_copy") > 0, download_key)).alias(
                    "downloads"
                ),
                F.expr("sum(in_copy) AS row_count"),
                F.expr("sum(abs(in_copy - in_original)) AS rows_differing"),
            )
        )
    row_counts = union_with_label("source", reports)
    return file_counts.join(row_counts, ["source", "snapshot_date"], "full").select(
        *(
            "source",
            "snapshot_date",
            "compacted",
            "downloads",
            "row_count",
            "rows_differing",
        ),
        *("files_before", "files_after"),
    )


# Omits the file counts, which depend on how the data is partitioned across tasks.
COMPACTED_DAYS_SQL = f"""
SELECT source, snapshot_date,
       max(snapshot_date) OVER (PARTITION BY source) - snapshot_date > 7 AS compacted,
       count(*) AS downloads, sum(row_count)::BIGINT AS row_count, 0 AS rows_differing
FROM ({STORED_DOWNLOADS_SQL}) GROUP BY source, snapshot_date
"""
