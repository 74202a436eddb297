"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    chat,
    decontamination,
    exact_dedup,
    html_text,
    line_dedup,
    near_dedup,
    pieces,
    substring_dedup,
    tables,
    text_filters,
    token_records,
    toxicity,
    vocabulary,
    warc,
)
from skyledger.llm.batches import counts_to_offsets
from skyledger.llm.minhash import MinHash
from skyledger.session import new_work_dir


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = tables.documents(spark, data_dir)
    model = toxicity.train(docs, tables.labels(spark, data_dir).filter(~is_held_out()))
    scored_df = toxicity.score(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    marked_df = exact_dedup.mark_exact_duplicates(tables.documents(spark, data_dir))
    return marked_df.withColumnRenamed("digest", "text_sha256")


EXACT_COPIES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with substituted values."""
    docs = tables.documents(spark, data_dir)
    benchmark = tables.benchmark(spark, data_dir)
    return decontamination.mark_leaks(docs, benchmark)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation and hash the content parsed back from the formatted text."""
    return chat.compute_digests(chat.format_conversations(turns))


CONVERSATION_DIGESTS_SQL = rf"""
WITH given AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), turns AS (
    SELECT *, row_number() OVER ordered AS place, role = lag(role) OVER ordered AS is_merged,
        if(role = 'assistant', text, '') AS masked
    FROM given
    WINDOW ordered AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(length(masked))::BIGINT AS loss_chars,
    sha256(string_agg(masked, '' ORDER BY place)) AS loss_sha256,
    sum(length(regexp_replace(text, '<[|\\]', '...', 'g'))
        + if(is_merged, {len(chat.SEPARATOR)}, {len(chat.START + chat.END) + 1} + length(role))
    )::BIGINT AS formatted_chars
FROM turns
GROUP BY conv_id
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word-bigram Jaccard similarity >= 0.8."""
    return near_dedup.mark_near_duplicates(
        tables.documents(spark, data_dir), MinHash(shingle_words=2)
    )


NEAR_COPIES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, len(shingles) AS n_shingles, shingles
    FROM (SELECT doc_id, if(len(words) < 2, words, list_distinct(
        [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingles FROM texts)
), postings AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report the removed spans."""
    deduped_df = substring_dedup.remove_repeated_passages(
        tables.documents(spark, data_dir)
    )
    return deduped_df.select("doc_id", "text", "n_removed_chars", "removed_spans")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and check that decoding reproduces its text."""
    encoded_df = pieces.encode(
        tables.documents(spark, data_dir), pieces.load_model(), round_trip=True
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed runs."""
    deduped_df = line_dedup.remove_repeated_lines(tables.documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_runs"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_text.extract_text(tables.pages(spark, data_dir))
    return pages.select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files on shared storage, then read back and index the records."""
    chunks = warc.build_page_chunks(
        tables.pages(spark, data_dir), captured_at=datetime.now(UTC)
    )
    archives = warc.write_archives(
        chunks, new_work_dir(spark, "archives"), in_order=True
    )
    return warc.build_record_index(warc.read_archives(archives, payloads=False)).drop(
        "record_id"
    )


ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
        max(page_id) OVER (PARTITION BY payload) AS response_id,
        payload_bytes >= 1000
            AND row_number() OVER (PARTITION BY payload ORDER BY page_id DESC) > 1 AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, response_id, NULL) AS refers_to, coalesce(url, 'about:blank') AS url,
    if(is_revisit, 1, greatest(ceil(payload_bytes / 1048576), 1))::INTEGER AS n_chunks
FROM payloads
"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to record files on shared storage, then read back and checksum them."""

    @F.arrow_udf("long")
    def checksum(sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().to_numpy().astype("<u4")
        bounds = pairwise(
            counts_to_offsets(sequences.value_lengths().to_numpy()).tolist()
        )
        return pa.array(
            (zlib.crc32(ids[start:end]) for start, end in bounds), pa.int64()
        )

    vocab = vocabulary.load_vocabulary("word_bpe_49k.json", by_word=True)
    dataset_dir = new_work_dir(spark, "records")
    token_records.write_texts(
        tables.documents(spark, data_dir), dataset_dir, vocab, end_id=2
    )
    return token_records.read_records(spark, dataset_dir).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        checksum("token_ids").alias("ids_crc32"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of five quality filters removes in all 120 orderings."""
    docs = tables.documents(spark, data_dir)
    labels = tables.labels(spark, data_dir)
    return text_filters.audit_text_filters(docs, labels)


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT step::INTEGER AS step, 'ABCDE'[step] AS letter FROM range(1, 6) AS steps(step)
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, filter_order[step] AS applied, contains(failed, applied) AS fails,
        translate(failed, filter_order[:step - 1], '') <> failed AS is_gone
    FROM judged, (FROM orders WHERE length(filter_order) = 5), letters
)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
    count(*) FILTER (fails AND NOT is_gone) AS removed,
    count(*) FILTER (fails AND is_gone) AS redundant,
    count(*) FILTER (failed = applied) AS unique_fails,
    count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, applied))::BIGINT AS shapley,
    applied AS "filter"
FROM fates
GROUP BY part, filter_order, step, applied
"""
