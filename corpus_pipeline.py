"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the data directory. Stages never
truncate text, pass extra columns through, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    pieces,
    tables,
    toxicity,
)
from skyledger.llm.minhash import MinHash
from skyledger.llm.queries import is_held_out
from skyledger.session import materialized, scratch_space, start


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop toxic rows.

    Null and empty texts are kept. Each row is scored independently by its most toxic sentence,
    regardless of length, so null ids, duplicate ids and duplicate rows need no special handling.
    """
    labels = tables.labels(spark, sf_dir).filter(~is_held_out())
    return toxicity.drop_toxic(
        docs, toxicity.train(tables.documents(spark, sf_dir), labels)
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty.

    Texts that were already null or blank are kept. Null ids sort last, ties on id are broken by a
    hash of the text, and a duplicate row counts as a later occurrence. ``n_chars`` is recomputed.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the smallest id in each cluster of documents sharing 80% of their five-word shingles.

    Line deduplication has already removed the lines that near-duplicates share, so documents are
    matched on both their current text and their original text in ``sf_dir``. Texts without words
    belong to no cluster and are kept. Null ids sort last, and only one row per cluster is kept
    even if ids or whole rows are duplicated.
    """
    return near_dedup.drop_near_duplicates(
        docs, minhash, unedited=tables.documents(spark, sf_dir)
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Rows are checked independently, so null ids, duplicate ids and
    duplicate rows need no special handling.
    """
    return decontamination.drop_leaks(docs, tables.benchmark(spark, sf_dir))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids; null or empty text has no tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the text. Nothing is truncated, and
    all rows are kept, including duplicates.
    """
    return pieces.encode(docs, pieces.load_model(), round_trip=True).drop("text")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory, write the output and clean up intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="new Parquet folder for the token ids")
    args, spark = parser.parse_args(), start()
    with scratch_space(spark):
        run(spark, args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
