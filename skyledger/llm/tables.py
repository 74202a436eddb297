"""Readers for the text tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure_session


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` (0 or 1)."""
    return _read_table(spark, data_dir, "labels")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled web pages: ``page_id``, ``url`` and ``html``."""
    return _read_table(spark, data_dir, "pages")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return _read_table(spark, data_dir, "conversations")
