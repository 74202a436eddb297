"""Store token sequences as length-delimited binary records, with an index for random access.

A dataset is a folder of shards in the ``record_files`` format, written by tasks in parallel. The
small ``shards`` manifest table is written last and commits the dataset. It holds each shard's
global record and token offsets, and stores file names rather than paths so datasets are portable.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import batches, record_files
from skyledger.llm.documents import text_or_empty
from skyledger.llm.vocabulary import Vocabulary, make_encoder
from skyledger.session import materialized
from skyledger.sources.locations import Location, resolve_arrow_path

SHARD_BYTES = 256 << 20

_SHARDS_SCHEMA = "shard string, records long, tokens long, bytes long"
_INDEX_SCHEMA = "record long, start long, shard string, offset long, length long"
_SEQUENCES_SCHEMA = "record long, start long, doc_id long, token_ids array<int>"
_OPEN_FILES, _FETCHED_BYTES = 256, 1 << 20


def _sort_and_write_shards(
    df: DataFrame,
    to_token_ids: Callable[[pa.Array], pa.Array],
    folder: str,
    shard_bytes: int,
) -> DataFrame:
    """Range-partition and sort by ``doc_id``, then encode and write each partition's content."""
    spark = df.sparkSession
    target = Location(df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    batches.limit_arrow_batch_size(spark)
    target.create_folder()
    uri = target.uri()
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("content"))

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sequences = (
            (batch["doc_id"], to_token_ids(batch["content"]))
            for batch in record_batches
        )
        records = chain.from_iterable(starmap(record_files.serialised, sequences))
        prefix = f"part-{TaskContext.get().partitionId():08d}"
        for shard in record_files.write_shards(records, uri, prefix, shard_bytes):
            yield pa.RecordBatch.from_pylist([shard])

    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialized(sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA))
    # The unpartitioned window is safe because there is only one row per shard.
    offset_cols = {
        f"first_{unit}": F.sum(f"{unit}s").over(Window.orderBy("shard"))
        - F.col(f"{unit}s")
        for unit in ("record", "token")
    }
    shards_df.withColumns(offset_cols).write.parquet((target / "shards").path)
    return shards(spark, folder)


def write_records(
    sequences: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one record per ``doc_id`` and ``token_ids`` row to a new folder; return the manifest.

    Records are sorted by ascending id, nulls last, with ties broken by a hash of the content.

    Null ``token_ids`` become an empty sequence; a null or negative token id raises an error. A null
    ``doc_id`` is preserved. Duplicate ids and rows each produce a record, and sequences are never
    split. Other columns are ignored, and an empty input produces a dataset with no shards.
    File writes are atomic, and task retries are idempotent.
    """
    content = F.col("token_ids").cast("array<int>").alias("content")
    content_df = sequences.select(F.col("doc_id").cast("long"), content)
    return _sort_and_write_shards(
        content_df, lambda token_ids: token_ids, folder, shard_bytes
    )


def write_texts(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full ``text`` as in ``encode`` and write it as in ``write_records``.

    Null text is treated as empty. Token ids stream straight to the files without becoming rows.
    """
    content_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("content")
    )
    return _sort_and_write_shards(
        content_df,
        make_encoder(docs.sparkSession, vocabulary, end_id),
        folder,
        shard_bytes,
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each ``shard`` with its sizes, ``first_record`` and ``first_token``."""
    return spark.read.parquet((Location(spark, folder) / "shards").path)


def _partition_by_shard(spark: SparkSession, folder: str) -> DataFrame:
    shards_df = shards(spark, folder)
    return shards_df.repartition(max(shards_df.count(), 1))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``record`` number with its global token ``start``, ``doc_id`` and ``token_ids``.

    Shards are streamed without using the index. A corrupt or truncated shard raises an error.
    """
    uri = Location(spark, folder).uri()

    def read_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in record_batches for row in batch.to_pylist()):
            record_no = shard["first_record"]
            start = shard["first_token"]
            name = shard["shard"]
            frame_stream = record_files.read_frames(f"{uri}/{name}", shard["bytes"])
            for frames in record_files.batch_frames(frame_stream):
                doc_ids, token_ids = record_files.parse_frames(frames, repeat(name))
                starts = start + token_ids.offsets.to_numpy().astype(np.int64)
                positions = {
                    "record": record_no + np.arange(len(frames)),
                    "start": starts[:-1],
                }
                yield pa.record_batch(
                    positions | {"doc_id": doc_ids, "token_ids": token_ids}
                )
                record_no = record_no + len(frames)
                start = starts[-1]

    return _partition_by_shard(spark, folder).mapInArrow(
        read_partition, _SEQUENCES_SCHEMA
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``record``'s token ``start`` and its frame's ``shard``, ``offset``, ``length``."""
    uri = Location(spark, folder).uri()

    def read_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in record_batches for row in batch.to_pylist()):
            byte_offsets, token_offsets = record_files.read_index(
                f"{uri}/{shard['shard']}"
            )
            yield pa.record_batch(
                {
                    "record": shard["first_record"] + np.arange(shard["records"]),
                    "start": shard["first_token"] + token_offsets[:-1],
                    "shard": pa.repeat(shard["shard"], shard["records"]),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                }
            )

    return _partition_by_shard(spark, folder).mapInArrow(read_partition, _INDEX_SCHEMA)


def fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read only the records listed in ``index_df``, preserving its row order."""
    uri = Location(index_df.sparkSession, folder).uri()

    def fetch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_path(uri)
        open_cached = lru_cache(_OPEN_FILES)(filesystem.open_input_file)

        def read_frame(shard: str, offset: int, length: int) -> bytes:
            return open_cached(f"{path}/{shard}{record_files.RECORDS}").read_at(
                length, offset
            )

        for batch in filter(len, record_batches):
            for row_slice in batches.slices_by_size(
                batch["length"].to_numpy(), _FETCHED_BYTES
            ):
                record_nos, starts, *locations = batch[row_slice].columns
                frames = list(
                    map(read_frame, *(column.to_pylist() for column in locations))
                )
                columns = [
                    record_nos,
                    starts,
                    *record_files.parse_frames(frames, locations[0]),
                ]
                yield pa.record_batch(
                    columns, ["record", "start", "doc_id", "token_ids"]
                )

    entries_df = index_df.select("record", "start", "shard", "offset", "length")
    return entries_df.mapInArrow(fetch_partition, _SEQUENCES_SCHEMA)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in an order determined only by ``seed``. Only the index is shuffled."""
    total_bytes = shards(spark, folder).agg(F.sum("bytes")).first()[0] or 0
    # Index entries are far smaller than their records, so Spark would over-coalesce partitions.
    num_partitions = max(
        math.ceil(total_bytes / SHARD_BYTES), spark.sparkContext.defaultParallelism
    )
    sort_keys = F.xxhash64(F.lit(seed), "record"), "record"
    index_df = read_index(spark, folder).repartitionByRange(num_partitions, *sort_keys)
    return fetch_records(index_df.sortWithinPartitions(*sort_keys), folder)
