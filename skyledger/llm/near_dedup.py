"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Each document is indexed under its tokens, which are (coordinate, value) pairs. Candidate pairs are
those that collide in at least T posting lists. Two optimisations avoid an all-pairs comparison:

- **Prefix filtering.** A document skips its T - 1 longest lists. Two documents that share T lists
  still share one that neither skips, where collisions are counted directly on the signatures.
  This prunes the tokens that come from common phrases and shared passages.
- **Skip merging.** The members of a long list are first compared with its most central member, the
  hub. The full merge then skips members that are already connected, so the cost of a large cluster
  of near duplicates is linear in its size.

Posting lists are split into bounded tiles, and candidate pairs are never materialised as rows.
Each document is shuffled only to the blocks where it has a candidate, and every edge is verified
there against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batch_size, align_batches_to_groups
from skyledger.llm.documents import (
    broadcast_if_small,
    doc_id_from_key,
    select_keyed_texts,
    transform_documents,
    row_key,
)
from skyledger.llm.minhash import MinHash
from skyledger.operators.frames import lookup
from skyledger.operators.graphs import build_star_forest
from skyledger.session import materialized, releasing_shuffles


@dataclass(frozen=True)
class TilingConfig:
    """Settings for partitioning the work. They do not affect the result."""

    long_list: int = 16
    tile_postings: int = 4096
    block_shingles: int = 250_000


def _node_partition(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_partitions)


def _original_texts(docs: DataFrame, unedited: DataFrame) -> DataFrame:
    """Return the original texts of edited documents, with the current row's key as ``owner``."""

    def get_unambiguous_keys(rows: DataFrame) -> DataFrame:
        by_id = rows.select("doc_id", row_key().alias("key")).groupBy("doc_id")
        key_bounds = by_id.agg(F.min("key").alias("key"), F.max("key").alias("last"))
        return key_bounds.filter("key = last").drop("last").hint("merge")

    current_keys = get_unambiguous_keys(docs).withColumnRenamed("key", "owner")
    edited_keys = (
        get_unambiguous_keys(unedited)
        .join(current_keys, "doc_id")
        .filter("key != owner")
        .drop("doc_id")
    )
    return materialized(
        select_keyed_texts(unedited).join(edited_keys.hint("merge"), "key")
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's MinHash signature and assign it a unique ``node`` id."""

    @F.arrow_udf(
        "n_shingles long, set_digest binary, tokens array<long>, sketch binary"
    )
    def signature_udf(texts: pa.Array) -> pa.Array:
        return minhash.sign(texts)

    signatures = texts.withColumn("signed", signature_udf("text")).select(
        "key", "owner", "signed.*"
    )
    with_node_ids = signatures.withColumn("node", F.monotonically_increasing_id())
    return materialized(with_node_ids, {"parquet.enable.dictionary": False})


def _prefix_postings(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return the postings that pass the prefix filter, for one node per distinct shingle set."""
    tokens = signatures.select(F.explode("tokens").alias("token"))
    list_lengths = (
        tokens.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    )
    representatives = signatures.groupBy("set_digest").agg(
        F.min("node").alias("node"), F.first("tokens").alias("tokens")
    )
    postings = lookup(
        representatives.select("node", F.explode("tokens").alias("token")),
        list_lengths,
        "token",
    )
    node_window = Window.partitionBy("node")
    return (
        postings.withColumn(
            "place", F.row_number().over(node_window.orderBy(F.desc("length"), "token"))
        )
        .filter(F.col("place") >= min_collisions)
        .withColumn(
            "centrality",
            F.max("place").over(node_window) - 1 / F.min("length").over(node_window),
        )
        .join(signatures.select("node", "n_shingles"), "node")
        .select("token", "node", "n_shingles", "centrality")
    )


def _assign_hubs_and_blocks(
    signatures: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> DataFrame:
    """Return the nodes that share a posting list, with their ``tokens``, ``hub`` and ``block``.

    A node takes the hub of its longest list. Near duplicates tend to have the same hub, so deriving
    blocks from the hub keeps them co-located.
    """
    postings = materialized(_prefix_postings(signatures, minhash.min_collisions))
    list_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"),
        F.max(F.struct("centrality", "node")).node.alias("hub"),
    )
    nodes = materialized(
        lookup(
            postings.select("token", "node"), list_stats.filter("length > 1"), "token"
        )
        .groupBy("node")
        .agg(
            F.collect_list("token").alias("tokens"),
            F.max(F.struct("length", "hub")).alias("top"),
        )
        .select("node", "tokens", "top.*")
        .join(signatures.select("node", "key", "n_shingles", "sketch"), "node")
    )
    num_blocks = F.ceil(F.sum("n_shingles") / tiling.block_shingles).alias("blocks")
    large_hubs = materialized(nodes.groupBy("hub").agg(num_blocks).filter("blocks > 1"))
    block_id = F.xxhash64("hub", _node_partition(F.col("blocks")))
    return nodes.join(large_hubs, "hub", "left").withColumn("block", block_id)


def _build_hub_tiles(nodes: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Build one tile per block, in which members of long posting lists are compared with their hub."""
    members = nodes.filter(F.col("length") > tiling.long_list)
    hubs = members.selectExpr("block AS tile", "0 AS label", "hub AS node").distinct()
    return members.selectExpr("block AS tile", "1 AS label", "node").union(hubs)


def _build_posting_list_tiles(
    labelled_nodes: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Build tiles covering every pair in a posting list, unless both have its most common label."""
    postings = labelled_nodes.select(
        "node", "label", F.explode("tokens").alias("token")
    )
    label_counts = postings.groupBy("token", "label").agg(F.count("*").alias("members"))
    list_stats = label_counts.groupBy("token").agg(
        F.max(F.struct("members", "label")).label.alias("usual"),
        F.ceil(F.max("members") / tiling.tile_postings).alias("inner"),
        F.ceil((F.sum("members") - F.max("members")) / tiling.tile_postings).alias(
            "outer"
        ),
    )
    # Minority labels fill the first partitions and are paired with every partition. Partitions
    # of the majority (most common) label are paired only with the minority partitions.
    majority_parts = F.col("inner")
    minority_parts = F.col("outer")
    is_majority = F.col("label") == F.col("usual")
    own_part = F.when(
        is_majority, minority_parts + _node_partition(majority_parts)
    ).otherwise(_node_partition(minority_parts))
    paired_parts = F.sequence(
        F.lit(0),
        F.when(is_majority, minority_parts).otherwise(minority_parts + majority_parts)
        - 1,
    )
    tile_id = F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other"))
    return (
        lookup(postings, list_stats.filter(minority_parts > 0), "token")
        .select(
            "token",
            "label",
            "node",
            own_part.alias("own"),
            F.explode(paired_parts).alias("other"),
        )
        .select(tile_id.alias("tile"), "label", "node")
    )


def _map_tiles(
    rows: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    tiles = rows.repartition("tile").sortWithinPartitions("tile", "label", "node")
    return tiles.mapInArrow(
        lambda batches: map(compare, align_batches_to_groups(batches, "tile")), schema
    )


def _find_verified_edges(
    tiles: DataFrame, labelled_nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find candidates by counting collisions within ``tiles``, then verify them on their texts."""
    tiles_with_sketches = tiles.join(
        labelled_nodes.select("node", "block", "n_shingles", "sketch"), "node"
    )
    block_pair_id = F.xxhash64(
        F.least("own", "other"), F.greatest("own", "other")
    ).alias("tile")
    candidates = materialized(
        _map_tiles(
            tiles_with_sketches,
            minhash.colliding,
            "node long, own long, others array<long>",
        )
        .groupBy("node", "own")
        .agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
        .withColumn("other", F.explode("others"))
        .select("node", block_pair_id)
        .join(labelled_nodes.select("node", "key", "label", "sketch"), "node")
    )
    candidate_texts = texts.drop("owner").join(
        broadcast_if_small(candidates.select("key")), "key", "semi"
    )
    candidates_with_text = candidates.join(
        candidate_texts.dropDuplicates(["key"]), "key"
    ).drop("key")
    return _map_tiles(candidates_with_text, minhash.linked, "high long, low long")


def _with_component_labels(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Add ``label``, the smallest node id in each node's known connected component."""
    joined = nodes.join(
        forest.selectExpr("high AS node", "low AS label"), "node", "left"
    )
    return joined.withColumn("label", F.coalesce("label", "node"))


def _build_spanning_forest(
    signatures: DataFrame,
    texts: DataFrame,
    seed_edges: DataFrame,
    minhash: MinHash,
    tiling: TilingConfig,
) -> DataFrame:
    """Connect nodes in two passes: by ``seed_edges`` and hub matches, then by the remaining pairs."""
    nodes = _assign_hubs_and_blocks(signatures, minhash, tiling)
    singletons = nodes.withColumn("label", F.col("node"))
    hub_edges = _find_verified_edges(
        _build_hub_tiles(nodes, tiling), singletons, texts, minhash
    )
    forest = build_star_forest(materialized(hub_edges.unionByName(seed_edges)))
    labelled_nodes = _with_component_labels(nodes, forest)
    remaining_edges = materialized(
        _find_verified_edges(
            _build_posting_list_tiles(labelled_nodes, tiling),
            labelled_nodes,
            texts,
            minhash,
        )
    )
    return build_star_forest(forest.union(remaining_edges))


def _edit_edges(signatures: DataFrame) -> DataFrame:
    """Return edges between each row's shingle sets before and after editing."""
    representatives = (
        signatures.groupBy("set_digest").agg(F.min("node").alias("node")).hint("merge")
    )
    set_owners = signatures.select(
        "set_digest", F.coalesce("owner", "key").alias("owner")
    )
    endpoints = F.max("node").alias("high"), F.min("node").alias("low")
    return (
        lookup(set_owners, representatives, "set_digest")
        .groupBy("owner")
        .agg(*endpoints)
        .filter("high > low")
    )


def _find_connected_components(
    docs: DataFrame, minhash: MinHash, tiling: TilingConfig, unedited: DataFrame | None
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs)
    texts = texts.withColumn("owner", F.lit(None).cast(texts.schema["key"].dataType))
    with releasing_shuffles(docs.sparkSession):
        if unedited is not None:
            texts = texts.unionByName(_original_texts(docs, unedited))
        signatures = _compute_signatures(texts, minhash)
        non_empty = signatures.filter("n_shingles > 0")
        seed_edges = (
            _edit_edges(non_empty).drop("owner").filter(F.lit(unedited is not None))
        )
        forest = _build_spanning_forest(non_empty, texts, seed_edges, minhash, tiling)
    row_id = F.when(F.isnull("owner"), F.struct("key", "node"))
    current_rows = signatures.filter("owner IS NULL").select(
        "set_digest", "n_shingles", row_id.alias("row")
    )
    distinct_sets = non_empty.groupBy("set_digest").agg(
        F.min("node").alias("node"), F.min(row_id).alias("first")
    )
    distinct_sets = materialized(_with_component_labels(distinct_sets, forest))
    canonical_by_label = distinct_sets.groupBy("label").agg(
        F.min("first").alias("first")
    )
    canonical_by_set = lookup(
        distinct_sets.select("set_digest", "label"), canonical_by_label, "label"
    )
    members = current_rows.join(canonical_by_set, "set_digest", "left")
    return members.withColumn("first", F.coalesce("first", "row")).select(
        "row.key",
        "n_shingles",
        doc_id_from_key("first.key").alias("component_id"),
        (F.col("row") == F.col("first")).alias("kept"),
    )


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tiling: TilingConfig = TilingConfig(),
    unedited: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Near duplicates are grouped into connected components. Each is identified by its smallest id,
    which is the document kept. Null, empty and blank texts have no shingles and match nothing. Null
    ids sort last. Of rows that share an id or are identical, at most one is kept per component.
    Texts are never truncated. Other columns are ignored. An empty input returns an empty result.

    Line deduplication removes exactly the content that near duplicates share. If the ``unedited``
    documents are given, each row is therefore also matched on the original text for its id, unless
    that id is null or has multiple distinct texts in either table.
    """
    components = _find_connected_components(docs, minhash, tiling, unedited)
    return components.select(
        doc_id_from_key("key").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tiling: TilingConfig = TilingConfig(),
    unedited: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` marks as kept, with all their columns."""
    by_key = _find_connected_components(docs, minhash, tiling, unedited).groupBy("key")
    keep_flags = by_key.agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    duplicate_keys = broadcast_if_small(materialized(keep_flags.filter("NOT all_stay")))
    join_condition = row_key() == duplicate_keys["key"]
    partly_kept_keys = duplicate_keys.filter("one_stays")
    unaffected_docs = docs.join(duplicate_keys, join_condition, "anti")
    if partly_kept_keys.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        transform_documents(
            docs.join(partly_kept_keys, join_condition, "semi"), _drop_identical_rows
        )
    )


def _drop_identical_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("copy = 1")
