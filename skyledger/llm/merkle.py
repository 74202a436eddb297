"""Merkle manifest for a dataset: one root hash and a short inclusion proof per document.

Each document is a leaf. The leaves of each source form a tree ordered by ``doc_id``. The roots of
those trees (*subroots*), ordered by source, form the top-level tree that yields the *root*. Each
level is split into sibling groups of ``fan_out`` nodes, and a group's parent is the SHA-256 of its
concatenated hex digests.

Each level is computed with one window partitioned into blocks of whole groups, so no source has to
fit in a single task. A node reads its siblings with lag and lead at fixed offsets, masked by its
slot and the group size, and the first node of each group computes the parent hash. Only digests are
stored. Proofs are propagated top-down through the same windows, and the leaf proofs, which are
larger than the texts, are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.frames import union_with_label, lookup, union_all
from skyledger.session import materialized
from skyledger.sources.locations import Location

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_PATH_COLUMNS = ("subroot", "root", "proof")
_DOCUMENTS, _SOURCES = "documents", "sources"
_MANIFEST_FILE = "manifest.json"
_RUNS_PER_BLOCK = 16


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """Hash a row, encoding each value as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in columns)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, without needing the rest of the manifest."""
    return F.aggregate(
        proof, leaf, lambda acc, step: F.sha2(F.concat(step.left, acc, step.right), 256)
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.left, step.right))
    return F.sha2(F.array_join(siblings, ""), 256)


def _with_node_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, and that tree's ``width`` at this level.

    Range partitions are sorted and numbered in separate tasks, then offset by the number of nodes
    the tree has in preceding partitions.
    """
    sorted_nodes = nodes.repartitionByRange("tree", *order_by).sortWithinPartitions(
        "tree", *order_by
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    indexed = materialized(sorted_nodes.withColumns(id_columns))
    tree_window = Window.partitionBy("tree")
    cumulative_size = F.sum("size").over(tree_window.orderBy("range"))
    offsets = (
        indexed.groupBy("tree", "range")
        .agg(F.count("*").alias("size"), F.max("row").alias("last"))
        .withColumns(
            {
                "shift": cumulative_size - 1 - F.col("last"),
                "width": F.sum("size").over(tree_window),
            }
        )
    )
    with_offsets = indexed.join(offsets, ["tree", "range"])
    return with_offsets.selectExpr(*nodes.columns, "row + shift AS position", "width")


def _block_window(fan_out: int) -> WindowSpec:
    """Return a per-block window ordered by position, with null digests first on ties."""
    block = F.expr(f"position div {fan_out * _RUNS_PER_BLOCK}")
    return Window.partitionBy("tree", block).orderBy("position", F.isnotnull("digest"))


def _sibling_digests(fan_out: int) -> tuple[Column, Column]:
    """Return the concatenated digests of a node's left siblings and of its right siblings."""
    window = _block_window(fan_out)
    slot = F.col("position") % fan_out
    offsets = range(1, fan_out)
    group_size = F.least(F.lit(fan_out), F.col("width") - F.col("position") + slot)
    left = (
        F.when(slot >= offset, F.lag("digest", offset).over(window))
        for offset in reversed(offsets)
    )
    right = (
        F.when(slot + offset < group_size, F.lead("digest", offset).over(window))
        for offset in offsets
    )
    return F.concat_ws("", *left), F.concat_ws("", *right)


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Build the parent level for the trees that still have more than one node."""
    _, right = _sibling_digests(fan_out)
    return (
        nodes.filter("width > 1")
        .withColumn("others", right)
        .filter(F.col("position") % fan_out == 0)
        .selectExpr(
            "tree",
            "sha2(concat(digest, others), 256) AS digest",
            f"position div {fan_out} AS position",
            f"(width + {fan_out - 1}) div {fan_out} AS width",
        )
    )


def _read_levels(folder: Location) -> list[DataFrame]:
    return [folder.spark.read.parquet((folder / name).path) for name in folder.names()]


def _write_trees(leaves: DataFrame, folder: Location, fan_out: int) -> list[DataFrame]:
    """Write the numbered ``leaves`` and every level above them to Parquet, and return the levels."""
    levels: list[DataFrame] = []

    def write_level(nodes: DataFrame) -> None:
        path = (folder / f"level-{len(levels):02d}").path
        nodes.write.parquet(path)
        levels.append(folder.spark.read.schema(nodes.schema).parquet(path))

    write_level(leaves)
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while fan_out ** (len(levels) - 1) < max_width:
        write_level(_build_parent_level(levels[-1], fan_out))
    return levels


def _tree_roots(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the root ``digest`` and ``height`` of each tree."""
    roots_per_level = (
        nodes.filter("width = 1").select("tree", "digest") for nodes in levels
    )
    return union_with_label("height", dict(enumerate(roots_per_level)))


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, fan_out: int
) -> DataFrame:
    """Return the leaves with their proof paths, given the path of each tree's root.

    A parent's path is inserted as an extra row before its children and forward-filled into them.
    """
    left, right = _sibling_digests(fan_out)
    step = F.struct(left.alias("left"), right.alias("right"))
    fill_window = _block_window(fan_out).rowsBetween(Window.unboundedPreceding, 0)
    inherited_columns = {
        name: F.last(name, ignorenulls=True).over(fill_window) for name in _PATH_COLUMNS
    }
    proof = F.expr("if(width > 1, array_prepend(proof, step), proof)")
    parent_paths: list[DataFrame] = []
    for height in reversed(range(len(levels))):
        root_paths = roots.filter(F.col("height") == height).selectExpr(
            "tree", "0L AS position", *_PATH_COLUMNS
        )
        nodes = (
            union_all([levels[height], root_paths, *parent_paths], fill_missing=True)
            .withColumns(inherited_columns | {"step": step})
            .filter("digest IS NOT NULL")
            .withColumn("proof", proof)
        )
        parent_paths = [
            nodes.selectExpr(
                "tree", f"position * {fan_out} AS position", *_PATH_COLUMNS
            )
        ]
    return nodes


@dataclass(frozen=True)
class Manifest:
    """Stored Merkle trees over the ``columns`` of a dataset. ``root`` is None if it is empty."""

    folder: Location
    root: str | None
    columns: Sequence[str]
    fan_out: int

    def _proven(
        self, leaves: DataFrame, upper_levels: Sequence[DataFrame]
    ) -> DataFrame:
        source_levels = _read_levels(self.folder / _SOURCES)
        root = _tree_roots(source_levels).selectExpr(
            "*",
            "digest AS subroot",
            "digest AS root",
            f"CAST(array() AS {_PROOF_SCHEMA}) AS proof",
        )
        subroots = _propagate_proofs(source_levels, root, self.fan_out).selectExpr(
            "source_tree AS tree", "height", "digest AS subroot", "root", "proof"
        )
        leaf_proofs = _propagate_proofs(
            [leaves, *upper_levels], materialized(subroots), self.fan_out
        )
        return leaf_proofs.withColumnRenamed("digest", "leaf")

    def proofs(self) -> DataFrame:
        """Return each document's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level up to the root: the ``left`` and ``right`` sibling digests.
        """
        leaves, *upper_levels = _read_levels(self.folder / _DOCUMENTS)
        return self._proven(leaves, upper_levels).select(
            "doc_id", "leaf", *_PATH_COLUMNS
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the ``proofs``, each with a ``folded_root`` recomputed from the current ``docs``.

        ``verified`` is true if it equals the root. If no row of ``docs`` equals the original, the
        row with the same id is used, with ties broken by the smallest hash. If the id is missing,
        ``folded_root`` is null and ``verified`` is false. Ids are matched null-safely.
        """
        leaves, *upper_levels = _read_levels(self.folder / _DOCUMENTS)
        null_safe_id = F.struct("doc_id").alias("id")
        current = materialized(
            docs.select(null_safe_id, leaf_digest(self.columns).alias("digest"))
        )
        current_digests = (
            current.select("digest").distinct().withColumn("intact", F.lit(True))
        )
        fallback_digests = current.groupBy("id").agg(F.min("digest").alias("altered"))
        leaves = lookup(
            leaves.select("*", null_safe_id), current_digests, "digest", "left"
        )
        leaves = lookup(leaves, fallback_digests, "id", "left")
        computed_root = folded_root(F.expr("if(intact, leaf, altered)"), "proof")
        return (
            self._proven(leaves, upper_levels)
            .select(
                "doc_id", "leaf", *_PATH_COLUMNS, computed_root.alias("folded_root")
            )
            .withColumn("verified", F.expr("folded_root <=> root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the new or modified rows of ``docs``, whose hashes are not in the manifest."""
        known_digests = (
            _read_levels(self.folder / _DOCUMENTS)[0].select("digest").distinct()
        )
        return docs.join(
            known_digests, leaf_digest(self.columns) == known_digests["digest"], "anti"
        )


def write_manifest(
    docs: DataFrame, folder: str, columns: Sequence[str] = COLUMNS, fan_out: int = 16
) -> Manifest:
    """Hash the ``columns`` of every row and write the Merkle trees to a new ``folder``.

    Texts are never truncated, and null and empty values hash differently. A null ``source`` gets
    its own tree and sorts first, and a null ``doc_id`` sorts first within its source. Ties on id
    are broken by hash, and each duplicate row gets its own leaf. Other columns are ignored. An
    empty input produces a manifest with no root and no proofs.
    """
    if fan_out < 2:
        raise ValueError("a run needs room for at least two nodes")
    target = Location(docs.sparkSession, folder)
    # The tree key is never null and preserves the sort order of the sources.
    tree_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
    leaves = materialized(
        docs.select(tree_key, "doc_id", leaf_digest(columns).alias("digest"))
    )
    doc_levels = _write_trees(
        _with_node_positions(leaves, "doc_id", "digest"), target / _DOCUMENTS, fan_out
    )
    subroots = _tree_roots(doc_levels).selectExpr(
        "'' AS tree", "tree AS source_tree", "height", "digest"
    )
    source_levels = _write_trees(
        _with_node_positions(subroots, "source_tree"), target / _SOURCES, fan_out
    )
    root = source_levels[-1].agg(F.max("digest")).first()[0]
    metadata = {"root": root, "columns": list(columns), "fan_out": fan_out}
    target.publish_text(_MANIFEST_FILE, json.dumps(metadata))
    return Manifest(target, **metadata)


def open_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest, which may have been copied elsewhere. Fails if it was only partly written."""
    target = Location(spark, folder)
    return Manifest(target, **json.loads((target / _MANIFEST_FILE).read_text()))
