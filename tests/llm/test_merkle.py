import hashlib
import re
import shutil
from collections import Counter
from itertools import batched

import pytest
from pyspark.sql import functions as F

from skyledger.llm import merkle, tables
from tests.llm.corpus import (
    count_value_combinations,
    query_duckdb,
    preserves_extra_columns,
    table,
)

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes, fan_out):
    """Return the Merkle root and the sibling hashes along each leaf's path to the root."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for proof, (group, offset) in zip(
            proofs, (divmod(pos, fan_out) for pos in positions), strict=True
        ):
            proof += groups[group][:offset] + groups[group][offset + 1 :]
        nodes, positions = [sha256_hex(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def brute_force(rows, fan_out):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf(row),
        )

    rows_by_source = {}
    for row in sorted(rows, key=sort_key):
        rows_by_source.setdefault(row[1], []).append(row)
    subtrees = [
        tree(list(map(leaf, source_rows)), fan_out)
        for source_rows in rows_by_source.values()
    ]
    root, subroot_paths = tree([subroot for subroot, _ in subtrees], fan_out)
    return Counter(
        (row[0], leaf(row), subroot, root, sha256_hex(*leaf_path, *subroot_path))
        for source_rows, (subroot, leaf_paths), subroot_path in zip(
            rows_by_source.values(), subtrees, subroot_paths, strict=True
        )
        for row, leaf_path in zip(source_rows, leaf_paths, strict=True)
    )


def count_proof_digests(proofs):
    assert proofs.filter(merkle.folded_root("leaf", "proof") != F.col("root")).isEmpty()
    return Counter(
        map(tuple, proofs.withColumn("proof", merkle.proof_digest("proof")).collect())
    )


@pytest.mark.parametrize("fan_out", [3, 16])
def test_matches_brute_force_across_tree_shapes(spark, tmp_path, fan_out):
    # U+FF5E sorts before U+1F600 in UTF-8, but after it in UTF-16.
    sizes = {None: 2, "": 1, "a": 15, "B": 16, "é": 17, "～": 257, "😀": 33}
    sizes |= {f"site {i}": 1 + i % 3 for i in range(10)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 1000 - 500, source, "en", i, f"text {i}")
        for i, source in enumerate(sources)
    ]
    rows += [
        (None, "a", None, None, None),
        (None, "a", "", 0, ""),
        (7, "a", "-", 1, "é" * 500_000),
    ]
    rows += [(900, "B", "en", 3, text) for text in ("tie", "twice", "twice")]
    manifest = merkle.write_manifest(
        table(spark, rows, DOCUMENT_SCHEMA), str(tmp_path), fan_out=fan_out
    )
    expected = brute_force(rows, fan_out)
    assert count_proof_digests(manifest.proofs()) == expected
    assert {manifest.root} == {row[3] for row in expected}


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(
    spark, tmp_path
):
    row = (1, None, "en", 2, "hi")
    manifest = merkle.write_manifest(
        table(spark, [row], DOCUMENT_SCHEMA), str(tmp_path / "one")
    )
    assert count_proof_digests(manifest.proofs()) == {
        (1, *[leaf(row)] * 3, sha256_hex()): 1
    }
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    manifest = merkle.write_manifest(empty_df, str(tmp_path / "none"))
    assert manifest.root is None and manifest.verify(empty_df).isEmpty()


def test_copied_manifest_detects_modified_missing_and_new_documents(spark, tmp_path):
    rows = [(n, f"site {n % 2}", "en", 4, "Text") for n in range(40)] + [
        (None, None, "en", 0, "")
    ]
    rows += [(7, "site 1", "en", 3, "tie")]
    merkle.write_manifest(table(spark, rows, DOCUMENT_SCHEMA), str(tmp_path / "first"))
    copy_dir = shutil.copytree(tmp_path / "first", tmp_path / "a copy")
    manifest = merkle.open_manifest(spark, str(copy_dir))
    changed = [(0, "site 0", "en", 4, "text"), (1, "site 1", None, 4, "Text")]
    current_df = table(
        spark,
        [*changed, *rows[3:], rows[5], (99, "site 0", "en", 3, "new")],
        DOCUMENT_SCHEMA,
    )
    actual = manifest.verify(current_df).collect()
    assert len(actual) == len(rows)
    failed = {row.doc_id: row.folded_root is None for row in actual if not row.verified}
    assert failed == {0: False, 1: False, 2: True}
    unlisted = manifest.unlisted(current_df).collect()
    assert count_value_combinations(unlisted, "doc_id") == Counter(
        [(0,), (1,), (99,)]
    ) and preserves_extra_columns(unlisted)


def test_sample_matches_brute_force_without_shuffling_proofs(
    adaptive_spark, sample_tables, tmp_path, capsys
):
    docs = tables.documents(adaptive_spark, sample_tables)
    proofs = merkle.write_manifest(docs, str(tmp_path)).proofs()
    rows = query_duckdb(
        sample_tables, f"SELECT {', '.join(merkle.COLUMNS)} FROM documents"
    )
    assert count_proof_digests(proofs) == brute_force(rows, 16)
    proofs.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Join|SinglePartition", plan)
    assert plan.index("Window") < plan.index("Exchange")
