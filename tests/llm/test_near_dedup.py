import random
from collections import Counter
from itertools import combinations

import pytest

from skyledger.llm import queries
from skyledger.llm.minhash import MinHash
from skyledger.llm.near_dedup import (
    TilingConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    count_value_combinations,
    query_duckdb,
    preserves_extra_columns,
    generate_text,
    table,
    words,
)


def brute_force(rows, shingle_size):
    """Cluster documents by the exact pairwise Jaccard similarity of their shingle sets."""
    shingles = {}
    for doc_id, text in rows:
        tokens = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if 100 * len(left_set & right_set) >= 80 * len(left_set | right_set):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return Counter(
        (key, len(shingles[key]), label, key == label)
        for key, label in component.items()
    )


def generate_near_duplicates():
    """Yield a large group straddling the threshold, a transitive chain, and texts sharing a passage."""
    rng = random.Random(0)
    base = words(0, 100)
    chain = words(1, 100)
    for i in range(150):
        edits = dict(
            zip(rng.sample(range(100), i % 9), words(100 + i, 9), strict=False)
        )
        yield [edits.get(pos, word) for pos, word in enumerate(base)]
    for i in range(30):
        chain = chain[6:] + words(300 + i, 6)
        yield chain
        yield words(2, 60) + words(400 + i, i)
    for i in range(40):
        boundary_words = words(500 + i, 41)
        yield from (boundary_words, boundary_words[: 33 - i % 2])


@pytest.mark.parametrize(
    ("size", "tiling"),
    [
        (2, TilingConfig(long_list=3, tile_postings=8, block_shingles=700)),
        (5, TilingConfig()),
    ],
)
def test_matches_brute_force_across_tiling_configs(spark, size, tiling):
    texts = list(map(" ".join, generate_near_duplicates()))
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    actual = mark_near_duplicates(
        table(spark, rows), MinHash(shingle_words=size), tiling
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, size)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(0, 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "One two"),
        (5, "one\nTWO "),
        (None, "one two"),
    ]
    rows += [(6, "É"), (7, "é"), (8, "twice"), (8, "twice"), (8, "tie")]
    rows += [(9, long_text), (10, long_text + "s")]
    expected = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
    expected += [(4, 1, 4, True), (5, 1, 4, False), (None, 1, 4, False)]
    expected += [
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 1, 8, False),
        *[(8, 1, 8, True)] * 2,
    ]
    expected += [(9, 99_996, 9, True), (10, 99_996, 9, False)]
    assert Counter(
        map(tuple, mark_near_duplicates(table(spark, rows)).collect())
    ) == Counter(expected)


def test_links_rows_by_unedited_text_and_deduplicates_once(spark):
    text = generate_text(1, 200)
    edited_text = generate_text(2, 50)
    before = [
        (1, text),
        (3, f"{text} more"),
        (None, f"{text} too"),
        (5, text),
        (5, "tie"),
    ]
    after = [
        (1, text),
        (2, edited_text),
        (3, f"{edited_text} now"),
        (None, "no id"),
        (5, "cut"),
        (6, None),
    ]
    after += [(7, "twice"), (7, "twice"), (8, ""), (8, "")]
    actual = drop_near_duplicates(
        table(spark, after), unedited=table(spark, before)
    ).collect()
    assert count_value_combinations(actual, "doc_id") == Counter(
        zip([1, None, 5, 6, 7, 8, 8])
    ) and preserves_extra_columns(actual)


def test_handles_empty_input(spark):
    assert mark_near_duplicates(table(spark, [])).isEmpty()


def test_query_matches_reference_sql(adaptive_spark, sample_tables):
    actual = queries.near_copies(adaptive_spark, sample_tables).collect()
    assert Counter(map(tuple, actual)) == Counter(
        query_duckdb(sample_tables, queries.NEAR_COPIES_SQL)
    )
