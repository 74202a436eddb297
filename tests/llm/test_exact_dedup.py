from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    count_value_combinations,
    query_duckdb,
    preserves_extra_columns,
    table,
)

LONG_TEXT = "word " * 400_000
ROWS = [
    *((1, "ab"), (2, "a b"), (3, "a\tb"), (None, "a\vb"), (4, "a\xa0b"), (5, "AB")),
    *((6, None), (7, ""), (8, " \r\n\f")),
    *((9, "twice"), (9, "twice"), (9, "same id")),
    *((10, LONG_TEXT + "x"), (11, LONG_TEXT + "y"), (12, LONG_TEXT + " x")),
]
EXPECTED = Counter(
    [
        *((1, 2, 4, False), (2, 2, 4, True), (3, 2, 4, False), (None, 2, 4, False)),
        *(
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 8, 3, False),
            (7, 8, 3, False),
            (8, 8, 3, True),
        ),
        *((9, 9, 2, True), (9, 9, 2, False), (9, 9, 1, True)),
        *((10, 12, 2, False), (11, 11, 1, True), (12, 12, 2, True)),
    ]
)


@pytest.mark.parametrize(
    "options",
    [{}, {"salts": 1}, {"digest": F.length}],
    ids=["default", "one salt", "collisions"],
)
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, options):
    marked_rows = mark_exact_duplicates(table(spark, ROWS), **options).collect()
    assert (
        count_value_combinations(marked_rows, "doc_id", "keep_id", "group_size", "kept")
        == EXPECTED
    )


def test_drops_duplicates_and_preserves_columns(spark):
    deduped_rows = drop_exact_duplicates(table(spark, ROWS)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [2, 4, 5, 8, 9, 9, 11, 12]
    assert preserves_extra_columns(deduped_rows)


def test_empty_input(spark):
    assert mark_exact_duplicates(table(spark, [])).isEmpty()
    assert drop_exact_duplicates(table(spark, [])).isEmpty()


def test_query_matches_sql_and_python_references(spark, sample_tables):
    actual = queries.exact_copies(spark, sample_tables).collect()
    assert Counter(map(tuple, actual)) == Counter(
        query_duckdb(sample_tables, queries.EXACT_COPIES_SQL)
    )
    groups = defaultdict(list)
    for doc_id, text in query_duckdb(
        sample_tables, "SELECT doc_id, text FROM documents"
    ):
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    assert set(map(tuple, actual)) == {
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    }
