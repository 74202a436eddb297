import random
import re
from collections import Counter
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.filter_audit import PackedCounters, audit_filters
from skyledger.llm.text_filters import audit_text_filters, evaluate_filters
from tests.llm.corpus import query_duckdb, table, words

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    def get_sort_key(row_id):
        return row_id is None, row_id or 0

    text = text or ""
    tokens = text.encode().split()
    failures = {
        "A": len(tokens) < 200,
        "B": 100 * len(set(tokens)) < 50 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": set(text) & set("#$%&*|"),
        "E": any(
            (row[1] or "") == text and get_sort_key(row[0]) < get_sort_key(doc_id)
            for row in rows
        ),
    }
    return {name for name in failures if failures[name]}


def simulate_filter_cascades(group_key, docs):
    """Compute the expected audit rows by applying the filters sequentially in every order.

    Each document is represented by the set of its failed filters and its labels.
    """
    steps, shapley = [], Counter()
    for order in map("".join, permutations("ABCDE")):
        remaining = docs
        for step, name in enumerate(order, 1):
            failing, removed = (
                [doc for doc in subset if name in doc] for subset in (docs, remaining)
            )
            remaining = [doc for doc in remaining if name not in doc]
            exclusive_count = sum(doc - {"good", "toxic"} == {name} for doc in docs)
            removed_per_label = (
                sum(label in doc for doc in removed) for label in ("good", "toxic")
            )
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                exclusive_count,
                *removed_per_label,
            )
            steps.append((name, (group_key, order, step, *counts)))
            shapley[name] += len(removed)
    return [(*row, shapley[name], name) for name, row in steps]


def test_audit_matches_simulation_for_all_masks_and_edge_cases(spark):
    rng, texts = random.Random(0), [None, "", " ", " ".join(words(0, 100_000))]
    for seed, (count, repeats, case, suffix) in enumerate(
        product((9, 210), (1, 3), "ul", "|.")
    ):
        text = " ".join(words(seed, count // repeats) * repeats) + suffix
        texts += [text.upper() if case == "u" else text] * rng.randint(2, 4)
    rows = [(n, text, rng.choice(["en", "", None])) for n, text in enumerate(texts)]
    rows += [
        (None, texts[5], "en"),
        (None, "only here", "fr"),
        rows[4],
        (4, "a tie", "en"),
    ]
    labels = [(rng.randrange(70), *rng.choices([0, 1, None], k=2)) for _ in range(60)]
    docs_by_lang = {}
    for doc_id, text, lang in rows:
        doc_labels = [label for label in labels if label[0] == doc_id]
        label_names = {
            name
            for i, name in ((1, "good"), (2, "toxic"))
            for label_row in doc_labels
            if label_row[i] == 1
        }
        docs_by_lang.setdefault(lang or "", []).append(
            get_failed_filters(doc_id, text, rows) | label_names
        )
    assert (
        len(
            {frozenset("ABCDE") & doc for docs in docs_by_lang.values() for doc in docs}
        )
        == 32
    )
    input_dfs = table(spark, rows, DOCUMENTS), table(
        spark, [*labels, (None, 1, 1)], LABELS
    )
    expected = Counter(
        row
        for key, docs in docs_by_lang.items()
        for row in simulate_filter_cascades(key, docs)
    )
    assert Counter(map(tuple, audit_text_filters(*input_dfs).collect())) == expected


def test_filter_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(200)]
    cases = {
        "\v".join(unique_words): "",
        " ".join(unique_words[:199]) + "\xa0more": "A",
        " ".join(unique_words[:100] * 2): "",
        " ".join(unique_words[:100] * 2 + ["w0"]): "B",
        " ".join(unique_words[:100] * 2 + ["W0"]): "",
        "ABC" + "😀" * 96 + "É": "A",
        "ABC" + "😀" * 96: "AC",
    }
    actual = (
        evaluate_filters(table(spark, enumerate(cases)), F.lit(""))
        .sort("doc_id")
        .collect()
    )
    assert ["".join(name for name in "ABCDE" if row[name]) for row in actual] == [
        *cases.values()
    ]


def test_large_counts_do_not_overflow_into_adjacent_field():
    counters = PackedCounters(["short", "spam"], ["good"])
    large_count = 2**61
    total = (
        counters.of_mask(0b111) + 2 * counters.of_mask(0)
    ) * large_count + counters.of_mask(0b001)
    report = {
        name: column.tolist() for name, column in counters.unpacked(total).items()
    }
    assert report["filter_order"] == ["short,spam"] * 2 + ["spam,short"] * 2
    assert report["kept"] == [
        2 * large_count,
        2 * large_count,
        2 * large_count + 1,
        2 * large_count,
    ]
    assert report["removed"] == [large_count + 1, 0, large_count, 1]
    assert report["good_lost"] == [large_count, 0, large_count, 0]
    assert report["shapley"] == [
        large_count + 2,
        large_count,
        large_count,
        large_count + 2,
    ]
    with pytest.raises(OverflowError):
        counters.unpacked(counters.of_mask(0b001) * 2**62)


def test_handles_custom_filters_and_empty_input(spark):
    filters = {"even": F.expr("id % 2 = 0"), "large": F.expr("nullif(id, 9) > 5")}
    report_df = audit_filters(spark.range(10), filters, F.lit(None)).filter("step = 2")
    actual = report_df.select(
        "part", "filter", "kept", "removed", "redundant"
    ).collect()
    assert sorted(map(tuple, actual)) == [("", "even", 4, 3, 2), ("", "large", 4, 1, 2)]
    assert audit_text_filters(
        table(spark, [], DOCUMENTS), table(spark, [], LABELS)
    ).isEmpty()


def test_query_matches_sql_reference(adaptive_spark, sample_tables):
    actual = queries.filter_interactions(adaptive_spark, sample_tables).collect()
    expected = query_duckdb(sample_tables, queries.FILTER_INTERACTIONS_SQL)
    assert len(actual) == 4 * 600 and Counter(map(tuple, actual)) == Counter(expected)
