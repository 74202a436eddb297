import io
import random
import re
import unicodedata
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    count_value_combinations,
    query_duckdb,
    sort_by_id,
    preserves_extra_columns,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def brute_force(rows):
    """Scan the corpus in ID order, removing previously seen lines and 25-word windows."""
    seen_lines = set()
    seen_windows = set()
    result = []
    for doc_id, text in sort_by_id(rows):
        removal_mask = bytearray(len(text))
        start, is_duplicate = 0, False
        for line in io.StringIO(text):
            # A blank line inherits the duplicate flag of the preceding line.
            if line_key := tuple(
                unicodedata.normalize("NFKC", line).casefold().split()
            ):
                is_duplicate = line_key in seen_lines
                seen_lines.add(line_key)
            removal_mask[start : start + len(line)] = [is_duplicate] * len(line)
            start += len(line)
        matches = list(re.finditer(r"(\S+)\s*", text))
        normalized = [
            unicodedata.normalize("NFKC", match[1]).casefold() for match in matches
        ]
        for i in range(len(matches) - 24):
            window = tuple(normalized[i : i + 25])
            start = matches[i].start()
            end = matches[i + 24].end()
            if window in seen_windows:
                removal_mask[start:end] = b"x" * (end - start)
            seen_windows.add(window)
        result.append(
            (
                doc_id,
                "".join(char for i, char in enumerate(text) if not removal_mask[i]),
            )
        )
    return Counter(result)


def test_removes_passage_within_line_and_reports_offsets(spark):
    passage = generate_text(1, 56)
    prefix = "😀 This one sentence is new. "
    duplicate = passage.upper().replace(" ", "  ") + " "
    rows = [
        (1, f"{generate_text(2, 8)}\n{passage}"),
        (2, f"{prefix}{duplicate}So is this."),
        (3, generate_text(2, 9)),
    ]
    actual = remove_repeated_passages(table(spark, rows)).sort("doc_id").collect()
    assert [row.text for row in actual] == [
        rows[0][1],
        f"{prefix}So is this.",
        rows[2][1],
    ]
    assert list(map(tuple, actual[1].removed_spans)) == [
        (len(prefix), len(prefix + duplicate), 1)
    ]
    assert [row.n_removed_chars for row in actual] == [0, len(duplicate), 0]


def test_fully_removes_passages_starting_and_ending_mid_sentence(spark):
    rows, expected = [], {}
    cases = [
        (size, sentence_len)
        for size in (24, 25, *range(51, 71))
        for sentence_len in (8, 22, 200)
    ]
    for source_id, (size, sentence_len) in enumerate(cases):
        tokens = [
            word + "." * (i % sentence_len == 0)
            for i, word in enumerate(words(source_id, 100), 1)
        ]
        prefix = f"😀 New\u00b4{source_id} "
        passage = " ".join(tokens[3 : 3 + size]) + " "
        rows += [
            (source_id, " ".join(tokens)),
            (1000 + source_id, f"{prefix}{passage}end{source_id}."),
        ]
        expected[source_id] = (rows[-2][1], [])
        deduped = (
            f"{prefix}end{source_id}.",
            [(len(prefix), len(prefix + passage), source_id)],
        )
        expected[1000 + source_id] = deduped if size >= 25 else (rows[-1][1], [])
    actual = remove_repeated_passages(table(spark, rows)).collect()
    assert {
        r.doc_id: (r.text, list(map(tuple, r.removed_spans))) for r in actual
    } == expected


def test_overlapping_and_edited_copies_match_brute_force(spark):
    rng = random.Random(1)
    base = generate_text(1, 200).split()
    texts = [
        "of " * 26,
        "of " * 90,
        " hip hip hooray " * 30,
        "\ufb01n " * 30,
        "FIN " * 25,
        " ",
    ]
    for _ in range(60):
        variant = base[rng.randrange(100) : rng.randrange(110, 200)]
        variant[rng.randrange(len(variant))] = rng.choice(base)
        texts += [" ".join(variant), " ".join(rng.choices("ab", (9, 1), k=80))]
    rows = list(enumerate(texts))
    actual = remove_repeated_passages(table(spark, rows)).collect()
    assert count_value_combinations(actual, "doc_id", "text") == brute_force(rows)


@pytest.mark.parametrize(("unit", "expected"), [("line", "d"), ("paragraph", "b\nd")])
def test_deduplicates_by_line_or_paragraph(spark, unit, expected):
    rows = [(1, "a\nb\n\nc"), (2, "A\nb\n\nb\nd")]
    actual = remove_repeated_passages(table(spark, rows), unit, window=None).collect()
    assert count_value_combinations(actual, "doc_id", "text") == Counter(
        [rows[0], (2, expected)]
    )


def test_removes_duplicate_lines_regardless_of_length(spark):
    rows = [(1, "Home\nfirst"), (2, "second\n HOME \n\n    indented\nhome")]
    _, actual = remove_repeated_passages(table(spark, rows)).sort("doc_id").collect()
    assert actual.text == "second\n    indented\n"
    assert list(map(tuple, actual.removed_spans)) == [(7, 15, 1), (28, 32, 1)]


@pytest.mark.parametrize(("window", "cut"), [(30, [2, 3]), (50, [3]), (None, [])])
def test_window_sets_minimum_duplicate_length_within_line(spark, window, cut):
    rows = [
        (1, generate_text(1, 99)),
        (2, f"{generate_text(1, 30)} two"),
        (3, f"{generate_text(1, 50)} three"),
    ]
    actual = remove_repeated_passages(table(spark, rows), window=window).collect()
    assert sorted(row.doc_id for row in actual if row.n_removed_chars) == cut


def test_removes_only_passages_when_unit_is_none(spark):
    rows = [(1, f"Home\n{generate_text(1, 25)}"), (2, f"{generate_text(1, 25)}\nHome")]
    actual = remove_repeated_passages(table(spark, rows), unit=None).collect()
    assert count_value_combinations(actual, "doc_id", "text") == Counter(
        [rows[0], (2, "Home")]
    )


def test_handles_edge_case_rows(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    long_text = generate_text(3, 100_000)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (6, None),
        (7, ""),
        (8, f"{long_text} {long_text}"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "n_removed_chars", "removed_spans"
    )
    actual = remove_repeated_passages(docs).collect()
    assert sum(row.n_removed_chars for row in actual) == 2 * len(text_a) + len(
        long_text
    )
    expected = [
        (None, ""),
        (5, text_a),
        (5, ""),
        (5, text_b),
        (6, None),
        (7, ""),
        (8, f"{long_text} "),
    ]
    assert count_value_combinations(actual, "doc_id", "text") == Counter(expected)
    assert preserves_extra_columns(actual)
    assert remove_repeated_passages(table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_tables):
    actual = queries.texts_without_repeated_passages(spark, sample_tables).collect()
    rows = query_duckdb(sample_tables, "SELECT doc_id, text FROM documents")
    assert count_value_combinations(actual, "doc_id", "text") == brute_force(rows)
