import random
from collections import Counter
from os.path import commonprefix

import pytest

from skyledger.llm import queries
from skyledger.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from skyledger.llm.suffix_array import rank_suffixes, suffix_array
from tests.llm.corpus import (
    count_value_combinations,
    query_duckdb,
    sort_by_id,
    preserves_extra_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force(rows, min_lines, min_chars):
    """Deduplicate by comparing every run of lines in every document with all earlier runs."""
    seen, result = set(), []
    for doc_id, text in sort_by_id(rows):
        lines = (text or "").split("\n")
        nonblank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        duplicates = set()
        for start in range(len(nonblank)):
            for end in range(start + min_lines, len(nonblank) + 1):
                run = tuple(lines[line_no].strip() for line_no in nonblank[start:end])
                if run in seen and sum(map(len, run)) >= min_chars:
                    duplicates.update(range(start, end))
                seen.add(run)
        removed = {nonblank[i] for i in duplicates}
        removed.update(
            *(
                range(nonblank[i], nonblank[i + 1])
                for i in duplicates
                if i + 1 in duplicates
            )
        )
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append((doc_id, None if text is None else deduped_text))
    return Counter(result)


def generate_overlapping_sequences(seed, symbols):
    """Yield random sequences, including mutated slices of one base so that long repeats overlap."""
    rng = random.Random(seed)
    base = rng.choices(symbols, k=70)
    for _ in range(14):
        variant = base[rng.randrange(20) : rng.randrange(25, 71)]
        variant[rng.randrange(len(variant))] = rng.choice(symbols)
        yield variant
        yield rng.choices(symbols, k=rng.randrange(1, 12))
    yield from (base, base, [symbols[0]] * 40, [symbols[0]] * 16, symbols[:2] * 17)


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    sequences = list(generate_overlapping_sequences(1, [3, 1, 2]))
    rows = [
        (n, *entry, 0, len(seq) - 1)
        for n, seq in enumerate(sequences)
        for entry in enumerate(seq)
    ]
    schema = "sequence long, position int, symbol long, first int, last int"
    suffixes = rank_suffixes(spark.createDataFrame(rows, schema))
    actual = suffix_array(suffixes).sort("index").collect()
    expected = sorted({tuple(seq[i:]) for seq in sequences for i in range(len(seq))})
    assert [row["index"] for row in actual] == list(range(len(expected)))
    assert [
        tuple(sequences[row.origin.sequence][row.origin.position :]) for row in actual
    ] == expected
    pairs = zip([(), *expected], expected, strict=False)
    assert [row.lcp for row in actual] == [len(commonprefix(pair)) for pair in pairs]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 50), (11, 0), (3, 20)])
def test_matches_brute_force(spark, min_lines, min_chars):
    lines = ["a", " a\r", "}", "", "  ", "end of block", "x" * 30, "é" * 60]
    texts = ["\n".join(seq) for seq in generate_overlapping_sequences(min_lines, lines)]
    repeated = "\n".join(generate_text(seed, 3) for seed in range(12))
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (100, None),
        (101, ""),
        *[(102, repeated)] * 2,
    ]
    actual = remove_repeated_lines(table(spark, rows), min_lines, min_chars).collect()
    assert count_value_combinations(actual, "doc_id", "text") == brute_force(
        rows, min_lines, min_chars
    )
    assert preserves_extra_columns(actual)


def test_reports_removed_runs_and_sources_for_long_texts(adaptive_spark):
    lines = [f"line {line_no} of a very long text" for line_no in range(3000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines[5:], "", "also new"]))]
    rows += [(3, "again\n" * 3000), (3, "a tie in the id")]
    actual = (
        remove_repeated_lines(table(adaptive_spark, rows))
        .sort("doc_id", "text")
        .collect()
    )
    assert [row.text for row in actual] == [
        rows[0][1],
        "new\n\nalso new",
        rows[3][1],
        "again\n",
    ]
    runs = [list(map(tuple, row.removed_runs)) for row in actual]
    assert runs == [[], [(1, 2996, 1)], [], [(1, 3000, 3)]]
    assert (actual[1].n_lines, actual[1].n_removed_lines) == (2998, 2995)


def test_deduplicates_short_lines_across_documents(spark):
    rows = [
        (n, f"Share this.\n{generate_text(n, 9)}\nOK\nShare this.") for n in range(40)
    ]
    expected = [
        (0, f"Share this.\n{generate_text(0, 9)}\nOK"),
        *((n, generate_text(n, 9)) for n in range(1, 40)),
    ]
    for operator in (remove_repeated_lines, drop_repeated_lines):
        assert count_value_combinations(
            operator(table(spark, rows)).collect(), "doc_id", "text"
        ) == Counter(expected)


def test_drops_only_fully_duplicated_documents(spark):
    rows = [
        (1, generate_text(1, 20)),
        (2, generate_text(1, 20) + "\n"),
        (3, None),
        (4, " "),
    ]
    docs = table(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4]


def test_query_matches_brute_force(adaptive_spark, tiny_tables):
    actual = queries.texts_without_repeated_lines(adaptive_spark, tiny_tables).collect()
    rows = query_duckdb(tiny_tables, "SELECT doc_id, text FROM documents")
    assert count_value_combinations(actual, "doc_id", "text") == brute_force(rows, 1, 0)


def test_overwrites_existing_output_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "a\nb\na")]), "n_lines", "n_removed_lines", "removed_runs"
    )
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert [row[-3:] for row in result.collect()] == [(3, 1, [(2, 3, 1)])]
