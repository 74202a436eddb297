import random
import re

from skyledger.llm import queries
from skyledger.llm.decontamination import drop_leaks, find_passages, mark_leaks
from tests.llm.corpus import (
    query_duckdb,
    preserves_extra_columns,
    generate_text,
    table,
    words,
)

ITEM_SCHEMA = "item_id long, text string"

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market with {3}, and then {4} buys {5} apples for {6}. "
    "How many apples does {7} carry home if {8} eats {9} of them on the way?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    *"Alice 3 km Bob Alice 12 Bob Bob Alice two".split()
)
SHORT_QUESTION = "Which river flows through the old town?"
ARITHMETIC_QUESTION = "Compute 12 + 35 - 7 + 90 - 41 + 66 - 8 + 3."
LIST_QUESTION = (
    "Ann has 3 pens. Ben has 5 pens. Cy has 7 pens. Di has 9 pens. Who has the most?"
)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, ARITHMETIC_QUESTION),
    (None, generate_text(9, 20)),
]
BENCHMARK += [(4, None), (5, ""), (6, "Yes."), (7, LIST_QUESTION)]


def test_detects_verbatim_and_reparameterised_leaks(spark):
    variant = QUESTION_TEMPLATE.format(
        *"Zoë 4.5 miles Kofi Zoë forty Kofi Kofi Zoë 7".split()
    )
    cases = {
        "copied": (
            f"{generate_text(1, 30)} {ORIGINAL_QUESTION} {generate_text(2, 30)}",
            [1],
            False,
        ),
        "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), [1], False),
        "lower case": (ORIGINAL_QUESTION.lower(), [1], False),
        "renamed": (variant, [1], True),
        "both versions": (f"{ORIGINAL_QUESTION} {variant}", [1], True),
        "word inserted": (variant.replace("How many", "How very many"), [1], True),
        "second half": (ORIGINAL_QUESTION.partition(". ")[2], [1], False),
        "short item": (f"Quiz: {SHORT_QUESTION}", [2], False),
        "same sums": (ARITHMETIC_QUESTION, [3], False),
        "repetitive item": (LIST_QUESTION, [7], False),
        "far down": (f"{generate_text(3, 200_000)} {ORIGINAL_QUESTION}", [1], False),
        "inconsistent": (
            QUESTION_TEMPLATE.format(*"Ann 1 m Ben Cy 2 Di Ed Flo 3".split()),
            [],
            False,
        ),
        "other sums": ("Compute 1 2 3 4 5 6 7 8 9 10 11 12 13 14", [], False),
        "a few words": ("Then Max walks 5 km to the market with me.", [], False),
        "clean": (generate_text(4, 500), [], False),
    }
    docs_df = table(spark, enumerate(text for text, *_ in cases.values()))
    actual = (
        mark_leaks(docs_df, table(spark, BENCHMARK, ITEM_SCHEMA))
        .sort("doc_id")
        .collect()
    )
    for (case, (_, item_ids, reparameterised)), row in zip(
        cases.items(), actual, strict=True
    ):
        assert (row.item_ids, row.reparameterised) == (item_ids, reparameterised), case
        assert row.contaminated == bool(item_ids), case


def find_leaked_items(spark, texts, items):
    docs_df = table(spark, enumerate(texts))
    benchmark_df = table(spark, enumerate(items), ITEM_SCHEMA)
    return [
        row.item_ids
        for row in mark_leaks(docs_df, benchmark_df).sort("doc_id").collect()
    ]


def test_handles_slot_heavy_items_ambiguous_names_and_short_items(spark):
    race_template = (
        "{} runs {} {} in {} minutes and {} runs {} {} in {} minutes. Who is faster?"
    )
    items = [
        race_template.format(*"Alice 5 km 30 Bob 8 km 50".split()),
        "Convert 12 miles to km and 7 pounds to kg.",
        "Which mark will the teacher give for a late essay?",
        "Name the largest ocean.",
        "Define entropy.",
    ]
    cases = {
        f"{generate_text(1, 9)} {race_template.format(*'Kofi 9 miles 41 Lena 3 miles 17'.split())}": [
            0
        ],
        race_template.format(*"Will 6 km 31 Mark 2 km 12".split()): [0],
        f"{generate_text(2, 9)} Convert 90 miles to km and 2.5 pounds to kg. {generate_text(3, 9)}": [
            1
        ],
        f"{generate_text(4, 8)} Name the largest ocean. {generate_text(5, 9)}": [3],
        f"{generate_text(6, 9)}\nname the largest ocean\n{generate_text(7, 9)}": [3],
        "DEFINE ENTROPY": [4],
        "Few children can name the largest ocean at once.": [],
        "Define entropy. Then go home.": [],
        "Ann 1 km 2 m Ben 3 km 4 m Cy 5 km 6 m Di 7 km 8 m": [],
    }
    assert find_leaked_items(spark, cases, items) == list(cases.values())


def test_shared_instruction_only_extends_existing_match(spark):
    instruction = "Read the following question with care and then choose the one best answer from "
    instruction += "those given below."
    questions = [generate_text(seed, 10) for seed in range(200)]
    items = [f"{instruction} {question}" for question in questions]
    clean_texts = [
        f"{generate_text(seed, 20)} {instruction} {generate_text(-seed, 5)}"
        for seed in range(300, 500)
    ]
    benchmark_df = table(spark, enumerate(items), ITEM_SCHEMA)
    assert find_passages(table(spark, enumerate(clean_texts)), benchmark_df).isEmpty()
    texts = [items[7], questions[8], f"{instruction} {generate_text(9, 2)}"]
    assert find_leaked_items(spark, texts, items) == [[7], [8], []]


def test_detects_shared_template_without_listing_every_item(spark):
    format_question = (
        "A tank holds {} litres and loses {} litres each day. When is it empty?".format
    )
    items = [
        format_question(5, 5),
        *(format_question(100 + n, n) for n in range(1, 200)),
    ]
    assert find_leaked_items(spark, [format_question(7777, 333), items[57]], items) == [
        [1],
        [1, 57],
    ]


def test_matches_brute_force_regex_search(spark):
    rng = random.Random(0)
    names = "Ann Will Mark Rose Kofi Zoë Li May".split()
    units = "km kg miles hours euros".split()
    vocabulary = [*words(0, 60), "will", "mark", "rose", "may"]
    slot_values = {"N": names, "Q": list(map(str, range(10, 99))), "U": units}
    slots = [f"{slot_type}{i}" for slot_type in slot_values for i in range(3)]

    def fill_template(template):
        sampled = {
            slot_type: rng.sample(values, 3)
            for slot_type, values in slot_values.items()
        }
        return " ".join(
            sampled[token[0]][int(token[1])] if token in slots else token
            for token in template
        )

    def compile_pattern(template):
        regex = " ".join(
            f"(?P={token})" if token in slots else token for token in template
        )
        for slot in slots:
            regex = regex.replace(
                f"(?P={slot})", f"(?P<{slot}>{'|'.join(slot_values[slot[0]])})", 1
            )
        return re.compile(rf"\b{regex}\b")

    templates = []
    for size in range(60):
        tokens = rng.sample(vocabulary, 4 + size % 15) + rng.choices(
            slots, k=2 + size % 17
        )
        templates.append(rng.sample(tokens, len(tokens)))
    noise = [fill_template(rng.choices(vocabulary + slots, k=30)) for _ in range(600)]
    injected_questions = (
        fill_template(rng.choice(templates)) * (n % 2) for n in range(300)
    )
    texts = [
        " and ".join([noise.pop(), question, noise.pop()])
        for question in injected_questions
    ]
    patterns = list(map(compile_pattern, templates))
    expected = [
        [n for n, pattern in enumerate(patterns) if pattern.search(text)]
        for text in texts
    ]
    assert sum(map(bool, expected)) == 150
    assert find_leaked_items(spark, texts, map(fill_template, templates)) == expected


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, "Yes. No."),
    ]
    docs_df = table(spark, [*rows, (4, generate_text(9, 20))])
    clean_rows = (
        drop_leaks(docs_df, table(spark, BENCHMARK, ITEM_SCHEMA))
        .sort("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in clean_rows] == [
        (1, None),
        (2, ""),
        (3, "Yes. No."),
    ]
    assert preserves_extra_columns(clean_rows)
    unmarked_rows = mark_leaks(docs_df, table(spark, [], ITEM_SCHEMA)).collect()
    assert [row.contaminated for row in unmarked_rows] == [False] * 7
    assert mark_leaks(table(spark, []), table(spark, BENCHMARK, ITEM_SCHEMA)).isEmpty()


def test_query_matches_brute_force_substring_search(spark, sample_tables):
    def load_normalized_texts(sql):
        rows = query_duckdb(sample_tables, sql)
        return {
            key: " ".join(re.findall(r"\w+", text.casefold())) for key, text in rows
        }

    docs = load_normalized_texts("SELECT doc_id, text FROM documents")
    items = load_normalized_texts("FROM benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    actual = queries.benchmark_leaks(spark, sample_tables).collect()
    assert expected and len(actual) == len(docs)
    assert {
        (row.doc_id, item_id) for row in actual for item_id in row.item_ids
    } == expected
