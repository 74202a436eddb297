import hashlib
import random
from collections import Counter

from skyledger.llm import chat, queries, tables
from tests.llm.corpus import query_duckdb, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows, **options):
    formatted_df = chat.format_conversations(table(spark, rows, TURN_SCHEMA), **options)
    return {
        (row.conv_id, row.part): row
        for row in chat.parse_conversations(formatted_df).collect()
    }


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    # Synthetic turns, deliberately out of order.
    rows = [
        (1, 2, "assistant", "😀 Yes"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "Anyone?"),
    ]
    row = formatted(spark, [*rows, (1, 3, "assistant", "C:\\new")])[1, 0]
    assert row.text == (
        "<|im_start|>user\nHi<|im_sep|>Anyone?<|im_end|>\n"
        "<|im_start|>assistant\n😀 Yes<|im_sep|>C:\\new<|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "😀 Yes",
        "C:\\new",
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    # Fuzz with synthetic turns that try to inject special tokens and their escape sequences.
    rng = random.Random(1)
    fragments = [
        chat.START,
        chat.SEPARATOR,
        chat.END,
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "\ufeff",
        "😀",
        "",
    ]

    def generate_noise():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", generate_noise()]), generate_noise())
            for _ in range(8)
        ]
        for conv_id in range(200)
    }
    rows = [
        (key, i, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    actual = formatted(spark, rows)
    for conv_id, turns in conversations.items():
        row = actual[conv_id, 0]
        assert list(map(tuple, row.turns)) == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, "x"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 2, "assistant", None)] * 2 + [(None, 0, "assistant", long_text)]
    actual = formatted(spark, rows)
    assert [turn.text for turn in actual[1, 0].turns] == ["x", "a", "b", "", "", "last"]
    assert actual[1, 0].turns[0].role == ""
    assert actual[None, 0].loss_text == long_text


def test_formats_long_conversation_with_and_without_splitting(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(5000)
    ]
    assert len(formatted(spark, rows)[1, 0].turns) == 5000
    parts = formatted(spark, rows, turns_per_part=2000)
    texts = [turn.text for key in sorted(parts) for turn in parts[key].turns]
    assert len(parts) == 3 and texts == [row[3] for row in rows]


def test_empty_input(spark):
    assert formatted(spark, []) == {}


def test_digests_match_sql_and_python_references(spark, sample_tables):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, expected = {}, []
    ordered_turns_sql = "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    for conv_id, role, text in query_duckdb(sample_tables, ordered_turns_sql):
        conversations.setdefault(conv_id, []).append((role, text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(full_text),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    actual = queries.conversation_digests(
        tables.conversations(spark, sample_tables)
    ).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sql_rows = query_duckdb(sample_tables, queries.CONVERSATION_DIGESTS_SQL)
    assert Counter(map(tuple, actual)) == Counter(sql_rows)
