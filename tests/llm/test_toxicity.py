import math
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries, toxicity
from skyledger.llm.string_kernel import LandmarkKernel
from tests.llm.corpus import (
    query_duckdb,
    preserves_extra_columns,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Vocabulary for synthetic sentences. Each toxic sentence contains one insult.
NON_TOXIC_WORDS = """you are a the this that friend student teacher garden weather morning idea studio
    path patient lower worth window river music table letter kind clever quiet walks""".split()
TOXIC_WORDS = ("idiot", "stupid", "pathetic", "worthless")


def sentence(seed, *more):
    rng = random.Random(seed)
    tokens = [*rng.choices(NON_TOXIC_WORDS, k=7), *more]
    return " ".join(rng.sample(tokens, len(tokens))) + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        sentence(n, TOXIC_WORDS[n % 4]) if n % 3 == 0 else sentence(n)
        for n in range(600)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(602)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    docs = table(spark, [*enumerate(texts), (600, None), (601, ""), (1, texts[1])])
    return toxicity.train(docs, table(spark, labels, LABEL_SCHEMA))


@cache
def subsequences(word):
    weights = Counter()
    padded = f"<{word}>".ljust(5, ">")
    for indices in combinations(range(len(padded)), 5):
        if (gaps := indices[-1] - indices[0] - 4) <= 2:
            weights["".join(padded[i] for i in indices)] += 0.8**gaps
    return weights


@cache
def word_kernel(one, other):
    def dot(left, right):
        return sum(
            weight * subsequences(right)[key]
            for key, weight in subsequences(left).items()
        )

    return dot(one, other) ** 2 / dot(one, one) / dot(other, other)


def test_kernel_matches_reference_implementation():
    words = [
        "idiot",
        "idioot",
        "idea",
        "aabaabaa",
        "aab",
        "ab",
        "a",
        "straße",
        "strasse",
        "𠀀𠀁𠀂𠀃",
    ]
    expected = [[word_kernel(left, right) for right in words] for left in words]
    assert np.allclose(LandmarkKernel(words).matrix(words), expected, atol=1e-6)


def unspaced(seed, *more):
    rng = random.Random(seed)
    tokens = [*rng.choices("你是我的朋友今天气很好傻西瓜", k=40), *more]
    return "".join(rng.sample(tokens, len(tokens))) + "。"


# Maps each synthetic insult to a sentence generator that also emits its parts separately.
HARD_CASES = {
    "fu": lambda seed, *more: sentence(seed, "fun", "of", *more),
    "傻瓜": unspaced,
    "shut up": lambda seed, *more: sentence(seed, "shut", "up", *more),
    "go to hell": lambda seed, *more: sentence(seed, "go to", "to hell", *more),
}


@pytest.fixture(scope="module")
def hard_model(spark):
    examples = [
        (make_text(seed, *[insult][: seed % 3 == 0]), insult)
        for insult, make_text in [*HARD_CASES.items(), ("idiot", sentence)]
        for seed in range(600)
    ]
    labels = (
        (n, int(holds(text, insult))) for n, (text, insult) in enumerate(examples)
    )
    docs = table(spark, enumerate(text for text, _ in examples))
    return toxicity.train(docs, table(spark, labels, LABEL_SCHEMA))


def holds(text, insult):
    return re.search(rf"(?<![a-z]){insult}(?![a-z])", text) is not None


@pytest.mark.parametrize("insult", HARD_CASES)
def test_detects_short_unsegmented_and_multiword_insults(hard_model, insult):
    texts = [
        HARD_CASES[insult](seed, *[insult][: seed % 2]) for seed in range(1000, 1400)
    ]
    (scores,) = hard_model.scores([pa.array(texts)])
    assert (scores >= 0.3).tolist() == [holds(text, insult) for text in texts]


def test_scores_match_kernel_sum_over_word_ngrams(spark, hard_model):
    landmarks = [term.split() for term in hard_model.words + hard_model.phrases]

    def compute_margin(words):
        return hard_model.bias + sum(
            weight * math.prod(map(word_kernel, words[start:], landmark))
            for landmark, weight in zip(landmarks, hard_model.weights, strict=True)
            for start in range(len(words) - len(landmark) + 1)
        )

    extras = ["idiots", "shuut up", "shut. up", "go to hello", "fu", "idea", "up shut"]
    texts = [f"{sentence(n, extras[n % 7])} {sentence(-n, 'shut')}" for n in range(70)]
    for row in toxicity.score(table(spark, enumerate(texts)), hard_model).collect():
        max_margin = max(
            -1, *(compute_margin(part.split()) for part in row.text.split(".")[:-1])
        )
        odds = math.exp(
            math.asinh(max_margin) * hard_model.slope + hard_model.intercept
        )
        assert row.score == pytest.approx(odds / (1 + odds), abs=1e-4)


def test_flags_obfuscated_insults_but_not_similar_words(spark, model):
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "i.d.i.o.t",
        "id1ot",
        "stuupid",
        "stxupid",
        "patetic",
    ]
    obfuscated += [
        "worth-less",
        "worthqless",
        "stu pid",
        "path etic",
        "stuuuupid",
        "iiidioooot",
    ]
    obfuscated += ["sxtxuxpxixd"]
    benign = ["idiom", "stopped", "pathway", "worthy", "studied"]
    docs = table(
        spark, ((n, sentence(n, word)) for n, word in enumerate(obfuscated + benign))
    )
    flagged = toxicity.score(docs, model).filter("predicted = 1").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(len(obfuscated)))


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = " ".join(map(sentence, range(20_000)))
    clean = [
        (1, None),
        (2, ""),
        (None, "..."),
        (3, long_text),
        (4, "x" * 500_000),
        *[(5, "kind")] * 2,
    ]
    docs = table(spark, [*clean, (5, "idiot"), (6, f"{long_text} You idiot.")])
    scored = toxicity.score(
        with_conflicting_columns(docs, "score", "predicted"), model
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    filtered = toxicity.drop_toxic(docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in filtered) == Counter(clean)
    assert preserves_extra_columns(filtered)
    assert toxicity.score(table(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1)], [(1, 0), (3, 1)]])
def test_returns_valid_scores_with_insufficient_labels(spark, labels):
    docs = table(spark, [(1, "Hello there."), (2, "Something else."), (3, None)])
    scored = toxicity.score(
        docs, toxicity.train(docs, table(spark, labels, LABEL_SCHEMA))
    )
    assert [0 < row.score < 1 for row in scored.collect()] == [True] * 3


def test_held_out_accuracy(spark, large_tables):
    scored = queries.toxicity_scores(spark, large_tables).collect()
    labels = dict(query_duckdb(large_tables, "SELECT doc_id, toxic FROM labels"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    held_out_rows = (row for row in scored if row.held_out and row.doc_id in labels)
    confusion = Counter((labels[row.doc_id], row.predicted) for row in held_out_rows)
    assert confusion[1, 1] >= 106 and confusion[1, 0] <= 14 and confusion[0, 1] <= 10
