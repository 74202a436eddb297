from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from skyledger.llm import pieces
from skyledger.session import materialized
from tests.llm.corpus import preserves_extra_columns, generate_text, table
from tests.llm.test_decontamination import ITEM_SCHEMA
from tests.llm.test_toxicity import LABEL_SCHEMA, sentence


def write_input_tables(spark, folder, documents=(), labels=(), benchmark=()):
    rows = [(doc_id, text, None, "web", 0) for doc_id, text in documents]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table(spark, rows, schema).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    table(spark, benchmark, ITEM_SCHEMA).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(1, 12)
    benchmark_item = generate_text(2, 30)
    rows = [
        (1, f"{generate_text(3, 90)}\n{footer}"),
        (2, f"{generate_text(4, 90)}\n{footer}"),
        (3, footer),
    ]
    rows += [
        (4, generate_text(5, 200)),
        (5, generate_text(5, 199)),
        (6, f"{generate_text(6, 90)} {benchmark_item}"),
    ]
    rows += [
        (7, None),
        (8, ""),
        (None, generate_text(7, 50_000)),
        *[(9, "repeated")] * 2,
        (9, "a tie"),
    ]
    training_rows = [
        (n, sentence(n, "idiot") if n % 4 == 0 else generate_text(n, 40))
        for n in range(100, 260)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in training_rows]
    folder = write_input_tables(
        spark, tmp_path, rows + training_rows, labels, [(1, benchmark_item)]
    )

    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialized(stage(spark, docs_df, folder))
        id_counts = [
            Counter(row.doc_id for row in df.collect()) for df in (input_df, docs_df)
        ]
        dropped_ids[name] = sorted(id_counts[0] - id_counts[1])
        assert name == "sentencepiece" or docs_df.columns == input_df.columns
    assert dropped_ids == {
        "toxicity": list(range(100, 260, 4)),
        "line_dedup": [3, 9],
        "near_dedup": [5],
        "decontamination": [6],
        "sentencepiece": [],
    }
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    tokenizer = SentencePieceProcessor(model_proto=pieces.load_model())
    assert tokenizer.decode(rows_by_id[2].token_ids) == generate_text(4, 90)
    assert (
        rows_by_id[2].n_chars == len(generate_text(4, 90))
        and rows_by_id[7].token_ids == []
    )
    assert preserves_extra_columns(rows_by_id.values())


def test_removes_near_duplicates_after_line_dedup(spark, tmp_path):
    def generate_variant(cluster, variant):
        lines = (
            generate_text(100 * cluster + i, 25) + " edited" * (i % 5 == variant)
            for i in range(12)
        )
        return "\n".join(lines)

    rows = [
        (10 * cluster + variant, generate_variant(cluster, variant))
        for cluster in range(5)
        for variant in range(4)
    ]
    rows += [(99, f"{generate_text(0, 25)}\n{generate_text(9999, 200)}")]
    folder = write_input_tables(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    line_deduped_df = materialized(
        corpus_pipeline.without_repeated_lines(spark, docs_df, folder)
    )
    deduped_rows = corpus_pipeline.without_near_copies(
        spark, line_deduped_df, folder
    ).collect()
    assert line_deduped_df.count() == len(rows)
    assert sorted(row.doc_id for row in deduped_rows) == [0, 10, 20, 30, 40, 99]


def test_flags_texts_that_fail_tokenizer_round_trip(spark, tmp_path):
    docs_df = table(spark, [(1, "plain words"), (2, "a\u2581b"), (3, None)])
    actual = corpus_pipeline.as_token_ids(spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id: row.round_trip for row in actual} == {
        1: True,
        2: False,
        3: True,
    }


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
