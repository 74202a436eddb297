"""Score toxicity with a support vector machine (SVM) using a subsequence string kernel.

The SVM classifies sentences. The kernel between two sentences sums the string kernel over their
word n-grams (n = 1 to 3), and is approximated with the Nystroem method using a few hundred
landmark words and phrases. Scoring evaluates each distinct word once and requires no shuffle.

Sentence labels are derived from document labels by multiple-instance learning (Andrews et al.,
2002): every sentence of a clean document is clean, and the highest-scoring sentence of a toxic one
is toxic. Single-sentence documents are the trivial case. A document's score is its maximum
sentence score, so a long text cannot dilute a toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm import batches
from skyledger.llm.documents import text_or_empty
from skyledger.llm.sentence_svm import ToxicityModel, fit
from skyledger.operators.frames import create_small_dataframe, union_all
from skyledger.session import materialized

_MODEL_SCHEMA = """words array<string>, phrases array<string>, split_words array<string>,
    weights array<double>, bias double, slope double, intercept double"""


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and limits on the labelled training sample.

    Up to ``documents_per_label`` documents are sampled per label by id hash, then capped at a
    total of ``chars_per_label`` characters. Only this sample is gathered into a single task.
    """

    documents_per_label: int = 2500
    chars_per_label: int = 6_000_000
    landmark_words: int = 320
    landmark_phrases: int = 128


def _limit_to_budget(sample_df: DataFrame, char_budget: int) -> DataFrame:
    """Greedily select texts from a bounded sample, in hash order, within each label's budget."""
    char_counts = sample_df.groupBy("toxic", "lot").agg(F.sum("chars")).collect()
    remaining = {True: char_budget, False: char_budget}
    selected_keys = []
    for is_toxic, sample_key, num_chars in sorted(char_counts):
        if num_chars <= remaining[is_toxic]:
            remaining[is_toxic] -= num_chars
            selected_keys.append((is_toxic, sample_key))
    keys_df = create_small_dataframe(
        sample_df.sparkSession, selected_keys, "toxic boolean, lot long"
    )
    return sample_df.join(F.broadcast(keys_df), ["toxic", "lot"]).select(
        "text", "toxic"
    )


def _fit_model(
    sample_df: DataFrame, toxic_rate: float, config: TrainingConfig
) -> ToxicityModel:
    """Fit the model in a single task so that only the small model is collected to the driver."""

    def fit_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if all_batches := list(record_batches):
            texts, labels = pa.concat_batches(all_batches).columns
            landmark_counts = config.landmark_words, config.landmark_phrases
            model = fit(
                texts,
                labels.to_numpy(zero_copy_only=False),
                toxic_rate,
                *landmark_counts,
            )
            yield pa.RecordBatch.from_pylist([asdict(model)], to_arrow_schema(schema))

    schema = StructType.fromDDL(_MODEL_SCHEMA)
    sorted_df = sample_df.repartition(1).sortWithinPartitions("text")
    model_rows = sorted_df.mapInArrow(fit_partition, schema).collect()
    return (
        ToxicityModel(*model_rows[0])
        if model_rows
        else ToxicityModel.constant(toxic_rate)
    )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a 0 or 1 ``toxic`` label in ``labels``.

    Labels with a null or unmatched id, or a null value, are ignored. An id or text with conflicting
    labels is treated as toxic, and identical texts are deduplicated. If either class is missing,
    the model is constant: it scores every text at the toxic label rate, or 0.1 without labels.
    """
    matched_df = labels.where(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels_df = materialized(
        matched_df.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    )
    total_count, toxic_count = doc_labels_df.agg(
        F.count("*"), F.count_if("toxic")
    ).first()
    hashed_df = doc_labels_df.withColumn("lot", F.xxhash64("doc_id"))
    sampled_labels_df = union_all(
        hashed_df.where(label_filter).orderBy("lot").limit(config.documents_per_label)
        for label_filter in ("toxic", "NOT toxic")
    )
    sample_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("lot").alias("lot"))
    )
    sample_df = materialized(sample_df.withColumn("chars", F.length("text")))
    sample_df = _limit_to_budget(sample_df, config.chars_per_label)
    return _fit_model(sample_df, (toxic_count + 0.1) / (total_count + 1), config)


def _toxicity_probability(docs: DataFrame, model: ToxicityModel) -> Column:
    batches.limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_probability(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pa.array, model.scores(texts))

    return predict_probability(text_or_empty())


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add a 0 to 1 ``score`` for each full text, and ``predicted``: 1 at or above ``threshold``.

    Only ``text`` is used, and null or empty text gets the lowest score. Rows are scored
    independently, so null ids, duplicate ids and rows, and empty inputs pass through. Other columns
    are preserved, except that existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored_df = docs.withColumn("score", _toxicity_probability(docs, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the input schema unchanged."""
    return docs.where(_toxicity_probability(docs, model) < threshold)
