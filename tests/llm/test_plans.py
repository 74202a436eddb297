"""Tests for physical plan properties that matter only at scale."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm import chat, exact_dedup, html_text, tables
from skyledger.llm.documents import select_keyed_texts, transform_documents
from skyledger.session import materialized


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_join_with_materialized_decisions_shuffles_each_side_once(
    spark, tiny_tables, plan_of
):
    docs = tables.documents(spark, tiny_tables)
    decisions = materialized(
        select_keyed_texts(docs).select("key", F.lit(1).alias("verdict"))
    )
    joined = transform_documents(
        docs, lambda df: df.join(decisions.hint("merge"), "key"), "verdict"
    )
    assert plan_of(joined).count("Exchange") == 2


def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, tiny_tables, plan_of
):
    formatted = chat.format_conversations(tables.conversations(spark, tiny_tables))
    for df in (
        formatted,
        exact_dedup.drop_exact_duplicates(tables.documents(spark, tiny_tables)),
    ):
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(df))


def test_pages_are_parsed_once_and_not_shuffled(spark, tiny_tables, plan_of):
    plan = plan_of(html_text.extract_text(tables.pages(spark, tiny_tables)))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
