"""Helpers for generating synthetic documents and inspecting test results."""

import random
from collections import Counter

import duckdb

from skyledger.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "copy",
    "rank",
    "count",
    "lines",
    "runs",
    "spans",
    "digest",
    "node",
    "a.b `c`",
)


def words(seed, count):
    """Generate a sequence of random lowercase words that is unique to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    """Generate ``count`` random words, grouped into eight-word sentences."""
    return " ".join(
        word + "." * (i % 8 == 7) for i, word in enumerate(words(seed, count))
    )


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    extra_columns = (
        f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return df.selectExpr("*", *extra_columns)


def with_conflicting_columns(df, *names):
    """Add placeholder columns whose names collide with an operator's output columns."""
    return df.selectExpr("*", *(f"'older' AS {name}" for name in names))


def count_value_combinations(rows, *columns):
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def preserves_extra_columns(rows):
    """Return whether the extra columns added by ``table`` are unchanged in every row."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def sort_by_id(rows):
    """Sort rows by ID, nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def query_duckdb(folder, sql):
    """Run a DuckDB query over the text tables in ``folder`` and return the rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "conversations"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
