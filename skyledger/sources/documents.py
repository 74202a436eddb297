"""Read and write single-file JSON documents, including arrays too large for one task."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialized
from skyledger.sources.locations import Location

# The row delimiter in an array of flat arrays. Its comma is escaped inside string values,
# so a reader can safely split the file on every occurrence of these three characters.
_ROW_SEPARATOR = "],["
_ESCAPED_ROW_SEPARATOR = rf"]\u{ord(','):04x}["


def _to_compact_json(value: Any) -> str:
    return json.dumps(value, separators=(",", ":"), allow_nan=False)


def write_document(folder: Location, name: str, members: Mapping[str, Any]) -> None:
    """Write a small JSON document, atomically replacing any existing file."""
    folder.publish_text(name, _to_compact_json(members), replace=True)


def write_table_document(
    folder: Location,
    name: str,
    members: Mapping[str, Any],
    array_name: str,
    df: DataFrame,
    key: str,
) -> int:
    """Write small ``members``, then ``array_name``: one array per row, sorted by unique ``key``.

    Executors sort and serialize the rows into part files, which are then concatenated. Returns
    the number of rows.
    """
    row_json = F.to_json(
        F.expr(f"array({', '.join(f'CAST({c} AS variant)' for c in df.columns)})")
    )
    escaped_json = F.replace(
        row_json, F.lit(_ROW_SEPARATOR), F.lit(_ESCAPED_ROW_SEPARATOR)
    )
    json_df = materialized(df.select(key, escaped_json.alias("text")))
    # Spark appends the separator to every row, so write the last row with the closing brackets.
    count, last_key, last_row = json_df.agg(
        F.count("*"), F.max(key), F.max_by("text", key)
    ).first()
    with folder.staging() as staging:
        body = json_df.filter(F.col(key) < last_key).orderBy(key).select("text")
        body.write.text(staging.path, compression="none", lineSep=",")
        parts = staging.names()
        (staging / "head").write_text(
            _to_compact_json({**members, array_name: []}).removesuffix("]}")
        )
        (staging / "tail").write_text((last_row or "") + "]}")
        staging.joined(["head", *parts, "tail"]).move_to(folder / name, replace=True)
    return count


def _flatten_scalars(df: DataFrame, depth: int) -> DataFrame:
    """Flatten ``path`` and variant ``value`` rows, nested up to ``depth``, to a row per scalar."""
    children_sql = """coalesce(
        transform(
            try_cast(value AS array<variant>),
            (item, at) -> struct(concat(path, '[', at, ']') AS path, item AS value)),
        transform(
            map_entries(try_cast(value AS map<string, variant>)),
            entry -> struct(concat_ws('.', path, entry.key) AS path, entry.value AS value)),
        array(struct(path, value)))"""
    for _ in range(depth):
        df = df.selectExpr(f"inline({children_sql})")
    depth_error_sql = (
        f"raise_error(concat(path, ' is nested deeper than {depth} levels'))"
    )
    return df.withColumn("kind", F.schema_of_variant("value")).selectExpr(
        f"if(kind RLIKE '^(ARRAY|OBJECT)', {depth_error_sql}, path) AS path",
        "if(kind = 'STRING', string(value), NULL) AS text_value",
        "if(kind = 'STRING', NULL, double(value)) AS number_value",
    )


def read_document(file: Location, depth: int = 4) -> DataFrame:
    """Read a small document as one row per scalar, with its ``path`` and text or numeric value."""
    raw_df = file.spark.read.text(file.path, wholetext=True)
    return _flatten_scalars(
        raw_df.selectExpr("string(NULL) AS path", "parse_json(value) AS value"), depth
    )


def _read_numbered_splits(file: Location) -> DataFrame:
    """Read the file in parallel, split on the row separator, and add each segment's ``number``."""
    segments = materialized(
        file.spark.read.text(file.path, lineSep=_ROW_SEPARATOR).selectExpr(
            "value",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
        )
    )
    start = F.sum("pieces").over(Window.orderBy("split")) - F.col(
        "pieces"
    )  # one row per split
    offsets = (
        segments.groupBy("split")
        .agg(F.count("*").alias("pieces"), F.min("serial").alias("first"))
        .select("split", (start - F.col("first")).alias("shift"))
    )
    return segments.join(offsets, "split").selectExpr(
        "serial + shift AS number", "value"
    )


def read_table_document(file: Location, array_name: str, depth: int = 3) -> DataFrame:
    """Like :func:`read_document`, for a file written by :func:`write_table_document`."""
    prefix = f'"{array_name}":['
    segments = _read_numbered_splits(file)
    start = (
        segments.filter(F.contains("value", F.lit(prefix)))
        .agg(F.min("number"))
        .first()[0]
    )
    header_segments = sorted(segments.filter(F.col("number") <= start).collect())
    header = _ROW_SEPARATOR.join(
        segment.value for segment in header_segments
    ).partition(prefix)[0]
    members = file.spark.range(0, 1, 1, 1).select(
        F.lit(None).cast("string").alias("path"),
        F.parse_json(F.lit(f"{header}{prefix}]}}")).alias("value"),
    )
    cells = F.regexp_replace(
        F.substring_index("value", prefix, -1), r"^\[|\]?\]\}\z", ""
    )
    rows = segments.filter((F.col("number") >= start) & (cells != "")).select(
        F.expr(f"concat('{array_name}[', number - {start}, ']') AS path"),
        F.parse_json(F.concat(F.lit("["), cells, F.lit("]"))).alias("value"),
    )
    return _flatten_scalars(members, depth).unionByName(_flatten_scalars(rows, 1))
