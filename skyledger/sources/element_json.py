"""Parse element payloads: a JSON array with one object of 17 upper-case keys per orbit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger import schemas
from skyledger.functions import strict
from skyledger.operators.frames import with_pushdown_barrier
from skyledger.sources import chunks, responses

_FIRST_POSITION = 0
_FIELDS = "map<string, string>"
_TEXT_FIELDS = [
    field.name for field in schemas.ELEMENTS if field.dataType == StringType()
]

# Match text that ends outside a string, and text through the next bracket and any trailing comma.
_OPEN_STRING = r'"(?:[^"\\]++|\\.)*+'
_CLOSED = rf'(?s)\A(?:[^"]++|{_OPEN_STRING}")*+\z'
_UP_TO_BRACKET = (
    r'(?s)(?:[^"\[\]{}]++|' + _OPEN_STRING + r'"?)*+(?:[\[{]|[\]}](?:\s*+,)?)?'
)

# Parser modes: outside a string, inside a string, or inside a string just after a backslash.
_OUTSIDE, _IN_STRING, _ESCAPING = range(3)
_OPENINGS = ("", '"', '"\\')


def _typed(fields: Column) -> Column:
    """Parse a string map into a typed record. Text fields may be null but their keys must exist."""
    values = [
        strict.parse_as(fields[field.name.upper()], field.dataType).alias(field.name)
        for field in schemas.ELEMENTS
    ]
    has_text_keys = F.least(
        *(F.map_contains_key(fields, name.upper()) for name in _TEXT_FIELDS)
    )
    return F.when(has_text_keys, F.struct(*values))


def _parse_json_array(kind: str) -> Column:
    """Parse the payload as an array of ``kind``; return null unless it is exactly one such array.

    Spark ignores anything after the first JSON value. Wrapping the payload in an array, with its
    checksum as a final sentinel, detects both truncated input and trailing content.
    """
    checksum = F.xxhash64("content").cast("string")
    payload = F.col("content").cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',[{"":'), checksum, F.lit("}]]"))
    parsed = F.from_json(
        wrapped, f"array<array<{kind}>>", {"allowSingleQuotes": "false"}
    )

    def has_valid_checksum(arrays: Column) -> Column:
        return F.get(F.get(arrays, 1), 0).try_cast(_FIELDS)[""] == checksum

    return F.get(F.get(F.filter(F.array(parsed), has_valid_checksum), 0), 0)


def parse(payloads: DataFrame) -> DataFrame:
    """Add each payload's typed ``records``, plus ``rejection`` and ``position`` if invalid."""
    # A payload is parsed a second time only if it isn't an array of objects, to diagnose the error.
    fallback_items = F.transform(
        _parse_json_array("variant"), lambda item: item.try_cast(_FIELDS)
    )
    typed_records = F.transform(
        F.coalesce(_parse_json_array(_FIELDS), fallback_items), _typed
    )
    required_fields = (
        name for name in schemas.ELEMENTS.names if name not in _TEXT_FIELDS
    )
    not_null_sql = " AND ".join(
        f"record.{name} IS NOT NULL" for name in required_fields
    )
    return responses.with_validation_result(
        with_pushdown_barrier(payloads, records=typed_records),
        whole=F.isnotnull("records"),
        fault="invalid_json",
        valid=F.expr(f"transform(records, record -> {not_null_sql})"),
        first_position=_FIRST_POSITION,
    ).selectExpr(*payloads.columns, "records", "rejection", "position")


def records(parsed: DataFrame) -> DataFrame:
    """Return the snapshot rows of accepted payloads, each with its ``position`` in the array."""
    return (
        responses.get_accepted_records(parsed, _FIRST_POSITION)
        .withColumnRenamed("name", "source_group")
        .selectExpr(*schemas.ELEMENT_SNAPSHOTS.names, "position")
    )


def _scan_text(text: Column) -> Column:
    """Return the final parser state and a candidate record boundary.

    Record delimiters are the least nested commas, so the first at minimum depth is chosen.
    """

    def scan_segment(acc: Column, segment: Column) -> Column:
        last_char = F.right(segment, F.lit(1))
        delta = (
            F.when(last_char.isin(*"[{"), 1)
            .when(last_char.isin(*"]},"), -1)
            .otherwise(0)
        )
        position = (acc.depth + delta).alias("depth"), (
            acc.end + F.length(segment)
        ).alias("end")
        boundary = F.least(acc.cut, F.when(last_char == ",", F.struct(*position)))
        return F.struct(*position, boundary.alias("cut"))

    is_closable = F.concat(text, F.lit('"')).rlike(_CLOSED)
    mode = (
        F.when(text.rlike(_CLOSED), _OUTSIDE)
        .when(is_closable, _IN_STRING)
        .otherwise(_ESCAPING)
    )
    # Append a space so the end of an unterminated string isn't mistaken for a structural bracket.
    segments = F.regexp_extract_all(
        F.concat(text, F.lit(" ")), F.lit(_UP_TO_BRACKET), 0
    )
    initial = F.expr(
        "struct(0 AS depth, 0 AS end, cast(NULL AS struct<depth int, end int>) AS cut)"
    )
    return F.aggregate(
        segments, initial, scan_segment, lambda acc: acc.withField("mode", mode)
    )


def _frame_piece(
    piece: Column, is_first: Column, is_last: Column, first: Column
) -> Column:
    """Wrap a piece as a JSON array. An invalid trailing comma is kept so it is still rejected."""
    prefix = F.when(is_first, "").when(piece.rlike(r"\A\s*+\]"), "[,").otherwise("[")
    raw = piece.cast("binary")
    closed = F.concat(F.substring(raw, 1, F.length(raw) - 1).cast("string"), F.lit("]"))
    return F.concat(prefix, F.when(is_last, piece).otherwise(closed))


FORMAT = chunks.PayloadFormat(
    parse, _OPENINGS, _scan_text, _frame_piece, record_depth=1
)
