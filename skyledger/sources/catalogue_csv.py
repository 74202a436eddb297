"""Parse catalogue CSV payloads, resolving the 17 required columns by header name.

Spark's CSV reader binds columns by position and works on files, while each payload here is a
column value with its own header. Records and cells are therefore split with regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger import schemas
from skyledger.functions import strict
from skyledger.operators.frames import with_pushdown_barrier
from skyledger.sources import chunks, responses

# CSV headers are the upper-case column names without the unit suffix.
HEADERS = [
    re.sub("_(min|km|m2)$", "", name).upper() for name in schemas.CATALOGUE.names
]

# The header is record 1.
_FIRST_POSITION = 2

# A quote is special only at the start of a cell. No quantifier backtracks, so matching is linear.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_IN_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_QUOTED_CELL = rf'(?s)^"({_IN_QUOTES})"?(.*)'
_RECORD = rf'((?:[^"\r\n]++|(?<![^,\n])"{_IN_QUOTES}"?|"|\r(?!\n|\z))*+)\r?(?:\n|\z)'

# Match text with no unclosed quote, and the first non-blank record including its line terminator.
_QUOTES = rf'(?<![^,\n])"{_IN_QUOTES}"|(?<=[^,\n])"'
_CLOSED = rf'\A(?:[^"]++|{_QUOTES})*+\z'
_FIRST_RECORD = rf'\A[\r\n]*+(?:[^"\n]++|{_QUOTES})++\n'

# Parser state after a chunk: a quote would open a cell or complete an escape; unquoted; quoted.
_AT_START, _PLAIN, _QUOTED = range(3)
_OPENINGS = ("", "\r", '"')

# Matches a quote, a space or anything outside printable ASCII at the start or end of a cell.
_UNTIDY = r"(?s)[^!#-~](?:(?<![^,].)|(?![^,]))"


def _unquote(cell: Column) -> Column:
    quoted, suffix = (F.regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2))
    text = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(cell.startswith('"'), text).otherwise(cell)


def _cells(record: Column) -> Column:
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.transform(raw_cells, _unquote)


def _split_record(record: Column) -> Column:
    """Split a record into cells. Most need no unquoting or trimming, so use a plain comma split."""
    cleaned_cells = F.transform(_cells(record), strict.stripped)
    return F.when(record.rlike(_UNTIDY), cleaned_cells).otherwise(F.split(record, ","))


def _extract_required_fields(cells: Column) -> Column:
    """Return the cells of the required columns, with nulls where the record is too short."""
    return F.transform("_indexes", lambda index: F.get(cells, index))


def _typed(texts: Column) -> Column:
    values = []
    for index, field in enumerate(schemas.CATALOGUE):
        value = strict.parse_as(texts[index], field.dataType)
        keep_empty = field.name == "object_name"
        values.append(
            (value if keep_empty else F.when(texts[index] != "", value)).alias(
                field.name
            )
        )
    return F.struct(*values)


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each payload into typed ``records``; set ``rejection`` and ``position`` if invalid."""
    lines = F.regexp_extract_all(F.col("content").cast("string"), F.lit(_RECORD), 1)
    df = with_pushdown_barrier(payloads, _lines=F.array_remove(lines, ""))
    df = with_pushdown_barrier(df, _header=_cells(F.get("_lines", 0)))
    # Duplicate headers resolve to the last occurrence. A missing column maps to the header length.
    indexes = F.transform(
        F.lit(HEADERS),
        lambda name: (
            F.size("_header") - F.array_position(F.reverse("_header"), name)
        ).cast("int"),
    )
    data_rows = F.transform(F.expr("slice(_lines, 2, size(_lines))"), _split_record)
    df = with_pushdown_barrier(df, _indexes=indexes)
    df = with_pushdown_barrier(
        df, _texts=F.transform(data_rows, _extract_required_fields)
    )
    df = with_pushdown_barrier(df, records=F.transform("_texts", _typed))

    type_checks = [
        f"(texts[{index}] = '' OR record.{field.name} IS NOT NULL)"
        for index, field in enumerate(schemas.CATALOGUE)
        if field.dataType != StringType()
    ]
    null_checks = [
        "forall(texts, text -> text IS NOT NULL)",
        "record.norad_cat_id IS NOT NULL",
    ]
    is_valid_sql = " AND ".join(null_checks + type_checks)
    return responses.with_validation_result(
        df,
        whole=F.expr("(array_max(_indexes) < size(_header)) IS TRUE"),
        fault="missing_columns",
        valid=F.expr(f"zip_with(_texts, records, (texts, record) -> {is_valid_sql})"),
        first_position=_FIRST_POSITION,
    ).selectExpr(*payloads.columns, "records", "rejection", "position")


def records(parsed: DataFrame) -> DataFrame:
    """Return the snapshot rows of accepted payloads, with volume ``name`` and ``position``."""
    return responses.get_accepted_records(parsed, _FIRST_POSITION)


def _scan_text(text: Column) -> Column:
    in_unquoted_cell = F.concat(text, F.lit('"')).rlike(_CLOSED)
    mode = (
        F.when(~text.rlike(_CLOSED), _QUOTED)
        .when(in_unquoted_cell, _PLAIN)
        .otherwise(_AT_START)
    )
    record_end = F.length(F.regexp_extract(text, _FIRST_RECORD, 0))
    depth = F.lit(0).alias("depth")
    split_point = F.when(record_end > 0, F.struct(depth, record_end.alias("end")))
    return F.struct(mode.alias("mode"), depth, split_point.alias("cut"))


def _frame_piece(
    piece: Column, is_first: Column, is_last: Column, first: Column
) -> Column:
    header = F.regexp_extract(first, _FIRST_RECORD, 0)
    return F.when(is_first, piece).otherwise(F.concat(header, piece))


FORMAT = chunks.PayloadFormat(
    parse, _OPENINGS, _scan_text, _frame_piece, has_header=True
)
