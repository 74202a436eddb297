"""Strict string parsing, as an alternative to Spark's lenient casts.

A plain cast accepts ``1d`` as a number and ``2025-3`` as a date. Here a value must match the exact
format before it is cast; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    LongType(): r"\s*[+-]?\d+\s*",
    DoubleType(): r"\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*",
    DateType(): _DATE_PATTERN,
    TimestampType(): _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?",
}

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def stripped(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, or return null. Timestamps must be naive and read as UTC."""
    if data_type == StringType():
        return text
    cast_input = F.concat(text, F.lit("Z")) if data_type == TimestampType() else text
    return F.when(
        text.rlike(rf"^{_TYPE_PATTERNS[data_type]}\z"),
        cast_input.try_cast(data_type.simpleString()),
    )
