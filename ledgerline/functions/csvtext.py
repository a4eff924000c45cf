"""Parsing raw CSV text lines into typed fields with Spark expressions.

A landing line is split on commas outside double quotes, then each field is
typed by its position.  A field is
typed only when its whole text is a valid value of the column's type;
anything else becomes NULL, the way a permissive CSV read treats it, and
the row is kept.

Valid values: integers (optional sign, digits, within the type's range),
decimal numbers (optional sign and exponent), dates ``yyyy-MM-dd``,
timestamps ``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits read as
UTC, and booleans ``true``/``false`` in any case.  Text is always valid and
is kept exactly, spaces and case included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# Field patterns a value must match before it is converted.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
BOOLEAN_VALUES = ("true", "false")

# Options of Spark's own CSV source: comma separated, double quotes, a doubled quote inside
# a quoted field stands for one quote, surrounding spaces are kept.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Stands for a comma inside quotes while a line is split, and for itself with another letter after it.
_MARK = "\u0001"
_BYTE_ORDER_MARK = "\ufeff"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return (files with CRLF line ends)."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_byte_order_mark(line: Column) -> Column:
    return F.regexp_replace(line, "^" + _BYTE_ORDER_MARK, "")


def split_fields(line: Column) -> Column:
    """All fields of a line as an array of text, split on commas outside double quotes.

    Quotes are removed; a doubled quote inside a quoted part stands for one
    quote, and a last quote without a partner is text.
    """
    parts = F.split(line, '"', -1)
    last = F.size(parts) - 1

    def outside_or_quoted(part: Column, place: Column) -> Column:
        text = F.replace(part, F.lit(_MARK), F.lit(_MARK + "m"))
        quoted = F.replace(text, F.lit(","), F.lit(_MARK + "c"))
        return (
            F.when((place % 2 == 1) & (place == last), F.concat(F.lit('"'), text))
            .when(place % 2 == 1, quoted)
            .when((part == "") & (place > 0) & (place < last), F.lit('"'))
            .otherwise(text)
        )

    marked = F.split(F.array_join(F.transform(parts, outside_or_quoted), ""), ",", -1)
    plain = lambda x: F.replace(F.replace(x, F.lit(_MARK + "c"), F.lit(",")), F.lit(_MARK + "m"), F.lit(_MARK))
    return F.when(line.contains('"'), F.transform(marked, plain)).otherwise(F.split(line, ",", -1))


def typed_field(text: Column, dtype: DataType) -> Column:
    """Convert one text field to ``dtype``; NULL when the text is empty or not a valid value."""
    if isinstance(dtype, StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(dtype, (LongType, IntegerType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, DoubleType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, DateType):
        return F.when(text.rlike(DATE_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, TimestampType):
        # An explicit UTC offset makes the reading independent of the session time zone.
        return F.when(
            text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast(dtype)
        )
    if isinstance(dtype, BooleanType):
        lowered = F.lower(text)
        return F.when(lowered.isin(*BOOLEAN_VALUES), lowered == "true")
    raise TypeError(f"no CSV conversion for {dtype.simpleString()}")


def bad_value(text: Column, dtype: DataType) -> Column:
    """True when a non-empty field cannot be read as ``dtype``."""
    return text.isNotNull() & (text != "") & typed_field(text, dtype).isNull()
