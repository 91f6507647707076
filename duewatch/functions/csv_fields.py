"""Strict parsing of CSV lines and fields.

Spark's CSV reader repairs stray quotes and drops excess decimal places. Billing loads must
quarantine such lines instead, so these expressions only accept values that parse losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# An RFC 4180 field. Possessive quantifiers keep matching linear on very long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMESTAMP = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME_OF_DAY})?\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if it is not an RFC 4180 record."""
    is_simple = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(is_simple, split(line, ",")).when(line.rlike(_RECORD), quoted_fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a ``split_record`` field and unescape doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Return null if it is malformed or would lose precision."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        return when(text.rlike(_TIMESTAMP), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        fits_scale = text.rlike(rf"\A-?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}}0*+)?\z")
        return when(fits_scale, text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        is_integer = text.rlike(r"\A-?[0-9]++(?:\.0++)?\z")
        return when(is_integer, substring_index(text, ".", 1).try_cast(data_type))
    raise TypeError(f"cannot read {data_type.simpleString()} from a CSV field")
