"""Strict parsing of raw CSV fields. Spark's built-in casts accept far more formats."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, translate, when
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

# The only accepted formats for integers, decimals and dates.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Strings that DataFrame libraries and databases write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only; `lower` would also map Unicode look-alikes to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    value = text.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return when(
            _matches_pattern(text, DECIMAL_PATTERN) & (F.abs(value) < float("inf")),
            value,
        )
    return when(
        _matches_pattern(
            text, DATE_PATTERN if isinstance(data_type, DateType) else INTEGER_PATTERN
        ),
        value,
    )


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_MARKERS), text)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Like `parse_field`, but also accept `-100.0`, a common export format for nullable integers."""
    return parse_field(regexp_replace(text, r"\.0\z", ""), data_type)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
