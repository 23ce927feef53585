"""Column expressions for text. Each is at most O(n log n) in the number of words."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    An expression referenced directly in a higher-order function is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def map_sliding_windows(
    words: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each sliding window of `width` words. `words` should be bound by `let`."""
    return transform(
        index_range(size(words) - width + 1),
        lambda start: combine(*(words[start + offset] for offset in range(width))),
    )
