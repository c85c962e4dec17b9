"""Strict string parsers that return null for malformed input instead of failing the job.

Spark's casts accept formats a data logger should not send ('1d', '0x1p3', '2025-3-1T4'), so each
parser validates the string against a regex before casting it.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    regexp_extract_all,
    substring_index,
    trim,
    when,
    xxhash64,
)

_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER = r"\A *+[+-]?\d++ *+\z"
_DECIMAL = r"\A *+[0-9.eE+-]++ *+\z"
_NOT_FINITE = r"\A *+(?i:nan|[+-]?inf(?:inity)?) *+\z"


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, allowing surrounding spaces."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double, allowing surrounding spaces."""
    return when(text.rlike(_DECIMAL) | text.rlike(_NOT_FINITE), text.try_cast("double"))


def trailing_number(
    text: Column, prefix: str, suffix: str, *, likely: Column
) -> Column:
    """Extract the digits N from a string ending in `<prefix>N<suffix>`, if N fits in a bigint.

    Args:
        likely: The expected value for most rows. Checked first as a fast path that skips the regex.
    """
    expected_ending = concat(lit(prefix), likely.cast("string"), lit(suffix))
    pattern = rf"{re.escape(prefix)}([0-9]+){re.escape(suffix)}\z"
    extracted = get(regexp_extract_all(text, lit(pattern), 1), 0).try_cast("bigint")
    return when((likely >= 0) & text.endswith(expected_ending), likely).otherwise(
        extracted
    )


def file_name(path: Column) -> Column:
    """Return the basename: the part after the last slash, or the whole path if it has none."""
    return substring_index(path, "/", -1)


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys if `text` is exactly one valid JSON object, else null.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the
    text is wrapped in an array and followed by a sentinel derived from its hash. The input is
    valid only if the sentinel parses as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    parsed = from_json(
        concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]')),
        "array<map<string,string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_single_object = map_contains_key(get(parsed, 1), sentinel)
    return when(is_single_object, array_distinct(map_keys(get(parsed, 0))))
