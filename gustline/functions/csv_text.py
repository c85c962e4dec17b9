"""Helpers for parsing CSV lines with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

_FIELD_AFTER_COMMA = r',(?:"((?:[^"]++|"")*+)"(?![^,])|([^,]*+))'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing enclosing quotes and preserving whitespace."""
    # A line never contains a newline, so it is a safe delimiter once the quotes are removed.
    delimited = regexp_replace(concat(lit(","), line), _FIELD_AFTER_COMMA, "\n$1$2")
    unescaped = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))


def first_line(content: Column) -> Column:
    """Return a file's first line, stripping any byte-order mark (BOM) and line ending."""
    return regexp_replace(substring_index(content, "\n", 1), r"\A\uFEFF|\r\z", "")


def header_names(line: Column) -> Column:
    """Parse the column names from a header line. An empty line yields an empty array."""
    return when(line != "", split_fields(line)).otherwise(array().cast("array<string>"))
