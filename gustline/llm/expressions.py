"""String and array column expressions shared by several operators."""

import codecs
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    length,
    lit,
    lower,
    nvl,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it.

    A separate column isn't enough: the optimizer may inline its expression into a lambda, where it
    would be recomputed for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from each leftmost, non-overlapping match."""
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sequence_from_one(last: Column) -> Column:
    """Return the integers from 1 to `last` (inclusive), or an empty array if `last` is below 1."""
    return when(last >= 1, sequence(lit(1), last)).otherwise(array().cast("array<int>"))


def bit_mask(value: Column) -> Column:
    """Return a long with a single bit set, at the position given by the low six bits of `value`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def ngram_hashes(words: Column, ngram_size: int) -> Column:
    """Return a 64-bit hash of every n-gram of `ngram_size` words, in order."""
    starts = sequence_from_one(size(words) - (ngram_size - 1))
    return transform(starts, lambda start: xxhash64(F.slice(words, start, ngram_size)))


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the integers obtained by applying `func` to each element."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def running_totals(values: Column) -> Column:
    """Return the inclusive cumulative sums of an array."""
    return array_scan(values, lit(0), "long", lambda acc, x: acc + x)


def array_scan(
    elements: Column,
    start: Column,
    state_type: str,
    step: Callable[[Column, Column], Column],
) -> Column:
    """Fold an array from the initial state `start`, returning the state after each element.

    Appending copies the array, so the n states are built in blocks of about sqrt(n).
    """

    def scan_block(states: Column, block: Column) -> Column:
        block_states = aggregate(
            block,
            F.slice(states, -1, 1),
            lambda acc, x: array_append(acc, step(element_at(acc, -1), x)),
        )
        return concat(states, F.slice(block_states, 2, size(block)))

    def scan_in_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        blocks = transform(
            sequence_from_one(block_size),
            lambda n: F.slice(values, (n - 1) * block_size + 1, block_size),
        )
        initial_states = array(start).cast(f"array<{state_type}>")
        return F.slice(aggregate(blocks, initial_states, scan_block), 2, size(values))

    return let(elements, scan_in_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent [`start`, `end`) spans into sorted, disjoint spans."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a start past the previous end marks a gap.
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: nvl(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        spans,
        lambda input_spans: let(
            array(sort_array(input_spans["start"]), sort_array(input_spans["end"])),
            lambda bounds: merge_sorted_bounds(bounds[0], bounds[1]),
        ),
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def substrings(text: Column, spans: Column) -> Column:
    """Extract each span's substring. Fixed-width UTF-32 allows direct indexing without a scan."""

    def extract_span(encoded: Column, bounds: Column) -> Column:
        start = bounds["start"].cast("int")
        end = bounds["end"].cast("int")
        span_bytes = encoded.substr(4 * start + 1, 4 * (end - start))
        # The decoder strips one leading byte-order mark, so prepend one to preserve the text's own.
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda s: extract_span(encoded, s)),
    )
