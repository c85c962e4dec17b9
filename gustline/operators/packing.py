"""Lossless packing of parsed raw lines to reduce shuffle size.

Shuffle data is compressed in row format, so every field that varies between consecutive rows adds
to its size. Fields that vary within a logger's file are therefore encoded as adjacent integer
columns. Values that would not round-trip exactly stay in their original columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    inline,
    isnull,
    lit,
    lpad,
    nvl,
    octet_length,
    replace,
    rpad,
    shiftleft,
    shiftright,
    split,
    struct,
    when,
)

from gustline.functions.clock import hour_number, hour_start, midnight_hour
from gustline.telemetry import DATE_COLUMN, READING_COLUMNS

_RAW_READING_COLUMNS = [f"raw_{reading}" for reading in READING_COLUMNS]
_PLACE, _JOINED = "packed_place", "joined_texts"
_HOUR_BITS = 5

# The concatenated readings are parsed as hex digits. Short strings only vary in the first word.
_PACKED_COLUMNS = ["packed_head", "packed_tail"]
_WORD_DIGITS = 16
_POINT, _END = "A", "B"
_PACKABLE_PATTERN = r"\A" + _END.join(["[0-9.]*+"] * len(_RAW_READING_COLUMNS)) + r"\z"


def shuffle_packed(
    lines_df: DataFrame, keys: Sequence[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the lines, apply `shuffle` and unpack the result. The shuffle `keys` are not packed.

    `lines_df` must contain the turbine-hour key, the date, and the raw turbine id and readings.
    """
    unpack_exprs = {
        name: expr for name, expr in _unpacked_fields().items() if name not in keys
    }
    shuffled_df = shuffle(_pack_lines(lines_df, list(unpack_exprs))).withColumn(
        _JOINED, _unpacked_texts()
    )
    fields = (coalesce(name, expr).alias(name) for name, expr in unpack_exprs.items())
    # The inline generator blocks predicate pushdown, which would otherwise repeat all the parsing.
    unpacked_df = shuffled_df.select(
        *lines_df.drop(*unpack_exprs).columns, inline(array(struct(*fields)))
    )
    return unpacked_df.select(*lines_df.columns)


def _pack_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    joined_text = col(_JOINED)
    max_digits = _WORD_DIGITS * len(_PACKED_COLUMNS)
    is_packable = (octet_length(joined_text) <= max_digits) & joined_text.rlike(
        _PACKABLE_PATTERN
    )
    hex_digits = rpad(replace(joined_text, lit("."), lit(_POINT)), max_digits, _END)
    packed_words = {
        name: conv(
            joined_text.substr(index * _WORD_DIGITS + 1, _WORD_DIGITS), 16, -10
        ).cast("long")
        for index, name in reversed(list(enumerate(_PACKED_COLUMNS)))
    }

    def needs_original(name: str) -> Column:
        # Nulls are encoded as empty strings, so actual empty strings must stay in their column.
        return (
            joined_text.isNull() | (col(name) == "")
            if name in _RAW_READING_COLUMNS
            else isnull(_PLACE)
        )

    return (
        lines_df.withColumn(
            _JOINED,
            concat_ws(_END, *(nvl(name, lit("")) for name in _RAW_READING_COLUMNS)),
        )
        .withColumn(_JOINED, when(is_packable, hex_digits))
        .withColumns(packed_words | {_PLACE: _packed_key()})
        .withColumns({name: when(needs_original(name), col(name)) for name in fields})
        .drop(_JOINED)
    )


def _packed_key() -> Column:
    """Bit-pack the turbine id and hour of day; null unless the raw id and timestamp round-trip."""
    turbine_id = col("turbine_id")
    hour = hour_number("timestamp") - midnight_hour(DATE_COLUMN)
    shifted_id = shiftleft(turbine_id, _HOUR_BITS)
    is_lossless = (
        (shiftright(shifted_id, _HOUR_BITS) == turbine_id)
        & (turbine_id.cast("string") == col("raw_turbine_id"))
        & hour.between(0, 2**_HOUR_BITS - 1)
        & (hour_start(hour_number("timestamp")) == col("timestamp"))
    )
    return when(is_lossless, shifted_id + hour)


def _unpacked_texts() -> Column:
    hex_digits = concat(
        *(lpad(F.hex(name), _WORD_DIGITS, "0") for name in _PACKED_COLUMNS)
    )
    return split(
        replace(hex_digits, lit(_POINT), lit(".")), _END, len(_RAW_READING_COLUMNS) + 1
    )


def _unpacked_fields() -> dict[str, Column]:
    turbine_id = shiftright(_PLACE, _HOUR_BITS)
    hour = col(_PLACE).bitwiseAND(2**_HOUR_BITS - 1)
    raw_readings = {
        name: get(_JOINED, index) for index, name in enumerate(_RAW_READING_COLUMNS)
    }
    return {
        "turbine_id": turbine_id,
        "raw_turbine_id": turbine_id.cast("string"),
        "timestamp": hour_start(midnight_hour(DATE_COLUMN) + hour),
        **{name: when(text != "", text) for name, text in raw_readings.items()},
    }
