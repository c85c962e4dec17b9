"""Filter a large table by a set of turbine-days without shuffling the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

from gustline.operators.lookup import join_lookup, measure_size_bytes
from gustline.sources.scratch import materialize
from gustline.telemetry import DATE_COLUMN

_WORD, _MASK = "turbine_word", "turbine_mask"
_WORD_BITS = 6


class TurbineDaySet:
    """The set of turbine-days in a DataFrame. Rows with a null turbine id or date never match.

    Each bitmask covers 64 consecutive turbine ids for one day, so the set can still be broadcast
    when an explicit list of keys would be far too large.
    """

    def __init__(self, rows: DataFrame) -> None:
        masks_df = rows.groupBy(DATE_COLUMN, _word_index().alias(_WORD)).agg(
            bit_or(_bit_mask()).alias(_MASK)
        )
        self._masks = materialize(masks_df)
        self._bytes = measure_size_bytes(self._masks)

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's turbine-day is in the set."""
        keyed_df = rows.withColumn(_WORD, _word_index())
        joined_df = join_lookup(
            keyed_df,
            self._masks,
            [DATE_COLUMN, _WORD],
            "left",
            lookup_bytes=self._bytes,
        )
        is_member = zeroifnull(col(_MASK).bitwiseAND(_bit_mask())) != 0
        return joined_df.select(*rows.columns, is_member.alias(flag_col))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into (matched, unmatched) DataFrames by membership in the set."""
        flagged_df = self.mark(rows, "is_member")
        is_member = col("is_member")
        return flagged_df.filter(is_member).drop("is_member"), flagged_df.filter(
            ~is_member
        ).drop("is_member")


def _word_index() -> Column:
    return shiftright("turbine_id", _WORD_BITS)


def _bit_mask() -> Column:
    bit_position = col("turbine_id").bitwiseAND(2**_WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
