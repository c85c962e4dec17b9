"""Find the expected, reported and missing hours of an hourly time series.

Each day's hours are a bitmask in the low 24 bits of an integer. Comparing expected and reported
hours therefore joins one row per entity and day, and only missing hours are expanded into rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    greatest,
    hour,
    least,
    lit,
    sequence,
    shiftleft,
    to_date,
)

from gustline.functions.clock import (
    HOURS_PER_DAY,
    hour_number,
    hour_start,
    midnight_hour,
)
from gustline.session import get_shuffle_partitions


@dataclass(frozen=True)
class Span:
    """The first and last hour numbers of a series. Both are None if the series is empty."""

    first_hour: int | None
    last_hour: int | None

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        bounds_df = rows.agg(
            hour_number(F.min("timestamp")), hour_number(F.max("timestamp"))
        )
        return cls(*bounds_df.first())

    @property
    def first(self) -> Column:
        return lit(self.first_hour).cast("bigint")

    @property
    def last(self) -> Column:
        return lit(self.last_hour).cast("bigint")

    @property
    def hours(self) -> int:
        return 0 if self.first_hour is None else self.last_hour - self.first_hour + 1

    def added_to(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({"first_hour": self.first, "last_hour": self.last})


class LazySpan:
    """A span that is evaluated lazily within the query plan, so creating it triggers no job.

    The bounds are cross-joined as a single row, because a subquery is planned separately and may
    recompute its input.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._bounds = rows.agg(
            hour_number(F.min("timestamp")).alias("first_hour"),
            hour_number(F.max("timestamp")).alias("last_hour"),
        )

    def added_to(self, rows: DataFrame) -> DataFrame:
        return rows.crossJoin(broadcast(self._bounds))


def expected_hours(entities_df: DataFrame, span: Span | LazySpan) -> DataFrame:
    """Return one row per entity and day, with the hours in the span as the `expected` bitmask."""
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    days = sequence(to_date(hour_start(first_hour)), to_date(hour_start(last_hour)))
    midnight = midnight_hour("measurement_date")
    start_bit = greatest(first_hour - midnight, lit(0))
    end_bit = least(last_hour + 1 - midnight, lit(HOURS_PER_DAY))
    # Repartition first: the entity table is small and read by few tasks, but explodes to many rows.
    repartitioned_df = entities_df.repartition(
        get_shuffle_partitions(entities_df.sparkSession), *entities_df.columns
    )
    return (
        span.added_to(repartitioned_df)
        .withColumn("measurement_date", explode(days))
        .withColumn("expected", _bit_mask(end_bit) - _bit_mask(start_bit))
        .drop("first_hour", "last_hour")
    )


def reported_hours(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and day that has data, with its hours as the `reported` bitmask."""
    return rows.groupBy(*keys, to_date("timestamp").alias("measurement_date")).agg(
        bit_or(_bit_mask(hour("timestamp"))).alias("reported")
    )


def daily_coverage(
    rows: DataFrame, entities_df: DataFrame, key: str, span: Span | LazySpan
) -> DataFrame:
    """Return the `expected`, `reported` and `missing` bitmasks per entity and day of the span."""
    return (
        expected_hours(entities_df, span)
        .join(reported_hours(rows, [key]), [key, "measurement_date"], "left")
        .fillna({"reported": 0})
        .withColumn("missing", col("expected").bitwiseAND(bitwise_not("reported")))
    )


def missing_hours(
    rows: DataFrame, entities_df: DataFrame, key: str, span: Span | LazySpan
) -> DataFrame:
    """Return one row per entity and hour of the span for which it has no data."""
    missing_df = _explode_hour_mask(
        daily_coverage(rows, entities_df, key, span), col("missing")
    )
    timestamp = hour_start(midnight_hour("measurement_date") + col("hour_of_day"))
    return missing_df.select(
        *entities_df.columns, "measurement_date", timestamp.alias("timestamp")
    )


def missing_intervals(
    rows: DataFrame, entities_df: DataFrame, key: str, span: Span
) -> DataFrame:
    """Return runs of missing hours, split at midnight, as a `start` hour number and a `length`."""
    missing = col("missing")
    gap_start_mask = missing.bitwiseAND(bitwise_not(shiftleft(missing, 1)))
    gap_starts_df = _explode_hour_mask(
        daily_coverage(rows, entities_df, key, span), gap_start_mask
    )
    # Adding a run's lowest bit carries through the run, flipping all its bits plus the next one.
    flipped_bits = missing.bitwiseXOR(missing + _bit_mask(col("hour_of_day")))
    return gap_starts_df.select(
        *entities_df.columns,
        (midnight_hour("measurement_date") + col("hour_of_day")).alias("start"),
        (bit_count(flipped_bits) - 1).alias("length"),
    )


def _explode_hour_mask(daily_df: DataFrame, hour_mask: Column) -> DataFrame:
    return (
        daily_df.filter(hour_mask != 0)
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .filter(getbit(hour_mask, col("hour_of_day")) == 1)
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1), position.cast("int"))
