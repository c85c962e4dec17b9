"""Window functions with bounded lookback and lookahead over hourly time series."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lead, sequence, when

from gustline.functions.clock import hour_number

_BLOCK_HOURS = 240


@dataclass(frozen=True)
class HourlyWindow:
    """Window expression builder. Offsets are in hours, not rows, so they include missing hours."""

    timeline: WindowSpec

    def between(self, start: int, end: int) -> WindowSpec:
        """Return the range frame between two hour offsets, inclusive."""
        return self.timeline.rangeBetween(start, end)

    def at(self, value: Column | str, offset: int) -> Column:
        """Return the value `offset` hours later (earlier if negative), or null if no row exists."""
        if abs(offset) != 1:
            return F.max(value).over(self.between(offset, offset))
        is_adjacent = (
            lead("hour_no", offset).over(self.timeline) == col("hour_no") + offset
        )
        return when(is_adjacent, lead(value, offset).over(self.timeline))


def with_hourly_window(
    df: DataFrame,
    key: str,
    build_columns: Callable[[HourlyWindow], Mapping[str, Column]],
    *,
    back: int,
    ahead: int = 0,
) -> DataFrame:
    """Add per-key window columns that look at most `back` hours back and `ahead` hours ahead.

    Each series is partitioned into blocks of at least ten days, and rows near a boundary are
    replicated to the adjacent block. This bounds the rows sorted per task for any history length.
    """
    block_hours = max(_BLOCK_HOURS, 4 * (back + ahead))
    hour = col("hour_no")
    target_blocks = sequence(
        floor((hour - ahead) / block_hours), floor((hour + back) / block_hours)
    )
    block_window = Window.partitionBy(key, "block").orderBy("hour_no")
    return (
        df.withColumn("hour_no", hour_number("timestamp"))
        .withColumn("block", explode(target_blocks))
        .withColumns(dict(build_columns(HourlyWindow(block_window))))
        .filter(col("block") == floor(hour / block_hours))
        .drop("hour_no", "block")
    )
