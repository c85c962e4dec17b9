"""Merge adjacent intervals into maximal runs (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

Combiners = Mapping[str, Callable[[str], Column]]


def merge_runs(
    intervals_df: DataFrame,
    keys: Sequence[str],
    combiners: Combiners | None = None,
    *,
    block_length: int = 1024,
) -> DataFrame:
    """Merge each key's contiguous intervals, returning one row per maximal run.

    To avoid sorting a key's full history in one task, intervals are first merged within blocks of
    positions. Only boundary runs, at most two per block, are then merged across blocks.

    Args:
        intervals_df: Intervals with integer `start` and `length`, non-overlapping within each key.
        combiners: Additional columns to keep, each mapped to an aggregate function that can be
            reapplied to partial results, such as sum or max.
    """
    blocks_df = intervals_df.withColumn("block", floor(col("start") / block_length))
    partial_runs_df = _merge_adjacent_intervals(
        blocks_df, [*keys, "block"], combiners or {}
    )

    offset = col("start") - col("block") * block_length
    block_window = Window.partitionBy(*keys, "block")
    is_interior = (offset > F.min(offset).over(block_window)) & (
        offset + col("length") < block_length
    )
    regrouped_df = partial_runs_df.withColumn("block", when(is_interior, col("block")))
    return _merge_adjacent_intervals(
        regrouped_df, [*keys, "block"], combiners or {}
    ).drop("block")


def _merge_adjacent_intervals(
    intervals_df: DataFrame, keys: Sequence[str], combiners: Combiners
) -> DataFrame:
    """Group intervals by end minus cumulative length, which is constant in a run and grows at gaps."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_id = col("start") + col("length") - F.sum("length").over(cumulative_window)
    aggregates = {"start": F.min, "length": F.sum, **combiners}
    return (
        intervals_df.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .drop("run")
    )
