"""Exact medians for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, isnotnull

from gustline.functions.stats import clamp
from gustline.operators.lookup import with_group_stats

# The quantile sketch has a relative rank error of at most 1/_ACCURACY.
_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 4 / _ACCURACY, 0.5 + 4 / _ACCURACY]


def group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group, using the lower middle value for even counts.

    A quantile sketch first finds lower and upper bounds on the median. Clamping values to these
    bounds preserves the median and lets map-side aggregation reduce each group to the distinct
    values in its middle 0.1%. Only those values are sorted.

    Keys must not be null. Null values are ignored. `df` is scanned twice.
    """
    non_null_df = df.select(*keys, value_col).filter(isnotnull(value_col))
    with_bounds_df = with_group_stats(
        non_null_df,
        keys,
        approx_percentile(value_col, _MEDIAN_QUANTILE_BOUNDS, _ACCURACY).alias(
            "bracket"
        ),
    )
    clamped_value = clamp(col(value_col), col("bracket")[0], col("bracket")[1])
    counts_df = with_bounds_df.groupBy(*keys, clamped_value.alias(output_col)).count()

    cumulative_window = Window.partitionBy(*keys).orderBy(output_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_median = 2 * F.sum("count").over(cumulative_window) >= F.sum("count").over(
        group_window
    )
    return (
        counts_df.withColumn("reaches_middle", reaches_median)
        .filter("reaches_middle")
        .groupBy(*keys)
        .agg(F.min(output_col).alias(output_col))
    )
