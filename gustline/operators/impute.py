"""Impute nulls from the other rows of a small group, such as one day of a turbine's readings."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from gustline.functions import angles

Estimator = Callable[[Column, WindowSpec], Column]

# Spark's quantile summary keeps every value of a group that is much smaller than its accuracy.
_EXACT_PERCENTILE_ACCURACY = 2**31 - 1


def lower_median(value: Column, group: WindowSpec) -> Column:
    """Return the exact median as an observed value: the lower middle one for an even count."""
    return approx_percentile(value, 0.5, _EXACT_PERCENTILE_ACCURACY).over(group)


def circular_mean(value: Column, group: WindowSpec) -> Column:
    """Return the circular mean of compass directions, so that 359 and 1 average to 0."""
    mean_east = avg(angles.east_component(value)).over(group)
    mean_north = avg(angles.north_component(value)).over(group)
    return angles.bearing(mean_east, mean_north)


def fill_nulls(
    df: DataFrame,
    group: Sequence[str],
    estimators: Mapping[str, Estimator],
    *,
    among: Column | None = None,
) -> DataFrame:
    """Impute each column in `estimators` from its group's values, and add `<column>_was_imputed`.

    Nulls remain if the group has no values. All columns are imputed in one pass with one shuffle.

    Args:
        group: Columns that partition the rows into groups of bounded size.
        among: Predicate for the rows that feed the estimates and are imputed. Defaults to all rows.
    """
    window = Window.partitionBy(*group)
    is_eligible = lit(True) if among is None else among
    fill_values = {
        f"{name}_fill": when(
            is_eligible & isnull(name), estimator(when(is_eligible, col(name)), window)
        )
        for name, estimator in estimators.items()
    }
    imputed_values = {name: coalesce(name, f"{name}_fill") for name in estimators}
    flags = {f"{name}_was_imputed": isnotnull(f"{name}_fill") for name in estimators}
    return (
        df.withColumns(fill_values)
        .withColumns(imputed_values | flags)
        .drop(*fill_values)
    )
