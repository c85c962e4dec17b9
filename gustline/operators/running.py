"""Running aggregates over preceding or following rows in ordered groups of any size."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
)

from gustline.sources.scratch import materialize

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


class RunningAggregate(NamedTuple):
    """An aggregate over strictly preceding, strictly following or all rows; null if there are none."""

    function: Literal["sum", "min", "max"]
    value: Column | str
    over: Literal["before", "after", "all"]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    *,
    in_blocks: bool,
) -> DataFrame:
    """Add running aggregates partitioned by `keys`, which must not be null.

    Args:
        order: Sort columns. They must uniquely order the rows of each key.
        in_blocks: Enable for groups too large for one task. Rows are range-partitioned into blocks,
            and each block's running values are combined with the totals of the other blocks.
    """
    if not in_blocks:
        return _with_window_aggregates(rows, keys, order, columns)

    partitioned_df = rows.repartitionByRange(*keys, *order)
    blocks_df = materialize(partitioned_df.withColumn("block", spark_partition_id()))
    block_keys = [*keys, "block"]

    block_totals_df = blocks_df.groupBy(*block_keys).agg(
        *(
            _AGGREGATE_FUNCTIONS[spec.function](spec.value).alias(name)
            for name, spec in columns.items()
        )
    )
    carry_specs = {
        f"{name}_carry": spec._replace(value=name) for name, spec in columns.items()
    }
    carry_df = _with_window_aggregates(
        block_totals_df, keys, ["block"], carry_specs
    ).drop(*columns)
    combined_exprs = {
        name: _combine_with_carry(spec, col(name), col(f"{name}_carry"))
        for name, spec in columns.items()
    }
    joined_df = _with_window_aggregates(blocks_df, block_keys, order, columns).join(
        carry_df, block_keys
    )
    return joined_df.withColumns(combined_exprs).drop("block", *carry_specs)


def _combine_with_carry(
    spec: RunningAggregate, block_value: Column, carry: Column
) -> Column:
    if spec.over == "all":
        return carry
    if spec.function == "sum":
        return coalesce(block_value + carry, block_value, carry)
    return (least if spec.function == "min" else greatest)(block_value, carry)


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    asc_window = Window.partitionBy(*keys).orderBy(*order)
    # Spark recomputes unbounded-following frames for every row, so 'after' reverses the sort instead.
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    frames = {
        "before": asc_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": desc_window.rowsBetween(Window.unboundedPreceding, -1),
        "all": asc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            name: _AGGREGATE_FUNCTIONS[spec.function](spec.value).over(
                frames[spec.over]
            )
            for name, spec in columns.items()
        }
    )
