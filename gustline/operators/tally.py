"""Aggregate metrics from multiple tables by a shared key."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame

from gustline.functions.stats import sum_where


def sum_by_key(
    keys: Sequence[Column | str], *tables: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Sum each table's named metrics, returning one row per key found in any table.

    A sum is 0 if the key is missing from its table. This is equivalent to aggregating each table
    and outer joining the results, but needs only one shuffle of partial sums.
    """
    metric_dfs = [
        df.select(*keys, *(expr.alias(name) for name, expr in metrics.items()))
        for df, metrics in tables
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    key_cols = union_df.columns[: len(keys)]
    metric_cols = union_df.columns[len(keys) :]
    return union_df.groupBy(*key_cols).agg(
        *(sum_where(name).alias(name) for name in metric_cols)
    )
