"""Sigma clipping: iteratively remove each group's extreme outliers until none remain.

A group's remaining values always lie within a single interval (its band). A pass therefore doesn't
need to rewrite rows: it is one aggregation over the groups that haven't converged, however large.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from gustline.operators.lookup import join_lookup, measure_size_bytes
from gustline.operators.peers import peer_stats
from gustline.sources.scratch import RollingCheckpoint

# Tolerance in standard deviations, so that rounding error never clips a value exactly on a bound.
TIE_TOLERANCE = 1e-9


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, sigma: float
) -> DataFrame:
    """Add `clipped_in`, the pass that clipped a row, and the unclipped values' mean and stddev.

    Args:
        df: Read once per pass, so it should be materialized. Keys and values must not be null.
    """

    def is_out_of_bounds(bounds: Column) -> Column:
        return ~col(value_col).between(bounds["low"], bounds["high"])

    return (
        join_lookup(
            df,
            _compute_clipping_bounds(
                df.select(*keys, value_col), keys, value_col, sigma
            ),
            keys,
        )
        .withColumn(
            "clipped_in", get(F.filter("bands", is_out_of_bounds), 0)["pass_no"]
        )
        .drop("bands")
    )


def _compute_clipping_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, sigma: float
) -> DataFrame:
    """Return each group's bounds per pass (`bands`), and the final pass's mean and stddev."""
    mean = col("peer_mean")
    stddev = col("peer_stddev")
    margin = when(stddev > 0, (sigma + TIE_TOLERANCE) * stddev)
    new_bounds = {
        "low": greatest("low", mean - margin),
        "high": least("high", mean + margin),
    }

    remaining_df = df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    checkpoint, passes_df = RollingCheckpoint(), None
    for pass_no in itertools.count(1):
        stats_df = (
            remaining_df.groupBy(*keys, "low", "high")
            .agg(
                *peer_stats(value_col),
                F.min(value_col).alias("least"),
                F.max(value_col).alias("greatest"),
            )
            .withColumns(new_bounds | {"pass_no": lit(pass_no)})
        )
        passes_df = checkpoint.store(
            stats_df if passes_df is None else passes_df.unionByName(stats_df)
        )
        has_outliers = (col("pass_no") == pass_no) & expr(
            "least < low OR greatest > high"
        )
        unconverged_df = passes_df.filter(has_outliers).select(*keys, "low", "high")
        if not (size_bytes := measure_size_bytes(unconverged_df)):
            break
        remaining_df = join_lookup(
            df, unconverged_df, keys, lookup_bytes=size_bytes
        ).filter(col(value_col).between(col("low"), col("high")))
    return checkpoint.store(
        passes_df.groupBy(*keys).agg(
            sort_array(collect_list(struct("pass_no", "low", "high"))).alias("bands"),
            max_by("peer_mean", "pass_no").alias("peer_mean"),
            max_by("peer_stddev", "pass_no").alias("peer_stddev"),
        )
    )
