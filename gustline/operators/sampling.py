"""Deterministic uniform sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

_RANDOM_BITS = 52


def sample_per_group(
    counts_df: DataFrame,
    group_keys: Sequence[str],
    count_col: str,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample up to `sample_size` rows per group without replacement, numbered by `sample_no`.

    Each occurrence of a row gets an exponentially distributed arrival time, and the earliest are
    selected. Times are derived from a hash of the row, so input order does not affect the result.
    Heavily duplicated rows are cheap: with n occurrences remaining, the next inter-arrival time is
    exponential with rate n, so only the first `sample_size` arrivals are generated.

    Args:
        counts_df: Distinct rows, each with its occurrence count in `count_col`.
    """
    data_cols = [name for name in counts_df.columns if name != count_col]
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), to_json(struct(*data_cols)), "draw"), 64 - _RANDOM_BITS
    )
    interarrival_time = -log((random_bits + 0.5) / 2**_RANDOM_BITS) / (
        col(count_col) - col("draw")
    )
    draw_indices = sequence(lit(0), least(col(count_col), lit(sample_size)) - 1)
    # Spark applies the per-group limit map-side, before shuffling for this ranking.
    rank_window = Window.partitionBy(*group_keys).orderBy("drawn_at", *data_cols)
    return (
        counts_df.withColumn("draw", explode(draw_indices))
        .withColumn(
            "drawn_at",
            F.sum(interarrival_time).over(
                Window.partitionBy(*data_cols).orderBy("draw")
            ),
        )
        .select(*data_cols, row_number().over(rank_window).alias("sample_no"))
        .filter(col("sample_no") <= sample_size)
    )
