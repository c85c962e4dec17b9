"""Z-score anomaly detection within peer groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, nvl, when

from gustline.functions import stats
from gustline.operators.lookup import with_group_stats

Z_SCORE_DECIMALS = 6
ANOMALY_COLUMNS = ("z_score", "is_anomaly", "evaluation_status")


def peer_stats(value_col: str) -> tuple[Column, Column]:
    """Return the `peer_mean` and `peer_stddev` aggregate expressions, which ignore nulls."""
    return stats.mean(value_col).alias("peer_mean"), stats.stddev(value_col).alias(
        "peer_stddev"
    )


def is_outlier(value_col: str, sigma: Column | float) -> Column:
    """Check if a value is more than `sigma` standard deviations from `peer_mean`. Never null."""
    stddev = col("peer_stddev")
    abs_deviation = F.abs(col(value_col) - col("peer_mean"))
    return nvl((stddev > 0) & (abs_deviation > stddev * sigma), lit(False))


def score_against_peers(
    df: DataFrame,
    peer_keys: Sequence[str],
    value_col: str,
    sigma: float,
    *,
    also: Sequence[Column] = ()
) -> DataFrame:
    """Add peer statistics and anomaly columns. Each row is included in its own peer group.

    Args:
        df: Input rows. Scanned twice, so it should be materialized.
        peer_keys: Columns that define a peer group. Groups may be of any size.
        also: Additional peer group aggregates to compute in the same pass.
    """
    return with_anomaly_columns(
        with_group_stats(df, peer_keys, *peer_stats(value_col), *also), value_col, sigma
    )


def with_anomaly_columns(df: DataFrame, value_col: str, sigma: float) -> DataFrame:
    """Add `z_score`, `is_anomaly` and `evaluation_status`. Requires the `peer_stats` columns.

    Rows with a null value or no peer variance get a null z-score and are not flagged.
    """
    is_scorable = isnotnull(value_col) & (col("peer_stddev") > 0)
    z_score = (col(value_col) - col("peer_mean")) / col("peer_stddev")
    status = (
        when(is_scorable, "evaluated")
        .when(isnull(value_col), "missing_measurements")
        .otherwise("insufficient_variance")
    )
    return df.withColumns(
        {
            "z_score": when(is_scorable, F.round(z_score, Z_SCORE_DECIMALS)),
            "is_anomaly": is_outlier(value_col, sigma),
            "evaluation_status": status,
        }
    )
