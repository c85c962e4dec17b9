"""Anomaly baselines for daily turbine averages other than the fleet mean and standard deviation.

Each rule takes the materialized output of `analytics.power.daily_averages`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    lit,
    nvl,
    sqrt,
    to_date,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from gustline.operators.clipping import TIE_TOLERANCE, clip_outliers
from gustline.operators.lookup import join_lookup
from gustline.operators.median import group_medians
from gustline.operators.peers import (
    Z_SCORE_DECIMALS,
    ANOMALY_COLUMNS,
    score_against_peers,
    is_outlier,
)
from gustline.settings import Settings
from gustline.sources.fleet import Fleet, source_group
from gustline.sources.scratch import materialize
from gustline.telemetry import AVG_POWER_COLUMN, DATE_COLUMN, TURBINE_DAY_KEY

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# The peer standard deviation (MW) must exceed this value for a z-score to be meaningful.
_MIN_DEVIATION = 1e-6


def flag_anomalies_by_farm(
    averages: DataFrame, readings: DataFrame, fleet: Fleet, settings: Settings
) -> DataFrame:
    """Apply the standard z-score rule with each turbine's farm as its peer group.

    Every registered turbine gets a row for every date present in `readings`.
    """
    days = readings.agg(collect_set(to_date("timestamp"))).scalar()
    date_spine = fleet.register.select(
        "turbine_id", "farm_id", days.alias("days")
    ).select(explode("days").alias(DATE_COLUMN), "turbine_id", "farm_id")
    turbine_days = date_spine.join(averages, TURBINE_DAY_KEY, "left")
    return score_against_peers(
        turbine_days, ["farm_id", DATE_COLUMN], AVG_POWER_COLUMN, settings.sigma
    ).select(
        *date_spine.columns,
        AVG_POWER_COLUMN,
        col("peer_mean").alias("farm_mean_power_output_mw"),
        col("peer_stddev").alias("farm_stddev_power_output_mw"),
        *ANOMALY_COLUMNS,
    )


def flag_anomalies_by_capacity_factor(
    averages: DataFrame, fleet: Fleet, settings: Settings
) -> DataFrame:
    """Apply the standard z-score rule to the capacity factor of turbines with a rated power.

    In a mixed-capacity fleet, scoring absolute MW would flag large turbines for their size alone.
    """
    rated = fleet.describe(averages, "rated_power_mw").filter("rated_power_mw > 0")
    capacity_factors = rated.withColumn(
        "capacity_factor", col(AVG_POWER_COLUMN) / col("rated_power_mw")
    )
    return score_against_peers(
        capacity_factors, [DATE_COLUMN], "capacity_factor", settings.sigma
    ).select(
        DATE_COLUMN,
        "turbine_id",
        "capacity_factor",
        col("peer_mean").alias("fleet_capacity_factor"),
        "z_score",
        "is_anomaly",
    )


def flag_anomalies_by_source_group(
    averages: DataFrame, settings: Settings
) -> DataFrame:
    """Flag anomalies using a leave-one-out z-score within each source group.

    In a group of five, no value can be two sample standard deviations from the mean, so each
    turbine is excluded from its own baseline. Peer statistics are pooled from the preceding and
    following window frames.
    """
    group_window = Window.partitionBy(DATE_COLUMN, "source_group_id").orderBy(
        "turbine_id"
    )
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    following = group_window.rowsBetween(1, Window.unboundedFollowing)
    (count_a, mean_a, variance_a), (count_b, mean_b, variance_b) = (
        [
            zeroifnull(agg_func(AVG_POWER_COLUMN).over(frame))
            for agg_func in (count, avg, var_pop)
        ]
        for frame in (preceding, following)
    )
    peer_count = count_a + count_b
    between_sum_squares = try_divide(
        (mean_a - mean_b) ** 2 * count_a * count_b, peer_count
    )
    total_sum_squares = (
        count_a * variance_a + count_b * variance_b + between_sum_squares
    )

    with_group_id = averages.withColumn(
        "source_group_id", source_group(settings.turbines_per_file)
    )
    with_peer_stats = with_group_id.select(
        DATE_COLUMN,
        "turbine_id",
        "source_group_id",
        peer_count.alias("peer_count"),
        AVG_POWER_COLUMN,
        try_divide(count_a * mean_a + count_b * mean_b, peer_count).alias(
            "peer_mean_mw"
        ),
        when(peer_count > 1, sqrt(total_sum_squares / (peer_count - 1))).alias(
            "peer_stddev_mw"
        ),
    )
    peer_stddev = col("peer_stddev_mw")
    score = (col(AVG_POWER_COLUMN) - col("peer_mean_mw")) / peer_stddev
    return _with_score_and_flag(
        with_peer_stats, "z_score", when(peer_stddev > _MIN_DEVIATION, score), settings
    )


def flag_anomalies_by_mad(averages: DataFrame, settings: Settings) -> DataFrame:
    """Flag anomalies by the exact median and median absolute deviation, both robust to outliers."""
    rounded = averages.select(
        DATE_COLUMN, "turbine_id", F.round(AVG_POWER_COLUMN, 9).alias(AVG_POWER_COLUMN)
    )
    medians = group_medians(
        rounded, [DATE_COLUMN], AVG_POWER_COLUMN, "median_power_output_mw"
    )
    with_median = join_lookup(rounded, materialize(medians), [DATE_COLUMN])

    deviation = col(AVG_POWER_COLUMN) - col("median_power_output_mw")
    mads = group_medians(
        with_median.withColumn("distance", F.abs(deviation)),
        [DATE_COLUMN],
        "distance",
        "mad_mw",
    )
    score = try_divide(deviation, _MAD_TO_STDDEV * col("mad_mw"))
    with_mad = join_lookup(with_median, materialize(mads), [DATE_COLUMN])
    return _with_score_and_flag(with_mad, "robust_z_score", score, settings)


def flag_anomalies_by_sigma_clipping(
    averages: DataFrame, settings: Settings, *, clip_sigma: float = 3.0
) -> DataFrame:
    """Flag anomalies against fleet statistics computed after iterative sigma clipping."""
    # Clipped values must still be flagged when the remaining values have zero variance.
    differs_from_constant_peers = (col("peer_stddev") == 0) & (
        col(AVG_POWER_COLUMN) != col("peer_mean")
    )
    exceeds_threshold = is_outlier(AVG_POWER_COLUMN, settings.sigma + TIE_TOLERANCE)
    is_anomaly = exceeds_threshold | nvl(differs_from_constant_peers, lit(False))
    return clip_outliers(averages, [DATE_COLUMN], AVG_POWER_COLUMN, clip_sigma).select(
        DATE_COLUMN,
        "turbine_id",
        AVG_POWER_COLUMN,
        col("clipped_in").alias("clipped_round"),
        col("peer_mean").alias("clipped_mean_mw"),
        col("peer_stddev").alias("clipped_stddev_mw"),
        is_anomaly.alias("is_anomaly"),
    )


def _with_score_and_flag(
    df: DataFrame, score_name: str, score: Column, settings: Settings
) -> DataFrame:
    """Add a rounded score column and an `is_anomaly` flag based on the rounded value."""
    is_anomaly = nvl(F.abs(score_name) > settings.sigma, lit(False))
    scored = df.withColumn(score_name, F.round(score, Z_SCORE_DECIMALS))
    return scored.withColumn("is_anomaly", is_anomaly)
