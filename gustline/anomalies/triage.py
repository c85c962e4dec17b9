"""Anomaly triage: streak detection, daily shortfall ranking and sigma threshold evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from gustline.functions import stats
from gustline.functions.clock import hour_number, hour_start
from gustline.operators.lookup import with_group_stats
from gustline.operators.peers import peer_stats, is_outlier
from gustline.operators.runs import merge_runs
from gustline.sources.fleet import Fleet
from gustline.telemetry import AVG_POWER_COLUMN, DATE_COLUMN, TURBINE_DAY_KEY


def find_streaks(anomalies: DataFrame) -> DataFrame:
    """Merge each turbine's consecutive flagged windows with the same z-score sign into streaks."""
    flagged_windows = anomalies.filter("is_anomaly").select(
        "turbine_id",
        (col("z_score") < 0).alias("is_low"),
        hour_number("window_start").alias("start"),
        (hour_number("window_end") - hour_number("window_start")).alias("length"),
        lit(1).alias("window_count"),
        F.abs("z_score").alias("peak"),
    )
    streaks = merge_runs(
        flagged_windows,
        ["turbine_id", "is_low"],
        {"window_count": F.sum, "peak": F.max},
    )
    is_low, peak = col("is_low"), col("peak")
    return streaks.select(
        "turbine_id",
        hour_start(col("start")).alias("streak_start"),
        hour_start(col("start") + col("length")).alias("streak_end"),
        when(is_low, "low").otherwise("high").alias("side"),
        "window_count",
        when(is_low, -peak).otherwise(peak).alias("peak_z_score"),
    )


def rank_shortfalls(averages: DataFrame, fleet: Fleet, *, top: int = 10) -> DataFrame:
    """Return each day's `top` turbines, ranked by power shortfall relative to their farm mean."""
    enriched = fleet.describe(averages, "farm_id")
    farm_mean = stats.mean(AVG_POWER_COLUMN).alias("farm_mean")
    with_farm_mean = with_group_stats(enriched, ["farm_id", DATE_COLUMN], farm_mean)
    # Spark pushes down the rank limit, so each task shuffles only its top rows per day.
    rank_window = Window.partitionBy(DATE_COLUMN).orderBy(
        desc("shortfall_mw"), "turbine_id"
    )
    return (
        with_farm_mean.withColumn(
            "shortfall_mw", F.round(col("farm_mean") - col(AVG_POWER_COLUMN), 9)
        )
        .filter("shortfall_mw > 0")
        .select(
            DATE_COLUMN,
            row_number().over(rank_window).alias("shortfall_rank"),
            "turbine_id",
            "farm_id",
            "observed_count",
            AVG_POWER_COLUMN,
            "shortfall_mw",
        )
        .filter(col("shortfall_rank") <= top)
    )


def evaluate_sigma_thresholds(
    averages: DataFrame,
    inspections: DataFrame,
    sigmas: Sequence[float] = (1.0, 1.5, 2.0, 2.5, 3.0),
) -> DataFrame:
    """Evaluate the standard z-score rule against inspection results at each sigma threshold.

    Return the flagged turbine-day count, confusion matrix, precision and recall. Every inspection
    with a non-null `fault_found` is counted. All thresholds are evaluated in one pass.
    """
    fault_found = col("fault_found")
    inspection_counts = inspections.groupBy(
        "turbine_id", col("inspected_on").alias(DATE_COLUMN)
    ).agg(count_if(fault_found).alias("faulty"), count_if(~fault_found).alias("sound"))

    def build_confusion_matrix(sigma: float) -> Column:
        is_flagged = is_outlier(AVG_POWER_COLUMN, sigma)
        return struct(
            lit(float(sigma)).alias("sigma"),
            count_if(is_flagged).alias("flagged_days"),
            stats.sum_where("faulty", where=is_flagged).alias("true_positives"),
            stats.sum_where("sound", where=is_flagged).alias("false_positives"),
            stats.sum_where("faulty", where=~is_flagged).alias("false_negatives"),
            stats.sum_where("sound", where=~is_flagged).alias("true_negatives"),
        )

    true_positives = col("true_positives")
    return (
        with_group_stats(averages, [DATE_COLUMN], *peer_stats(AVG_POWER_COLUMN))
        .join(inspection_counts, TURBINE_DAY_KEY, "full")
        .agg(array(*map(build_confusion_matrix, sigmas)).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn(
            "flag_precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "fault_recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )
