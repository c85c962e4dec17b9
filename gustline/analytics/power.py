"""Power metrics: daily averages, rolling statistics, ramps, power curves and gap-adjusted means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    to_date,
)

from gustline.functions import stats
from gustline.operators.median import group_medians
from gustline.operators.nearby import HourlyWindow, with_hourly_window
from gustline.operators.two_way_fit import fit_member_effects
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.telemetry import AVG_POWER_COLUMN, TURBINE_HOUR_KEY, UNKNOWN_MODEL


def speed_bin() -> Column:
    """Bucket wind speed into 0.5 m/s bins. For example, bin 14 covers [7.0, 7.5)."""
    return floor(2 * col("wind_speed")).cast("int")


def daily_averages(readings: DataFrame) -> DataFrame:
    """Compute the count and mean of non-null power per turbine-day, materialized for reuse."""
    return materialize(
        readings.filter(isnotnull("power_output"))
        .groupBy(to_date("timestamp").alias("measurement_date"), "turbine_id")
        .agg(
            count("*").alias("observed_count"),
            stats.mean("power_output").alias(AVG_POWER_COLUMN),
        )
    )


def compute_rolling_power_stats(readings: DataFrame, *, hours: int = 24) -> DataFrame:
    """Compute power statistics over the trailing `hours` and the hourly change for each reading."""

    def build_rolling_columns(window: HourlyWindow) -> dict[str, Column]:
        trailing = window.between(1 - hours, 0)
        return {
            "observed_count": count("power_output").over(trailing),
            "min_power_output_mw": F.min("power_output").over(trailing),
            "max_power_output_mw": F.max("power_output").over(trailing),
            AVG_POWER_COLUMN: avg("power_output").over(trailing),
            "power_change_mw": col("power_output") - window.at("power_output", -1),
        }

    series = readings.select(*TURBINE_HOUR_KEY, "power_output")
    return with_hourly_window(
        series, "turbine_id", build_rolling_columns, back=hours
    ).drop("power_output")


def find_ramps(
    readings: DataFrame, fleet: Fleet, *, min_share: float = 0.2
) -> DataFrame:
    """Find hours in which a farm's output rose or fell by at least `min_share` of its rated power.

    Only rated turbines metered in both hours are included, so data gaps aren't mistaken for ramps.
    """

    def compute_power_change(window: HourlyWindow) -> dict[str, Column]:
        return {"change": col("power_output") - window.at("power_output", -1)}

    rated = fleet.describe(readings, "farm_id", "rated_power_mw").filter(
        "rated_power_mw > 0"
    )
    return (
        with_hourly_window(rated, "turbine_id", compute_power_change, back=1)
        .filter(isnotnull("change"))
        .groupBy("farm_id", "timestamp")
        .agg(
            count("*").alias("turbine_count"),
            F.sum("change").alias("power_change_mw"),
            F.sum("rated_power_mw").alias("rated_power_mw"),
        )
        .withColumn("ramp_share", col("power_change_mw") / col("rated_power_mw"))
        .filter(F.round(F.abs("ramp_share"), 9) >= min_share)
    )


def build_power_curves(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Aggregate power by turbine model and wind speed bin as a baseline for expected output."""
    valid_readings = readings.filter(
        isnotnull("wind_speed") & isnotnull("power_output")
    )
    binned = (
        fleet.describe(valid_readings, "model", how="left")
        .fillna({"model": UNKNOWN_MODEL})
        .withColumn("speed_bin", speed_bin())
    )
    keys = ["model", "speed_bin"]
    bin_stats = binned.groupBy(*keys).agg(
        count("*").alias("reading_count"),
        count_distinct("turbine_id").alias("turbine_count"),
        stats.mean("power_output").alias(AVG_POWER_COLUMN),
        stats.stddev("power_output").alias("stddev_power_output_mw"),
    )
    medians = group_medians(binned, keys, "power_output", "median_power_output_mw")
    return bin_stats.join(medians, keys).select(
        *keys,
        "reading_count",
        "turbine_count",
        AVG_POWER_COLUMN,
        "median_power_output_mw",
        "stddev_power_output_mw",
    )


def adjust_averages_for_gaps(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Compute the unadjusted and gap-adjusted mean power of each registered turbine.

    Being offline during low wind biases a turbine's mean upwards. A two-way fixed effects model
    with turbine and farm-hour effects corrects for the wind conditions in its observed hours.
    """
    metered = fleet.describe(readings.filter(isnotnull("power_output")), "farm_id")
    unadjusted = metered.groupBy("turbine_id", "farm_id").agg(
        count("*").alias("observed_count"),
        stats.mean("power_output").alias(AVG_POWER_COLUMN),
    )
    turbine_effects = fit_member_effects(
        metered, "farm_id", "turbine_id", "power_output"
    )
    return unadjusted.join(
        turbine_effects.withColumnRenamed("level", "adjusted_avg_power_mw"),
        "turbine_id",
    )
