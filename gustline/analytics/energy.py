"""Energy production rollups and estimates for unmetered hours.

Readings are hourly, so power in MW is numerically equal to that hour's energy in MWh.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
)

from gustline.functions.stats import sum_where
from gustline.operators.coverage import Span, expected_hours, missing_hours
from gustline.operators.lookup import join_lookup
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.telemetry import TURBINE_DAY_KEY, TURBINE_HOUR_KEY

# Limits the relative rank error of the approximate farm median to 0.1%.
_MEDIAN_ACCURACY = 1000


def roll_up_energy(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Aggregate weekly energy, completeness and capacity factor at turbine, farm and fleet level.

    Weeks start on Monday. The capacity factor covers metered hours of turbines with a rated power.
    """
    turbines = fleet.register.select("turbine_id", "farm_id", "rated_power_mw")
    expected = (
        expected_hours(turbines, Span.of(readings))
        .groupBy(
            *turbines.columns, trunc("measurement_date", "week").alias("week_start")
        )
        .agg(F.sum(bit_count("expected")).alias("expected"))
    )
    metered = readings.groupBy(
        "turbine_id", trunc(to_date("timestamp"), "week").alias("week_start")
    ).agg(
        count("power_output").alias("observed"), F.sum("power_output").alias("energy")
    )

    is_rated = col("rated_power_mw") > 0
    rated_energy = sum_where(col("observed") * col("rated_power_mw"), where=is_rated)
    group_keys = ["week_start", "farm_id", "turbine_id"]
    totals = (
        expected.join(metered, ["turbine_id", "week_start"], "left")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            F.sum("expected").alias("expected_hours"),
            sum_where("observed").alias("observed_hours"),
            sum_where("energy").alias("energy_mwh"),
            (100 * sum_where("observed") / F.sum("expected")).alias("completeness_pct"),
            try_divide(sum_where("energy", where=is_rated), rated_energy).alias(
                "capacity_factor"
            ),
        )
    )
    level = when(isnull("farm_id"), "fleet").when(isnull("turbine_id"), "farm")
    return totals.select(
        "week_start",
        level.otherwise("turbine").alias("level"),
        coalesce("turbine_id", "farm_id", lit(0)).alias("unit_id"),
        *totals.columns[len(group_keys) :],
    )


def estimate_unmetered_energy(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Count unmetered hours per turbine-day and estimate their energy from hourly farm means."""
    metered = readings.filter(isnotnull("power_output"))
    farm_hour_keys = ["farm_id", "timestamp"]
    farm_means = materialize(
        fleet.describe(metered, "farm_id")
        .groupBy(*farm_hour_keys)
        .agg(avg("power_output").alias("estimate"))
    )
    turbines = fleet.register.select("turbine_id", "farm_id")
    unmetered = missing_hours(metered, turbines, "turbine_id", Span.of(readings))
    return (
        join_lookup(unmetered, farm_means, farm_hour_keys, "left")
        .groupBy(*TURBINE_DAY_KEY, "farm_id")
        .agg(
            count("*").alias("unmetered_hours"),
            count("estimate").alias("estimated_hours"),
            F.sum("estimate").alias("estimated_energy_mwh"),
        )
    )


def impute_unmetered_days(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Return the rows of turbine-days with all-null power, imputed with the farm's daily median.

    The cleaning job drops these hours because it only imputes from the same turbine-day.
    """
    enriched = fleet.describe(readings, "farm_id").withColumn(
        "measurement_date", to_date("timestamp")
    )
    farm_day_keys = ["farm_id", "measurement_date"]
    farm_medians = materialize(
        enriched.groupBy(*farm_day_keys).agg(
            count("power_output").alias("donor_count"),
            approx_percentile("power_output", 0.5, _MEDIAN_ACCURACY).alias(
                "power_output"
            ),
        )
    )
    unmetered_days = (
        enriched.groupBy(*TURBINE_DAY_KEY)
        .agg(count("power_output").alias("values"))
        .filter("values = 0")
    )
    unmetered_hours = (
        enriched.filter(isnull("power_output"))
        .join(unmetered_days, TURBINE_DAY_KEY, "left_semi")
        .select(*TURBINE_HOUR_KEY, *farm_day_keys)
    )
    return join_lookup(unmetered_hours, farm_medians, farm_day_keys).select(
        *TURBINE_HOUR_KEY,
        "farm_id",
        "donor_count",
        "power_output",
        (col("donor_count") > 0).alias("power_output_was_imputed"),
    )
