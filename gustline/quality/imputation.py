"""Measure the impact and accuracy of imputation, and provide interpolation as an alternative."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    shiftright,
    sort_array,
    struct,
    to_date,
    when,
)

from gustline.functions import angles
from gustline.functions.clock import hour_number
from gustline.operators.nearby import HourlyWindow, with_hourly_window
from gustline.telemetry import (
    IMPUTED_FLAGS,
    READING_COLUMNS,
    TURBINE_DAY_KEY,
    TURBINE_HOUR_KEY,
)


def measure_imputation_impact(measurements: DataFrame) -> DataFrame:
    """Count imputed values per affected turbine-day and compute mean power with and without them."""
    speed_imputed, direction_imputed, power_imputed = map(col, IMPUTED_FLAGS)
    return (
        measurements.groupBy(*TURBINE_DAY_KEY)
        .agg(
            count("*").alias("measurement_count"),
            count_if(speed_imputed).alias("imputed_speed_count"),
            count_if(direction_imputed).alias("imputed_direction_count"),
            count_if(power_imputed).alias("imputed_power_count"),
            count_if(speed_imputed & direction_imputed & power_imputed).alias(
                "fully_imputed_count"
            ),
            avg("power_output").alias("avg_power_output_mw"),
            avg(when(~power_imputed, col("power_output"))).alias(
                "measured_avg_power_output_mw"
            ),
        )
        .filter(
            "imputed_speed_count + imputed_direction_count + imputed_power_count > 0"
        )
    )


def backtest_imputation(readings: DataFrame) -> DataFrame:
    """Compute the leave-one-out error of turbine-day imputation per field and hour of day."""
    day_window = Window.partitionBy("turbine_id", to_date("timestamp"))
    errors = readings.select(
        F.hour("timestamp").alias("hour_of_day"),
        _median_error(col("wind_speed"), day_window).alias("wind_speed"),
        _direction_error(col("wind_direction"), day_window).alias("wind_direction"),
        _median_error(col("power_output"), day_window).alias("power_output"),
    )
    return (
        errors.unpivot("hour_of_day", list(READING_COLUMNS), "field_name", "error")
        .filter(isnotnull("error"))
        .groupBy("field_name", "hour_of_day")
        .agg(
            count("*").alias("tested_count"),
            avg("error").alias("mean_abs_error"),
            F.max("error").alias("max_abs_error"),
        )
    )


def interpolate_short_gaps(
    readings: DataFrame, *, max_distance_hours: int = 3
) -> DataFrame:
    """Fill nulls by linear interpolation between the previous and next non-null values.

    This tracks the weather more closely than a daily median, but needs a value within
    `max_distance_hours` on both sides. Directions are interpolated along the shorter arc.
    No rows are added for missing hours.
    """
    hour = hour_number("timestamp").alias("hour")

    def find_endpoints(window: HourlyWindow) -> dict[str, Column]:
        columns = {}
        for name in READING_COLUMNS:
            observation = when(isnotnull(name), struct(hour, col(name).alias("value")))
            columns[f"{name}_from"] = F.max(observation).over(
                window.between(-max_distance_hours, -1)
            )
            columns[f"{name}_to"] = F.min(observation).over(
                window.between(1, max_distance_hours)
            )
        return columns

    def interpolate(name: str) -> Column:
        start = col(f"{name}_from")
        end = col(f"{name}_to")
        fraction = (hour - start["hour"]) / (end["hour"] - start["hour"])
        if name == "wind_direction":
            return angles.interpolate_angle(start["value"], end["value"], fraction)
        return start["value"] + fraction * (end["value"] - start["value"])

    with_endpoints = with_hourly_window(
        readings,
        "turbine_id",
        find_endpoints,
        back=max_distance_hours,
        ahead=max_distance_hours,
    )
    flags = zip(READING_COLUMNS, IMPUTED_FLAGS, strict=True)
    return with_endpoints.select(
        *TURBINE_HOUR_KEY,
        *(coalesce(name, interpolate(name)).alias(name) for name in READING_COLUMNS),
        *(
            (isnull(name) & interpolate(name).isNotNull()).alias(flag)
            for name, flag in flags
        ),
    )


def _median_error(value: Column, day_window: WindowSpec) -> Column:
    """Return the absolute error of the leave-one-out lower median.

    Holding out a value at or below the median index shifts that index up by one.
    """
    sorted_values = sort_array(collect_list(value).over(day_window))
    median_index = shiftright(count(value).over(day_window) - 2, 1).cast("int")
    adjusted_index = median_index + (value <= get(sorted_values, median_index)).cast(
        "int"
    )
    return F.abs(get(sorted_values, adjusted_index) - value)


def _direction_error(value: Column, day_window: WindowSpec) -> Column:
    component_sums = (
        F.sum(component(value)).over(day_window)
        for component in (angles.east_component, angles.north_component)
    )
    estimate = angles.leave_one_out_direction(
        value, *component_sums, count(value).over(day_window)
    )
    return angles.angular_distance(estimate, value)
