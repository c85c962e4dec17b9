"""Detect sensor faults that pass range validation: stuck values and misaligned wind vanes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hypot, isnotnull, least, lit, when

from gustline.functions import angles
from gustline.functions.clock import hour_number, hour_start
from gustline.operators.lookup import with_group_stats
from gustline.operators.nearby import HourlyWindow, with_hourly_window
from gustline.operators.runs import merge_runs
from gustline.sources.fleet import Fleet
from gustline.telemetry import READING_COLUMNS, TURBINE_HOUR_KEY


def find_stuck_sensors(readings: DataFrame, *, min_hours: int = 6) -> DataFrame:
    """Return one row per run of at least `min_hours` consecutive hours with an identical value.

    Readings are first filtered to those equal to the previous hour's, so few rows need merging.
    """
    if min_hours < 2:
        raise ValueError("a sensor can only be called stuck after at least 2 hours")

    def keep_repeated_values(window: HourlyWindow) -> dict[str, Column]:
        return {
            name: when(col(name) == window.at(name, -1), col(name))
            for name in READING_COLUMNS
        }

    repeats = (
        with_hourly_window(readings, "turbine_id", keep_repeated_values, back=1)
        .unpivot(TURBINE_HOUR_KEY, list(READING_COLUMNS), "field_name", "stuck_value")
        .filter(isnotnull("stuck_value"))
        .withColumns({"start": hour_number("timestamp") - 1, "length": lit(1)})
    )
    return (
        merge_runs(repeats, ["turbine_id", "field_name", "stuck_value"])
        .select(
            "turbine_id",
            "field_name",
            hour_start(col("start")).alias("run_start"),
            hour_start(col("start") + col("length")).alias("run_end"),
            (col("length") + 1).alias("run_hours"),
            "stuck_value",
        )
        .filter(col("run_hours") >= min_hours)
    )


def measure_vane_offsets(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Compute the circular mean offset of each turbine's wind direction from the rest of its farm.

    `steadiness` is the mean resultant length: near 1 for a constant offset, as with a misaligned
    vane, and near 0 for widely dispersed offsets. Direction vectors are summed once per farm-hour
    and each turbine's own contribution is subtracted, which avoids a pairwise self-join.
    """
    direction = col("wind_direction")
    with_farm_stats = with_group_stats(
        fleet.describe(readings.filter(direction.isNotNull()), "farm_id"),
        ["farm_id", "timestamp"],
        F.sum(angles.east_component(direction)).alias("east"),
        F.sum(angles.north_component(direction)).alias("north"),
        count("*").alias("vanes"),
    )
    east, north = col("east"), col("north")
    peer_direction = angles.leave_one_out_direction(
        direction, east, north, col("vanes")
    )
    resultant_length = least(hypot(east, north), lit(1.0))
    offset = when(
        resultant_length >= angles.MIN_RESULTANT_LENGTH,
        angles.signed_angle(east, north),
    )
    return (
        with_farm_stats.withColumn("difference", direction - peer_direction)
        .groupBy("turbine_id", "farm_id")
        .agg(
            count("difference").alias("compared_hours"),
            avg(angles.east_component("difference")).alias("east"),
            avg(angles.north_component("difference")).alias("north"),
        )
        .filter("compared_hours > 0")
        .withColumns({"offset_degrees": offset, "steadiness": resultant_length})
        .drop("east", "north")
    )
