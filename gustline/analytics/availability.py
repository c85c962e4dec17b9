"""Reporting outages by turbine and source group, turbine standstills, and availability metrics.

The analysis period runs from the fleet's earliest reading to its latest. An hour counts as reported
if it has a row, even if all its sensor values are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from gustline.analytics.power import speed_bin
from gustline.functions.clock import hour_number, hour_start
from gustline.operators.coverage import (
    Span,
    daily_coverage,
    expected_hours,
    missing_intervals,
)
from gustline.operators.lookup import join_lookup
from gustline.operators.runs import merge_runs
from gustline.settings import Settings
from gustline.sources.fleet import Fleet, source_group
from gustline.sources.scratch import materialize
from gustline.telemetry import UNKNOWN_MODEL

# Fallback wind speeds (m/s) for missing limits. Any turbine should operate within this range.
_DEFAULT_WIND_LIMITS = {"cut_in_speed": 5.0, "cut_out_speed": 20.0}


def find_outages(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Merge each registered turbine's consecutive missing hours into end-exclusive intervals."""
    span = Span.of(readings)
    turbines = fleet.register.select("turbine_id")
    outages = merge_runs(
        missing_intervals(readings, turbines, "turbine_id", span), ["turbine_id"]
    )
    end = col("start") + col("length")
    return outages.select(
        "turbine_id",
        hour_start(col("start")).alias("outage_start"),
        hour_start(end).alias("outage_end"),
        col("length").alias("missing_hours"),
        (end > span.last).alias("is_ongoing"),
    )


def count_group_outages(
    readings: DataFrame, fleet: Fleet, settings: Settings
) -> DataFrame:
    """Count the hours per source group and day in which none, some or all of its turbines reported.

    A group-wide outage suggests a file delivery problem rather than a turbine fault.
    """
    turbines = fleet.register.select("turbine_id")
    coverage = daily_coverage(readings, turbines, "turbine_id", Span.of(readings))
    group_id = source_group(settings.turbines_per_file).alias("source_group_id")

    def count_hours(mask: Column) -> Column:
        return bit_count(mask).cast("bigint")

    return coverage.groupBy(group_id, "measurement_date").agg(
        count("*").alias("turbine_count"),
        count_hours(bit_and("missing")).alias("silent_hours"),
        count_hours(bit_or("missing").bitwiseAND(bit_or("reported"))).alias(
            "partial_hours"
        ),
        count_hours(bit_and("reported")).alias("complete_hours"),
    )


def find_standstills(
    readings: DataFrame,
    fleet: Fleet,
    limits: DataFrame | None = None,
    *,
    min_hours: int = 3
) -> DataFrame:
    """Return end-exclusive standstill intervals of at least `min_hours` per registered turbine.

    A standstill is zero power within the operating wind range: `cut_in_speed` to `cut_out_speed`
    from `limits`, inclusive, defaulting to 5 and 20 m/s. The hourly loss is the mean power of
    running turbines with the same model and wind speed bin, within their operating range. Lost
    energy is null if no hour in the interval has an estimate.
    """
    standstill_hours = _with_power_losses(readings, fleet, limits).filter(
        "is_standstill"
    )
    intervals = standstill_hours.withColumns(
        {"start": hour_number("timestamp"), "length": lit(1)}
    )
    start, length = col("start"), col("length")
    return (
        merge_runs(intervals, ["turbine_id"], {"lost": F.sum, "wind_speed": F.sum})
        .filter(length >= min_hours)
        .select(
            "turbine_id",
            hour_start(start).alias("standstill_start"),
            hour_start(start + length).alias("standstill_end"),
            length.alias("standstill_hours"),
            (col("wind_speed") / length).alias("avg_wind_speed"),
            col("lost").alias("lost_energy_mwh"),
        )
    )


def measure_availability(
    readings: DataFrame, fleet: Fleet, limits: DataFrame | None = None
) -> DataFrame:
    """Compute weekly hour counts and time- and energy-based availability per registered turbine.

    Weeks start on Monday. Hours are classified as running (positive power), standstill (see
    `find_standstills`), weather (zero power with a known wind speed outside the operating range) or
    unknown (all others, including missing hours). Only running and standstill hours count towards
    availability.
    """
    join_keys = ["week_start", "turbine_id"]
    power = col("power_output")
    expected = (
        expected_hours(fleet.register.select("turbine_id"), Span.of(readings))
        .groupBy(trunc("measurement_date", "week").alias("week_start"), "turbine_id")
        .agg(F.sum(bit_count("expected")).alias("hours"))
    )
    reported = (
        _with_power_losses(readings, fleet, limits)
        .groupBy(trunc(to_date("timestamp"), "week").alias("week_start"), "turbine_id")
        .agg(
            count_if(power > 0).alias("running"),
            count_if("is_standstill").alias("standstill"),
            count_if((power == 0) & ~col("is_good_wind")).alias("weather"),
            F.sum(power).alias("energy"),
            F.sum("lost").alias("lost"),
        )
    )
    running, standstill, weather = map(zeroifnull, ("running", "standstill", "weather"))
    energy = zeroifnull("energy")
    lost_energy = when(standstill == 0, 0.0).otherwise(col("lost"))
    return expected.join(reported, join_keys, "left").select(
        *join_keys,
        running.alias("running_hours"),
        standstill.alias("standstill_hours"),
        weather.alias("weather_hours"),
        (col("hours") - running - standstill - weather).alias("unknown_hours"),
        energy.alias("energy_mwh"),
        lost_energy.alias("lost_energy_mwh"),
        try_divide(running, running + standstill).alias("time_availability"),
        try_divide(energy, energy + lost_energy).alias("energy_availability"),
    )


def _with_power_losses(
    readings: DataFrame, fleet: Fleet, limits: DataFrame | None
) -> DataFrame:
    """Return registered turbines' readings with `is_good_wind`, `is_standstill` and `lost` power."""
    power = col("power_output")
    curve_keys = ["model", "speed_bin"]
    enriched = fleet.describe(readings, "model").fillna({"model": UNKNOWN_MODEL})
    if limits is None:
        enriched = enriched.withColumns(
            {name: lit(speed) for name, speed in _DEFAULT_WIND_LIMITS.items()}
        )
    else:
        enriched = join_lookup(enriched, limits, ["turbine_id"], "left").fillna(
            _DEFAULT_WIND_LIMITS
        )
    in_operating_range = col("wind_speed").between(*map(col, _DEFAULT_WIND_LIMITS))
    binned = enriched.withColumns(
        {"speed_bin": speed_bin(), "is_good_wind": in_operating_range}
    )
    power_curves = (
        binned.filter(in_operating_range & (power > 0))
        .groupBy(*curve_keys)
        .agg(avg(power).alias("usual"))
    )
    return (
        join_lookup(binned, materialize(power_curves), curve_keys, "left")
        .withColumn("is_standstill", in_operating_range & (power == 0))
        .withColumn("lost", when(col("is_standstill"), col("usual")))
    )
