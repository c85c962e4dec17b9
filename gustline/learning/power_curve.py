"""Expected power as a function of wind speed and turbine type."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    nvl,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from gustline.analytics.power import speed_bin
from gustline.functions.stats import clamp
from gustline.learning.holdout import holdout_start
from gustline.operators.lookup import join_lookup
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.telemetry import VALID_RANGES, TURBINE_HOUR_KEY, UNKNOWN_MODEL

_MEDIAN_ACCURACY = 200


@dataclass(frozen=True)
class PowerCurve:
    """Piecewise linear curves through the median power of each wind speed bin.

    Medians represent a healthy turbine even if the training data includes many outages. Unseen
    turbine types or wind speeds fall back to the fleet-wide curve, and then to the mean power.

    Attributes:
        knots: Mean speed, median power and sample count (`hours`) per `turbine_type` and `speed_bin`.
    """

    fleet: Fleet
    knots: DataFrame

    @classmethod
    def fit(cls, readings_df: DataFrame, fleet: Fleet) -> Self:
        train_df = readings_df.filter(
            isnotnull("wind_speed") & isnotnull("power_output")
        )
        knots_df = (
            _with_turbine_type(train_df, fleet)
            .groupBy("turbine_type", "speed_bin")
            .agg(
                count("*").alias("hours"),
                avg("wind_speed").alias("knot_speed"),
                approx_percentile("power_output", 0.5, _MEDIAN_ACCURACY).alias(
                    "knot_power"
                ),
            )
        )
        return cls(fleet, materialize(knots_df))

    def predict(self, readings_df: DataFrame) -> DataFrame:
        """Add `predicted_power_mw`, which is null if wind speed is missing or the curve is empty."""
        mean_power = F.sum(col("knot_power") * col("hours")) / F.sum("hours")
        fleet_curve_df = self.knots.groupBy("speed_bin").agg(
            mean_power.alias("by_fleet")
        )
        by_type_df = _interpolate(
            _with_turbine_type(readings_df, self.fleet), self.knots, "by_type"
        )
        joined_df = join_lookup(by_type_df, fleet_curve_df, ["speed_bin"], "left")
        estimate = coalesce(
            "by_type", "by_fleet", lit(self.knots.agg(mean_power).first()[0])
        )
        prediction = when(
            isnotnull("wind_speed"), clamp(estimate, *VALID_RANGES["power_output"])
        )
        return joined_df.select(
            *readings_df.columns, prediction.alias("predicted_power_mw")
        )


def score_recent_readings(
    readings_df: DataFrame, fleet: Fleet, *, holdout_days: int = 3
) -> DataFrame:
    """Predict power for the last `holdout_days` days using curves fitted on the earlier data.

    A negative residual means the turbine produced less power than expected at that wind speed.
    """
    with_wind_df = readings_df.filter(isnotnull("wind_speed"))
    is_holdout = col("timestamp") >= holdout_start(
        readings_df, "timestamp", holdout_days
    )
    curve = PowerCurve.fit(with_wind_df.filter(~is_holdout), fleet)
    residual = col("power_output") - col("predicted_power_mw")
    return (
        curve.predict(with_wind_df.filter(is_holdout))
        .filter(isnotnull("predicted_power_mw"))
        .select(
            *TURBINE_HOUR_KEY,
            "power_output",
            "predicted_power_mw",
            residual.alias("residual_mw")
        )
    )


def _with_turbine_type(readings_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Add `turbine_type` and `speed_bin`. Turbines of unknown model are grouped by rated power."""
    fallback_type = concat_ws(
        " ", lit(UNKNOWN_MODEL), col("rated_power_mw").cast("string")
    )
    turbine_type = coalesce("model", fallback_type).alias("turbine_type")
    with_type_df = fleet.describe(readings_df, turbine_type, how="left")
    return with_type_df.fillna({"turbine_type": UNKNOWN_MODEL}).withColumn(
        "speed_bin", speed_bin()
    )


def _interpolate(df: DataFrame, knots_df: DataFrame, output_col: str) -> DataFrame:
    """Linearly interpolate power between the knots on either side of each row's wind speed."""
    window = Window.partitionBy("turbine_type").orderBy("speed_bin")
    speed = col("knot_speed")
    power = col("knot_power")

    def slope(offset: int) -> Column:
        power_delta = lead(power, offset).over(window) - power
        return zeroifnull(
            try_divide(power_delta, lead(speed, offset).over(window) - speed)
        )

    last_bin = nvl(lead("speed_bin").over(window) - 1, col("speed_bin"))
    segments_df = knots_df.withColumns(
        {"left": slope(-1), "right": slope(1), "bins": sequence("speed_bin", last_bin)}
    ).select(
        "turbine_type",
        explode("bins").alias("speed_bin"),
        speed,
        power,
        "left",
        "right",
    )

    speed_delta = col("wind_speed") - speed
    estimate = power + speed_delta * when(speed_delta < 0, col("left")).otherwise(
        col("right")
    )
    joined_df = join_lookup(df, segments_df, ["turbine_type", "speed_bin"], "left")
    return joined_df.select(*df.columns, estimate.alias(output_col))
