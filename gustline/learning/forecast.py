"""One-hour-ahead power forecasts for each turbine."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    hour,
    isnotnull,
    lit,
    sin,
    timestamp_add,
)

from gustline.functions.clock import HOURS_PER_DAY
from gustline.functions.stats import clamp
from gustline.learning.holdout import holdout_start
from gustline.operators.lookup import with_group_stats
from gustline.operators.nearby import HourlyWindow, with_hourly_window
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.telemetry import VALID_RANGES, TURBINE_HOUR_KEY

_PASSTHROUGH_COLUMNS = (*TURBINE_HOUR_KEY, "power_output", "next_power_output")
# Regularization strength, expressed as an equivalent number of rows with no power change. With
# little training data, this keeps the forecast close to the current power.
_PRIOR_ROWS = 200


def forecast_recent_power(
    readings_df: DataFrame, fleet: Fleet, *, holdout_days: int = 3
) -> DataFrame:
    """Forecast next-hour power for each reading in the last `holdout_days` days.

    A ridge regression trained on the earlier days predicts the change in power. Its features use
    no future data.
    """
    cutoff = holdout_start(readings_df, "timestamp", holdout_days)
    features_df = materialize(_build_hourly_features(readings_df, fleet))
    feature_cols = [
        name for name in features_df.columns if name not in _PASSTHROUGH_COLUMNS
    ]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(features_df)

    power_delta = col("next_power_output") - col("power_output")
    label_before_cutoff = timestamp_add("HOUR", lit(1), "timestamp") < cutoff
    train_df = assembled_df.filter(
        label_before_cutoff & power_delta.isNotNull()
    ).withColumn("label", power_delta)
    holdout_df = assembled_df.filter(col("timestamp") >= cutoff)
    if train_count := train_df.count():
        model = LinearRegression(
            solver="normal", regParam=_PRIOR_ROWS / train_count
        ).fit(train_df)
        predictions_df = model.transform(holdout_df)
    else:
        predictions_df = holdout_df.withColumn("prediction", lit(0.0))

    forecast = clamp(
        col("power_output") + col("prediction"), *VALID_RANGES["power_output"]
    )
    return predictions_df.select(
        *_PASSTHROUGH_COLUMNS, forecast.alias("forecast_power_mw")
    )


def _build_hourly_features(readings_df: DataFrame, fleet: Fleet) -> DataFrame:
    """Build features and next-hour power for readings with power. Missing features default to 0."""
    power = col("power_output")
    farm_power = col("farm_power")
    power_df = fleet.describe(
        readings_df.filter(power.isNotNull()), "farm_id", how="left"
    )
    # Treat each unregistered turbine as its own farm.
    with_site_df = power_df.withColumns(
        {"site": coalesce("farm_id", "turbine_id"), "is_listed": isnotnull("farm_id")}
    )
    with_farm_df = with_group_stats(
        with_site_df, ["site", "is_listed", "timestamp"], avg(power).alias("farm_power")
    )

    def build_window_cols(window: HourlyWindow) -> dict[str, Column]:
        def farm_mean(start: int, end: int) -> Column:
            return avg(farm_power).over(window.between(start, end))

        return {
            "next_power_output": window.at(power, 1),
            "own_change": power - window.at(power, -1),
            "farm_change": farm_power - window.at(farm_power, -1),
            "usual_lead": avg(power - farm_power).over(window.between(-6, -1)),
            "farm_level": farm_mean(1 - HOURS_PER_DAY, 0),
            "change_yesterday": farm_mean(-23, -20) - farm_mean(-27, -24),
        }

    features_df = with_hourly_window(
        with_farm_df, "turbine_id", build_window_cols, back=27, ahead=1
    )
    lag_cols = [
        name
        for name in features_df.columns
        if name not in (*with_farm_df.columns, *_PASSTHROUGH_COLUMNS)
    ]
    phase = hour("timestamp") * (2 * math.pi / HOURS_PER_DAY)
    return features_df.fillna(0.0, lag_cols).select(
        *_PASSTHROUGH_COLUMNS,
        farm_power,
        *lag_cols,
        sin(phase).alias("sine"),
        cos(phase).alias("cosine"),
    )
