"""Fault classification for turbine-days, using inspection results as labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    least,
    lit,
    to_date,
    when,
)

from gustline.functions.clock import HOURS_PER_DAY
from gustline.functions.stats import clamp, sum_where
from gustline.learning.holdout import holdout_start
from gustline.learning.power_curve import PowerCurve
from gustline.operators.lookup import join_lookup
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.telemetry import DATE_COLUMN

# Smoothing term added to expected energy, so noise on a low-wind day doesn't inflate the loss.
_CALM_MWH = 0.5
# Energy loss ratios used as breakpoints for the piecewise linear features.
_LOSS_THRESHOLDS = (0.05, 0.1, 0.2, 0.4, 1.0)


def score_recent_visits(
    inspections_df: DataFrame,
    readings_df: DataFrame,
    fleet: Fleet,
    *,
    holdout_days: int = 4,
) -> DataFrame:
    """Predict the fault probability of each inspection in the last `holdout_days` days.

    The features are the turbine's energy loss relative to the power curve on the inspection day
    and the day before, and the number of hours it reported. Both the power curve and the
    classifier are trained only on data before the holdout period.
    """
    cutoff = holdout_start(inspections_df, "inspected_on", holdout_days)
    curve = PowerCurve.fit(readings_df.filter(col("timestamp") < cutoff), fleet)
    features_df = _build_daily_features(curve.predict(readings_df)).withColumnRenamed(
        DATE_COLUMN, "inspected_on"
    )
    join_keys = ["turbine_id", "inspected_on"]
    feature_cols = [name for name in features_df.columns if name not in join_keys]
    joined_df = join_lookup(
        inspections_df, materialize(features_df), join_keys, "left"
    ).fillna(0.0, feature_cols)
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(joined_df)

    is_holdout = col("inspected_on") >= cutoff
    train_df = assembled_df.filter(~is_holdout & isnotnull("fault_found")).withColumn(
        "label", col("fault_found").cast("double")
    )
    holdout_df = assembled_df.filter(is_holdout)
    train_count, fault_count = train_df.agg(count("*"), count_if("fault_found")).first()
    if 0 < fault_count < train_count:
        model = LogisticRegression(regParam=10 / train_count, tol=1e-5).fit(train_df)
        holdout_df = model.transform(holdout_df)
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit((fault_count + 1) / (train_count + 2))
    return holdout_df.select(
        "inspection_id", *join_keys, "fault_found", score.alias("fault_score")
    )


def _build_daily_features(predictions_df: DataFrame) -> DataFrame:
    """Build features for each turbine-day with readings on that day or the day before."""
    power_loss = col("predicted_power_mw") - col("power_output")
    daily_df = (
        predictions_df.filter(power_loss.isNotNull())
        .groupBy("turbine_id", to_date("timestamp").alias("day"))
        .agg(
            count("*").alias("hours"),
            F.sum("predicted_power_mw").alias("expected"),
            F.sum(power_loss).alias("lost"),
        )
    )

    def loss_ratio(where: Column) -> Column:
        return clamp(
            sum_where("lost", where) / (sum_where("expected", where) + _CALM_MWH),
            0.0,
            1.0,
        )

    is_today = col("days_ago") == 0
    is_yesterday = col("days_ago") == 1
    latest_loss = when(bool_or(is_today), loss_ratio(is_today)).otherwise(
        loss_ratio(is_yesterday)
    )
    return (
        daily_df.withColumn("days_ago", explode(lit([0, 1])))
        .groupBy("turbine_id", date_add("day", "days_ago").alias(DATE_COLUMN))
        .agg(
            (sum_where("hours", is_today) / HOURS_PER_DAY).alias("completeness"),
            loss_ratio(is_yesterday).alias("loss_yesterday"),
            *(
                least(latest_loss, lit(threshold)).alias(f"loss_{index}")
                for index, threshold in enumerate(_LOSS_THRESHOLDS)
            ),
        )
    )
