"""Tests for model accuracy on held-out days and for data leakage from those days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, to_date, when

from gustline import Dataset, Fleet, Settings, clean
from gustline.learning.clusters import cluster_by_daily_cycle
from gustline.learning.faults import score_recent_visits
from gustline.learning.forecast import forecast_recent_power
from gustline.learning.outliers import score_turbine_days
from gustline.learning.power_curve import score_recent_readings
from gustline.telemetry import DATE_COLUMN, TURBINE_HOUR_KEY
from tests.building import (
    REGISTER_SCHEMA,
    at,
    make_df,
    make_raw_row,
    make_raw_df,
    make_reading,
    make_readings_df,
    values,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def large(spark, data_root) -> Dataset:
    return Dataset(spark, data_root / "sf0.1")


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


def in_last_days(df, time_col: str, days: int):
    return to_date(time_col) > date_sub(lit(df.agg(F.max(time_col)).first()[0]), days)


def with_perturbed_power(readings_df, condition):
    divisor = when(condition, 3).otherwise(1)
    return readings_df.withColumn("power_output", col("power_output") / divisor)


def test_power_curve_outperforms_binned_mean_baseline(sample):
    scored_pdf = score_recent_readings(sample.readings, sample.fleet).toPandas()
    pdf = sample.readings.join(sample.fleet.register, "turbine_id", "left").toPandas()
    holdout_start = pdf.timestamp.max().normalize() - pd.Timedelta(days=2)
    pdf = pdf.dropna(subset="wind_speed").fillna({"model": ""})
    pdf["known"] = pdf.power_output.where(pdf.timestamp < holdout_start)
    bin_means = pdf.groupby(["model", pdf.wind_speed // 1]).known.transform("mean")
    baseline_errors = (pdf.power_output - bin_means.fillna(pdf.known.mean()))[
        pdf.timestamp >= holdout_start
    ]

    assert len(scored_pdf) == len(baseline_errors)
    assert scored_pdf.predicted_power_mw.between(0, 10).all()
    assert scored_pdf.residual_mw.abs().mean() < baseline_errors.abs().mean()


def test_holdout_power_does_not_leak_into_power_curve(awkward):
    perturbed_df = with_perturbed_power(
        awkward.readings, in_last_days(awkward.readings, "timestamp", 3)
    )
    original_predictions, perturbed_predictions = (
        score_recent_readings(df, awkward.fleet).select(
            *TURBINE_HOUR_KEY, "predicted_power_mw"
        )
        for df in (awkward.readings, perturbed_df)
    )
    assert_same_rows(original_predictions, perturbed_predictions)


def test_predicts_unseen_turbine_models_and_speeds_unless_training_set_is_empty(spark):
    fleet = Fleet(make_df(spark, REGISTER_SCHEMA, [(1, 1, "Bris 3", 3.0)]))
    holdout_rows = make_reading(9, 100, None, wind_speed=8.0), make_reading(
        1, 100, wind_speed=60.0
    )
    readings_df = make_readings_df(
        spark, make_reading(1, 0, 2.0, wind_speed=8.0), *holdout_rows
    )
    assert values(score_recent_readings(readings_df, fleet), "predicted_power_mw") == [
        2,
        2,
    ]
    assert score_recent_readings(
        make_readings_df(spark, *holdout_rows), fleet
    ).isEmpty()


def test_forecast_outperforms_persistence_baseline(large):
    forecast_pdf = forecast_recent_power(large.readings, large.fleet).toPandas()
    assert forecast_pdf.forecast_power_mw.between(0, 10).all()
    errors = forecast_pdf[["forecast_power_mw", "power_output"]].sub(
        forecast_pdf.next_power_output, axis=0
    )
    forecast_rmse, persistence_rmse = (errors**2).mean() ** 0.5
    assert forecast_rmse <= 0.99 * persistence_rmse


def test_future_readings_do_not_leak_into_forecast(awkward):
    is_future = in_last_days(awkward.readings, "timestamp", 2)
    original_forecast, perturbed_forecast = (
        forecast_recent_power(df, awkward.fleet)
        .where(~is_future)
        .drop("next_power_output")
        for df in (awkward.readings, with_perturbed_power(awkward.readings, is_future))
    )
    assert not original_forecast.isEmpty()
    assert_same_rows(original_forecast, perturbed_forecast)


def test_fault_scores_rank_real_faults_first(large):
    visits_pdf = score_recent_visits(
        large.inspections, large.readings, large.fleet
    ).toPandas()
    assert visits_pdf.fault_score.between(0, 1).all()
    assert (
        visits_pdf.groupby(["turbine_id", "inspected_on"]).fault_score.nunique().max()
        == 1
    )

    positive_scores, negative_scores = (
        visits_pdf.fault_score[visits_pdf.fault_found == label]
        for label in (True, False)
    )
    roc_auc = (
        np.sign(
            np.subtract.outer(positive_scores.values, negative_scores.values)
        ).mean()
        + 1
    ) / 2
    assert roc_auc >= 0.8


def test_holdout_labels_do_not_leak_into_fault_scores(awkward):
    is_holdout = in_last_days(awkward.inspections, "inspected_on", 4)
    flipped_df = awkward.inspections.withColumn(
        "fault_found", col("fault_found") != is_holdout
    )
    original_scores, flipped_scores = (
        score_recent_visits(visits_df, awkward.readings, awkward.fleet).drop(
            "fault_found"
        )
        for visits_df in (awkward.inspections, flipped_df)
    )
    assert (
        original_scores.dropna().count()
        == awkward.inspections.where(is_holdout).count()
    )
    assert_same_rows(original_scores, flipped_scores)


def test_clusters_are_compact_and_assign_turbines_to_nearest_centroid(sample):
    readings_pdf = sample.readings.toPandas()
    cycles = readings_pdf.pivot_table(
        "power_output", "turbine_id", readings_pdf.timestamp.dt.hour
    ).dropna()
    profiles = cycles.div(cycles.mean(axis=1), axis=0).dropna()
    clusters_pdf = (
        cluster_by_daily_cycle(sample.readings)
        .toPandas()
        .set_index("turbine_id")
        .sort_index()
    )
    assert list(clusters_pdf.index) == list(profiles.index)

    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [
        members.index.min() for _, members in clusters_pdf.groupby("cluster_id")
    ]
    assert len(centroids) == 4
    assert np.allclose(clusters_pdf.centre_distance, distances.min(axis=1))
    assert (clusters_pdf.centre_distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).values.sum() / 2


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    cycles = {
        1: [1.0] * 24,
        2: [3.0] * 24,
        3: [0.0, 2.0] * 12,
        4: [0.0] * 24,
        5: [1.0] * 23 + [None],
    }
    rows = [
        make_reading(turbine, *hour_and_power)
        for turbine in cycles
        for hour_and_power in enumerate(cycles[turbine])
    ]
    clusters_df = cluster_by_daily_cycle(make_readings_df(spark, *rows))
    assert values(clusters_df) == [(1, 1, 2, 0), (2, 1, 2, 0), (3, 3, 1, 0)]


def test_only_injected_faults_are_flagged_as_outliers(spark):
    rng, raw_rows = np.random.default_rng(5), []
    for turbine, hour in np.ndindex(15, 72):
        turbine_day = turbine + 1, hour // 24
        power = 0 if turbine_day == (2, 0) else 1 + hour // 24 + rng.uniform(-0.3, 0.3)
        copies = {(5, 1): int(hour % 8 == 0), (9, 2): 12}.get(turbine_day, 1)
        raw_rows += [make_raw_row(turbine + 1, hour, str(power))] * copies

    fleet = Fleet(spark.range(1, 16).selectExpr("id AS turbine_id", "1 AS farm_id"))
    scores_df = score_turbine_days(
        clean(make_raw_df(spark, *raw_rows), fleet, Settings()), fleet
    )
    assert scores_df.count() == 15 * 3
    assert values(
        scores_df.where("is_outlier"), "turbine_id", DATE_COLUMN, "main_factor"
    ) == [
        (2, at(0).date(), "power_vs_farm"),
        (5, at(24).date(), "missing_share"),
        (9, at(48).date(), "log_superseded"),
    ]
