"""Ad hoc queries that train a model on a dataset directory and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from gustline.learning import clusters, faults, forecast, outliers, power_curve
from gustline.plans.silver import clean_keys
from gustline.settings import FIRST_RUN_SETTINGS
from gustline.sources.dataset import Dataset


def learned_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted power and residuals for the last three days of readings."""
    dataset = Dataset(spark, data_dir)
    return power_curve.score_recent_readings(dataset.readings, dataset.fleet)


def learned_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual next-hour power for the last three days of readings."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_recent_power(dataset.readings, dataset.fleet)


def learned_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fault probability of each inspection in the last four days."""
    dataset = Dataset(spark, data_dir)
    return faults.score_recent_visits(
        dataset.inspections, dataset.readings, dataset.fleet
    )


def learned_turbine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group turbines into up to four clusters by daily power profile."""
    return clusters.cluster_by_daily_cycle(Dataset(spark, data_dir).readings)


def learned_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score per turbine-day from power, wind, completeness and rejects."""
    dataset = Dataset(spark, data_dir)
    cleaned = clean_keys(
        dataset.raw, dataset.fleet, FIRST_RUN_SETTINGS, "wind_speed", "power_output"
    )
    return outliers.score_turbine_days(cleaned, dataset.fleet)
