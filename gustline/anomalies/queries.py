"""Ad hoc anomaly detection and triage queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from gustline.analytics.power import daily_averages
from gustline.anomalies import triage, yardsticks
from gustline.plans import gold, silver
from gustline.settings import FIRST_RUN_SETTINGS
from gustline.sources.dataset import Dataset


def farm_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine's daily average against its own farm."""
    dataset = Dataset(spark, data_dir)
    averages = daily_averages(dataset.readings)
    return yardsticks.flag_anomalies_by_farm(
        averages, dataset.readings, dataset.fleet, FIRST_RUN_SETTINGS
    )


def capacity_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine's daily capacity factor against the fleet."""
    dataset = Dataset(spark, data_dir)
    return yardsticks.flag_anomalies_by_capacity_factor(
        daily_averages(dataset.readings), dataset.fleet, FIRST_RUN_SETTINGS
    )


def source_group_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine's daily average against the rest of its five-turbine source group."""
    averages = daily_averages(Dataset(spark, data_dir).readings)
    return yardsticks.flag_anomalies_by_source_group(averages, FIRST_RUN_SETTINGS)


def robust_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine's daily average using the fleet's median and median absolute deviation."""
    return yardsticks.flag_anomalies_by_mad(
        daily_averages(Dataset(spark, data_dir).readings), FIRST_RUN_SETTINGS
    )


def sigma_clipped_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine's daily average against sigma-clipped fleet statistics."""
    averages = daily_averages(Dataset(spark, data_dir).readings)
    return yardsticks.flag_anomalies_by_sigma_clipping(averages, FIRST_RUN_SETTINGS)


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reporting job's consecutive daily anomaly flags into streaks."""
    dataset = Dataset(spark, data_dir)
    ledger = silver.build_ledger(dataset.raw, dataset.fleet, FIRST_RUN_SETTINGS)
    averages = gold.compute_window_averages(
        silver.build_measurements(ledger, FIRST_RUN_SETTINGS), FIRST_RUN_SETTINGS
    )
    return triage.find_streaks(gold.score_averages(averages, FIRST_RUN_SETTINGS))


def worst_turbines_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten turbines furthest below their farm mean each day to prioritise maintenance."""
    dataset = Dataset(spark, data_dir)
    return triage.rank_shortfalls(daily_averages(dataset.readings), dataset.fleet)


def anomaly_sigma_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard z-score rule's flag count and confusion matrix at five thresholds."""
    dataset = Dataset(spark, data_dir)
    return triage.evaluate_sigma_thresholds(
        daily_averages(dataset.readings), dataset.inspections
    )
