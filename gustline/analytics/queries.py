"""Ad hoc fleet analytics queries over the archived readings in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from gustline.analytics import availability, energy, power, sensors, wind
from gustline.settings import FIRST_RUN_SETTINGS
from gustline.sources.dataset import Dataset


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each turbine's consecutive missing hours into outage intervals."""
    dataset = Dataset(spark, data_dir)
    return availability.find_outages(dataset.readings, dataset.fleet)


def source_group_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours with no, partial and complete reporting per source group and day."""
    dataset = Dataset(spark, data_dir)
    return availability.count_group_outages(
        dataset.readings, dataset.fleet, FIRST_RUN_SETTINGS
    )


def standstill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-power intervals within the operating wind range and estimate the lost energy."""
    dataset = Dataset(spark, data_dir)
    return availability.find_standstills(
        dataset.readings, dataset.fleet, dataset.limits
    )


def turbine_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly time- and energy-based turbine availability, excluding weather and gaps."""
    dataset = Dataset(spark, data_dir)
    return availability.measure_availability(
        dataset.readings, dataset.fleet, dataset.limits
    )


def fleet_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly energy, completeness and capacity factor by turbine, farm and fleet."""
    dataset = Dataset(spark, data_dir)
    return energy.roll_up_energy(dataset.readings, dataset.fleet)


def unmetered_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unmetered energy per turbine-day."""
    dataset = Dataset(spark, data_dir)
    return energy.estimate_unmetered_energy(dataset.readings, dataset.fleet)


def approx_median_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute turbine-days with all-null power using the farm's approximate daily median."""
    dataset = Dataset(spark, data_dir)
    return energy.impute_unmetered_days(dataset.readings, dataset.fleet)


def rolling_power_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turbine's trailing 24-hour power statistics for each reading."""
    return power.compute_rolling_power_stats(Dataset(spark, data_dir).readings)


def farm_power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a farm's output changed by at least 20% of its rated power."""
    dataset = Dataset(spark, data_dir)
    return power.find_ramps(dataset.readings, dataset.fleet)


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measured power by turbine model and wind speed bin."""
    dataset = Dataset(spark, data_dir)
    return power.build_power_curves(dataset.readings, dataset.fleet)


def gap_adjusted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's mean power, adjusted for wind conditions during its data gaps."""
    dataset = Dataset(spark, data_dir)
    return power.adjust_averages_for_gaps(dataset.readings, dataset.fleet)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each farm's wind frequency, mean speed and energy by compass sector."""
    dataset = Dataset(spark, data_dir)
    return wind.compute_wind_roses(dataset.readings, dataset.fleet)


def farm_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each farm's Weibull wind speed distribution and wind power density."""
    dataset = Dataset(spark, data_dir)
    return wind.fit_wind_distributions(dataset.readings, dataset.fleet)


def correlated_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each farm's turbines by wind speed correlation."""
    dataset = Dataset(spark, data_dir)
    return wind.cluster_by_wind_correlation(dataset.readings, dataset.fleet)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported the same value for at least six consecutive hours."""
    return sensors.find_stuck_sensors(Dataset(spark, data_dir).readings)


def vane_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each turbine's wind vane offset relative to the rest of its farm."""
    dataset = Dataset(spark, data_dir)
    return sensors.measure_vane_offsets(dataset.readings, dataset.fleet)
