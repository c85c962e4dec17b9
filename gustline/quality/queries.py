"""One-off queries that run the data quality reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from gustline.plans import silver
from gustline.plans.queries import build_summarised_warehouse
from gustline.plans.validation import parse_and_validate
from gustline.quality import formats, imputation, lateness, rejects, sketches
from gustline.quality.reconciliation import reconcile_layers
from gustline.settings import FIRST_RUN_SETTINGS
from gustline.sources.dataset import Dataset


def error_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows and affected turbines and files per ingestion date and error code."""
    ledger = _build_ledger(Dataset(spark, data_dir))
    return rejects.count_error_codes(silver.build_rejects(ledger, FIRST_RUN_SETTINGS))


def source_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's rows by processing outcome."""
    return rejects.score_source_files(_build_ledger(Dataset(spark, data_dir)))


def misrouted_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turbines whose readings arrive in another source group's file."""
    return rejects.find_misrouted_turbines(
        _build_validated_rows(Dataset(spark, data_dir))
    )


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered turbines that send data, and registered turbines with no valid rows."""
    data = Dataset(spark, data_dir)
    return rejects.compare_with_register(_build_validated_rows(data), data.fleet)


def gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of each expected turbine-hour that has no measurement."""
    data = Dataset(spark, data_dir)
    cleaned = silver.clean_keys(data.raw, data.fleet, FIRST_RUN_SETTINGS)
    return rejects.explain_gaps(cleaned.gaps, cleaned.rejects)


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 invalid rows per error code for manual review."""
    return rejects.sample_invalid_rows(_build_validated_rows(Dataset(spark, data_dir)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between the raw table and its downstream tables."""
    data = Dataset(spark, data_dir)
    warehouse = build_summarised_warehouse(data.raw, data.fleet)
    return reconcile_layers(
        data.raw, silver.read_silver(warehouse), warehouse.power_summary.read()
    )


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landing file's header with the expected header and its previous version."""
    return formats.compare_headers(Dataset(spark, data_dir).landing_files)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five raw text fields per ingestion date."""
    return formats.profile_raw_fields(Dataset(spark, data_dir).raw)


def rescued_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unexpected fields captured as rescued data during ingestion."""
    return formats.count_rescued_fields(Dataset(spark, data_dir).raw)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order each turbine's readings arrive."""
    return lateness.measure_arrival_lag(_build_validated_rows(Dataset(spark, data_dir)))


def day_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's completeness 6 hours, 1 day, 3 days and 7 days after it ended."""
    return lateness.measure_settlement(_build_validated_rows(Dataset(spark, data_dir)))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each turbine-hour's readings."""
    return lateness.build_reading_history(
        _build_validated_rows(Dataset(spark, data_dir))
    )


def anomaly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily metrics and flags changed by rows that arrived more than a day late."""
    return lateness.find_restatements(
        _build_validated_rows(Dataset(spark, data_dir)), FIRST_RUN_SETTINGS
    )


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of imputed values on the daily metrics."""
    measurements = silver.build_measurements(
        _build_ledger(Dataset(spark, data_dir)), FIRST_RUN_SETTINGS
    )
    return imputation.measure_imputation_impact(measurements)


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the imputation rules against known readings."""
    return imputation.backtest_imputation(Dataset(spark, data_dir).readings)


def impute_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived readings with short gaps interpolated from the neighbouring hours."""
    return imputation.interpolate_short_gaps(Dataset(spark, data_dir).readings)


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide daily percentiles of wind speed and power."""
    return sketches.daily_quantiles(Dataset(spark, data_dir).readings)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts to show how much ingested data is new."""
    return sketches.daily_distinct_keys(Dataset(spark, data_dir).raw)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loggers that account for a large share of the raw table."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).raw)


def _build_validated_rows(data: Dataset) -> DataFrame:
    return parse_and_validate(data.raw, data.fleet, FIRST_RUN_SETTINGS)


def _build_ledger(data: Dataset) -> DataFrame:
    return silver.build_ledger(data.raw, data.fleet, FIRST_RUN_SETTINGS)
