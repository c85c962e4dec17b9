"""Entry points that run the silver and gold jobs once against a dataset directory.

Each takes a SparkSession and the directory, writes any output tables to a scratch warehouse,
and returns the result without its audit timestamp columns.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull, lit, to_date

from gustline.operators.dedupe import DUPLICATE_COUNT_COL, keep_latest
from gustline.operators.impute import fill_nulls
from gustline.operators.peers import ANOMALY_COLUMNS
from gustline.operators.tally import sum_by_key
from gustline.plans import gold, silver
from gustline.plans.preview import preview, totals_by_window
from gustline.plans.replay import replay_rejects
from gustline.plans.validation import RESCUED_CODE, parse_and_validate, parse_raw
from gustline.settings import FIRST_RUN_SETTINGS
from gustline.sources.dataset import Dataset
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.sources.warehouse import Warehouse
from gustline.telemetry import (
    AVG_POWER_COLUMN,
    DATE_COLUMN,
    IMPUTED_FLAGS,
    LINEAGE_COLUMNS,
    LOAD_ID_COLUMN,
    RAW_TEXT_COLUMNS,
    READING_COLUMNS,
    TURBINE_DAY_KEY,
    TURBINE_HOUR_KEY,
    TURBINE_WINDOW_KEY,
)


def build_cleaned_warehouse(raw: DataFrame, fleet: Fleet) -> Warehouse:
    """Create a scratch warehouse and publish the silver tables to it."""
    warehouse = Warehouse.scratch(raw.sparkSession)
    silver.publish_silver(warehouse, raw, fleet, FIRST_RUN_SETTINGS)
    return warehouse


def build_summarised_warehouse(raw: DataFrame, fleet: Fleet) -> Warehouse:
    """Create a scratch warehouse with the silver tables and the gold summary built from them."""
    warehouse = build_cleaned_warehouse(raw, fleet)
    summary = gold.summarise(
        *silver.read_silver(warehouse), settings=FIRST_RUN_SETTINGS
    )
    gold.publish_summary(warehouse, summary)
    return warehouse


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with its typed values and source groups."""
    return parse_raw(Dataset(spark, data_dir).raw, FIRST_RUN_SETTINGS).select(
        *RAW_TEXT_COLUMNS,
        "timestamp",
        "measurement_date",
        "turbine_id",
        *READING_COLUMNS,
        "source_file",
        "source_file_name",
        "source_group_id",
        "expected_source_group_id",
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with the error codes of all validation rules it fails."""
    data = Dataset(spark, data_dir)
    return parse_and_validate(data.raw, data.fleet, FIRST_RUN_SETTINGS).select(
        *RAW_TEXT_COLUMNS,
        "source_file",
        col("error_codes").alias("validation_errors"),
        "is_valid",
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each turbine-hour, with its duplicate count."""
    data = Dataset(spark, data_dir)
    valid = silver.select_valid_rows(
        parse_and_validate(data.raw, data.fleet, FIRST_RUN_SETTINGS)
    )
    latest = keep_latest(
        valid.drop(DATE_COLUMN, *silver.SOURCE_GROUP_COLUMNS),
        TURBINE_HOUR_KEY,
        silver.RECENCY_COLUMNS,
    )
    return latest.select(
        *TURBINE_HOUR_KEY, *READING_COLUMNS, *LINEAGE_COLUMNS, DUPLICATE_COUNT_COL
    )


def impute_day_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speed and power in archived readings with the turbine-day median."""
    return _impute_archive(Dataset(spark, data_dir), "wind_speed", "power_output")


def impute_circular_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing directions in archived readings with the turbine-day circular mean."""
    return _impute_archive(Dataset(spark, data_dir), "wind_direction")


def _impute_archive(data: Dataset, *columns: str) -> DataFrame:
    with_date = data.readings.withColumn("measurement_date", to_date("timestamp"))
    imputed = fill_nulls(
        with_date, TURBINE_DAY_KEY, {name: silver.IMPUTERS[name] for name in columns}
    )
    return imputed.select(
        *TURBINE_HOUR_KEY, *columns, *(f"{name}_was_imputed" for name in columns)
    )


def silver_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return its measurements."""
    data = Dataset(spark, data_dir)
    measurements = build_cleaned_warehouse(data.raw, data.fleet).measurements.read()
    return measurements.select(*silver.MEASUREMENT_COLUMNS, "run_id")


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return its rejects, with comma-separated error codes."""
    data = Dataset(spark, data_dir)
    rejects = build_cleaned_warehouse(data.raw, data.fleet).rejects.read()
    formatted = rejects.withColumn(
        "validation_errors", array_join("validation_errors", ",")
    )
    return formatted.drop("outcome", DUPLICATE_COUNT_COL, "rejected_at")


def silver_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return its gaps."""
    data = Dataset(spark, data_dir)
    return (
        build_cleaned_warehouse(data.raw, data.fleet)
        .gaps.read()
        .drop("gap_detected_at")
    )


def silver_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements for the backfill only, which lacks the rescued data and lineage timestamp columns."""
    data = Dataset(spark, data_dir)
    measurements = build_cleaned_warehouse(
        data.backfill, data.fleet
    ).measurements.read()
    return measurements.select(
        *TURBINE_HOUR_KEY,
        *READING_COLUMNS,
        *IMPUTED_FLAGS,
        DUPLICATE_COUNT_COL,
        "source_file",
        "source_file_modified_at",
    )


def silver_configured_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver table rows per turbine ID for a fleet configured only by its size."""
    data = Dataset(spark, data_dir)
    fleet_size = data.fleet.register.count()
    fleet = Fleet.numbered(spark, fleet_size)
    cleaned = silver.read_silver(build_cleaned_warehouse(data.raw, fleet))
    counts = sum_by_key(
        ["turbine_id"],
        (fleet.register, {}),
        (cleaned.measurements, {"measurement_rows": lit(1)}),
        (cleaned.rejects.filter(isnotnull("turbine_id")), {"reject_rows": lit(1)}),
        (cleaned.gaps, {"gap_rows": lit(1)}),
    )
    in_range = col("turbine_id").between(1, fleet_size).alias("in_range")
    return counts.select("turbine_id", in_range, *counts.columns[1:])


def gold_power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute power statistics and completeness per turbine and day from raw rows."""
    data = Dataset(spark, data_dir)
    return (
        build_summarised_warehouse(data.raw, data.fleet)
        .power_summary.read()
        .drop("created_at")
    )


def gold_power_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine's daily average against those of all turbines, starting from raw rows."""
    data = Dataset(spark, data_dir)
    warehouse = build_cleaned_warehouse(data.raw, data.fleet)
    gold.publish_gold(warehouse, *silver.read_silver(warehouse), FIRST_RUN_SETTINGS)
    return warehouse.power_anomalies.read().drop("created_at")


def gold_custom_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on archived readings with 7-hour windows and a sigma of 1.5."""
    data = Dataset(spark, data_dir)
    measurements = data.readings.filter(isnotnull("power_output"))
    gaps = silver.gaps_of(measurements, data.fleet)
    warehouse = Warehouse.scratch(spark)
    settings = replace(FIRST_RUN_SETTINGS, window_hours=7, sigma=1.5)
    gold.publish_gold(warehouse, measurements, None, gaps, settings)
    count_columns = (
        "expected_count",
        "observed_count",
        "gap_count",
        "completeness_pct",
    )
    return gold.read_report(warehouse).select(
        *TURBINE_WINDOW_KEY, *count_columns, AVG_POWER_COLUMN, *ANOMALY_COLUMNS
    )


def summary_uncoded_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts when rejects have no error codes, so none counts as superseded."""
    data = Dataset(spark, data_dir)
    measurements, rejects, gaps = silver.clean_keys(
        data.raw, data.fleet, FIRST_RUN_SETTINGS, "power_output"
    )
    summary = gold.summarise(
        measurements,
        rejects.select(*TURBINE_HOUR_KEY),
        gaps,
        settings=FIRST_RUN_SETTINGS,
    )
    return summary.select(*TURBINE_WINDOW_KEY, *gold.ROW_COUNT_COLUMNS)


def publish_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as a table, then overwrite it with only the non-null power readings."""
    readings = Dataset(spark, data_dir).readings
    warehouse = Warehouse.scratch(spark)
    warehouse.create_schemas()
    table = warehouse.table(warehouse.silver, "archived_readings")
    table.overwrite(readings)
    table.overwrite(
        readings.filter(isnotnull("power_output")).select(
            *TURBINE_HOUR_KEY,
            to_date("timestamp").alias("measurement_date"),
            col("power_output").alias("power_output_mw"),
        )
    )
    return table.read()


def dry_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the tables' daily totals without publishing or materializing anything."""
    data = Dataset(spark, data_dir)
    return totals_by_window(
        preview(data.raw, data.fleet, FIRST_RUN_SETTINGS).summary, FIRST_RUN_SETTINGS
    )


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbine-hours affected by waiving the rescued data rule."""
    data = Dataset(spark, data_dir)
    return replay_rejects(
        Warehouse.scratch(spark), data.raw, data.fleet, RESCUED_CODE, FIRST_RUN_SETTINGS
    )
