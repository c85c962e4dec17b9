"""Dry run of the cleaning and reporting jobs, returning their output without persisting it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gustline.plans.gold import ROW_COUNT_COLUMNS, flag_anomalies, summarise
from gustline.plans.silver import clean, clean_keys
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.telemetry import AVG_POWER_COLUMN

_PEER_STAT_COLUMNS = ("farm_mean_power_output_mw", "farm_stddev_power_output_mw")


class Preview(NamedTuple):
    """The five output tables as unpublished, lazily evaluated DataFrames."""

    measurements: DataFrame
    rejects: DataFrame
    gaps: DataFrame
    summary: DataFrame
    anomalies: DataFrame


def preview(raw_df: DataFrame, fleet: Fleet, settings: Settings) -> Preview:
    """Transform raw rows using the same logic as the publishing jobs."""
    cleaned_tables = clean(raw_df, fleet, settings)
    summary_inputs = clean_keys(raw_df, fleet, settings, "power_output", lazily=True)
    summary_df = summarise(*summary_inputs, settings=settings)
    return Preview(*cleaned_tables, summary_df, flag_anomalies(summary_df, settings))


def totals_by_window(summary_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate turbine, row and anomaly counts for each window."""
    is_anomaly = col("is_anomaly")
    is_below_mean = col(AVG_POWER_COLUMN) < col(_PEER_STAT_COLUMNS[0])
    return (
        flag_anomalies(summary_df, settings, keep=ROW_COUNT_COLUMNS)
        .groupBy("window_start")
        .agg(
            count("*").alias("turbine_count"),
            *(F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS),
            count_if(col("evaluation_status") == "evaluated").alias(
                "evaluated_turbines"
            ),
            count_if(is_anomaly & is_below_mean).alias("low_anomalies"),
            count_if(is_anomaly & ~is_below_mean).alias("high_anomalies"),
            *(F.max(name).alias(name) for name in _PEER_STAT_COLUMNS),
        )
    )
