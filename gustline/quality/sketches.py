"""Low-cost monitoring for very large tables. Tasks shuffle sketches or counts instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    to_date,
    when,
    xxhash64,
)

# Limits the relative rank error of a quantile to 0.1%.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def daily_quantiles(
    readings: DataFrame,
    fields: Sequence[str] = ("wind_speed", "power_output"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate fleet-wide percentiles per day and field. Each result is an observed value."""
    day = to_date("timestamp").alias("measurement_date")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        readings.unpivot([day], list(fields), "field_name", "value")
        .filter(isnotnull("value"))
        .groupBy("measurement_date", "field_name")
        .agg(
            count("*").alias("value_count"),
            approx_percentile("value", probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return quantiles.select(
        "*", by_percentile.alias("percentile", "quantile_value")
    ).select(
        "measurement_date", "field_name", "percentile", "value_count", "quantile_value"
    )


def daily_distinct_keys(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct turbine-hours and files per ingestion date.

    The cumulative count merges the daily sketches, one small row per day, in date order.
    """
    has_key = isnotnull("turbine_id") & isnotnull("timestamp")
    key_hash = when(has_key, xxhash64("turbine_id", "timestamp"))
    daily_sketches = raw.groupBy(
        to_date("ingestion_timestamp").alias("ingestion_date")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_hash, _HLL_BITS).alias("keys"),
        hll_sketch_agg(xxhash64("source_file"), _HLL_BITS).alias("files"),
    )
    cumulative_sketch = hll_union_agg("keys", True).over(
        Window.orderBy("ingestion_date")
    )
    return daily_sketches.select(
        "ingestion_date",
        "row_count",
        hll_sketch_estimate("keys").alias("approx_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_keys_to_date"),
        hll_sketch_estimate("files").alias("approx_files"),
    )


def find_heavy_hitters(raw: DataFrame, *, min_percent: float = 2) -> DataFrame:
    """Find the unparsed turbine ids that account for at least `min_percent` of the raw table.

    Each file contains few turbines, so map-side aggregation reduces the data as much as a
    sketch would, while keeping the counts exact.
    """
    ids = raw.select(col("turbine_id").alias("raw_turbine_id")).dropna()
    return (
        ids.groupBy("raw_turbine_id")
        .agg(count("*").alias("approx_row_count"))
        .withColumn("total_rows", ids.agg(count("*")).scalar())
        .filter(100 * col("approx_row_count") >= min_percent * col("total_rows"))
    )
