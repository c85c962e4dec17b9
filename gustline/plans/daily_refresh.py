"""A daily summary and anomaly table, refreshed incrementally with each load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, to_date, when

from gustline.operators.peers import score_against_peers
from gustline.settings import Settings
from gustline.sources.scratch import materialize, scratch_scope
from gustline.sources.tables import Table, collect_days
from gustline.sources.warehouse import Warehouse
from gustline.telemetry import AVG_POWER_COLUMN, DATE_COLUMN, TURBINE_DAY_KEY


def daily_power_table(warehouse: Warehouse) -> Table:
    """Return the gold table of average power per turbine-day, scored against all turbines."""
    return warehouse.table(warehouse.gold, "daily_power")


@scratch_scope()
def refresh_daily_power(
    warehouse: Warehouse, readings: DataFrame, load_no: int, settings: Settings
) -> None:
    """Apply a load of typed readings and overwrite the affected days for all turbines.

    A late-arriving reading changes the daily mean and therefore every turbine's z-score. Partial
    aggregates are stored per load and turbine-day, so days are rebuilt without rescanning earlier
    readings. Replaying a load is idempotent because it overwrites its own partial aggregates.
    """
    warehouse.create_schemas()
    sums_table = warehouse.table(warehouse.silver, "daily_power_sums")
    sums_df = materialize(
        readings.filter(isnotnull("power_output"))
        .groupBy("turbine_id", to_date("timestamp").alias(DATE_COLUMN))
        .agg(
            count("*").alias("hours"),
            F.sum("power_output").alias("energy"),
            F.min("power_output").alias("lowest"),
            F.max("power_output").alias("highest"),
        )
    )
    sums_table.replace_parts(
        sums_df.withColumn("load_no", lit(load_no)), by=[DATE_COLUMN, "load_no"]
    )

    is_constant = F.min("lowest") == F.max("highest")
    avg_power = when(is_constant, F.min("lowest")).otherwise(
        F.sum("energy") / F.sum("hours")
    )
    averages_df = (
        sums_table.read_days(collect_days(sums_df))
        .groupBy(*TURBINE_DAY_KEY)
        .agg(
            F.sum("hours").alias("observed_count"),
            avg_power.alias(AVG_POWER_COLUMN),
            F.max("load_no").alias("load_no"),
        )
    )
    last_load = F.max("load_no").alias("last_load")
    scored_df = score_against_peers(
        averages_df, [DATE_COLUMN], AVG_POWER_COLUMN, settings.sigma, also=[last_load]
    )
    daily_power_table(warehouse).replace_parts(
        scored_df.select(
            *TURBINE_DAY_KEY,
            "observed_count",
            AVG_POWER_COLUMN,
            "z_score",
            "is_anomaly",
            "last_load"
        )
    )
