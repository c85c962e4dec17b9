"""Streaming window statistics and turbine status, computed from typed readings.

Replayed batches are never double-counted, and no state outside the tables grows over time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    to_date,
    when,
    zeroifnull,
)

from gustline.functions.clock import hour_number
from gustline.operators.coverage import Span
from gustline.plans.gold import summarise
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.sources.tables import Table, collect_partition_paths
from gustline.sources.warehouse import Warehouse
from gustline.streaming.runner import StreamRunner
from gustline.telemetry import AVG_POWER_COLUMN, DATE_COLUMN, TURBINE_WINDOW_KEY

_LOWEST, _HIGHEST, _DEVIATION = (
    f"{stat}_power_output_mw" for stat in ("min", "max", "stddev")
)


def live_summary_table(warehouse: Warehouse) -> Table:
    """Return the table of power statistics per turbine and window, including open windows."""
    return warehouse.table(warehouse.gold, "live_power_summary")


def status_table(warehouse: Warehouse) -> Table:
    """Return the table of each registered turbine's last report, last power and silent hours."""
    return warehouse.table(warehouse.gold, "turbine_status")


def maintain_power_summary(
    warehouse: Warehouse,
    readings_df: DataFrame,
    runner: StreamRunner,
    settings: Settings,
) -> None:
    """Merge each batch's statistics into the stored statistics for the same turbine-windows.

    All state is kept in the target table, so readings are counted however late they arrive.
    """
    warehouse.create_schemas()
    table = live_summary_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = (
            summarise(batch_df.filter(isnotnull("power_output")), settings=settings)
            .drop("expected_count", "rejected_count", "superseded_count", "gap_count")
            .withColumns(
                {"batch_no": lit(batch_id), DATE_COLUMN: to_date("window_start")}
            )
        )
        if table.open_for_update():
            updates_df = materialize(summary_df)
            summary_df = _merge_statistics(
                table.read_parts(collect_partition_paths(updates_df)),
                updates_df,
                settings,
            )
        table.replace_parts(summary_df)

    runner.run(readings_df, write_batch)


def _merge_statistics(
    existing_df: DataFrame, updates_df: DataFrame, settings: Settings
) -> DataFrame:
    """Merge statistics using the parallel variance algorithm of Chan, Golub and LeVeque (1979)."""
    join_keys = [*TURBINE_WINDOW_KEY, DATE_COLUMN]
    stats_struct = struct(*updates_df.drop(*join_keys).columns)
    old, new = col("old"), col("new")
    n_old = old["observed_count"].cast("long")
    n_new = new["observed_count"].cast("long")
    count = n_old + n_new
    mean_delta = new[AVG_POWER_COLUMN] - old[AVG_POWER_COLUMN]

    def sum_squared_deviations(stats: Column) -> Column:
        return zeroifnull(stats[_DEVIATION]) ** 2 * (stats["observed_count"] - 1)

    total_squared_deviations = (
        sum_squared_deviations(old)
        + sum_squared_deviations(new)
        + mean_delta**2 * n_old * n_new / count
    )
    merged_stats = struct(
        count.cast("int").alias("observed_count"),
        F.round(100 * count / settings.window_hours, 2).alias("completeness_pct"),
        least(old[_LOWEST], new[_LOWEST]).alias(_LOWEST),
        greatest(old[_HIGHEST], new[_HIGHEST]).alias(_HIGHEST),
        (old[AVG_POWER_COLUMN] + mean_delta * n_new / count).alias(AVG_POWER_COLUMN),
        sqrt(total_squared_deviations / (count - 1)).alias(_DEVIATION),
        new["batch_no"].alias("batch_no"),
    )
    # A stored row with this batch ID is from an earlier attempt and already includes the batch.
    final_stats = when(old["batch_no"] < new["batch_no"], merged_stats).otherwise(
        coalesce(old, new)
    )
    return (
        existing_df.select(*join_keys, stats_struct.alias("old"))
        .join(
            updates_df.select(*join_keys, stats_struct.alias("new")), join_keys, "full"
        )
        .select(*TURBINE_WINDOW_KEY, inline(array(final_stats)), DATE_COLUMN)
    )


def maintain_turbine_status(
    warehouse: Warehouse, readings_df: DataFrame, fleet: Fleet, runner: StreamRunner
) -> None:
    """Maintain the status table. Silent hours are relative to the latest reading of any turbine.

    The streaming state is one row per turbine. Silent hours increase for every inactive turbine
    as event time advances, so each batch overwrites the whole table.
    """
    warehouse.create_schemas()
    power_timestamp = when(isnotnull("power_output"), col("timestamp"))
    turbine_stats_df = readings_df.groupBy("turbine_id").agg(
        F.count("*").alias("reading_count"),
        F.max("timestamp").alias("last_timestamp"),
        max_by("power_output", power_timestamp).alias("last_power_output_mw"),
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        status_table(warehouse).overwrite(_build_turbine_status(batch_df, fleet))

    runner.run(turbine_stats_df, write_batch, "complete")


def _build_turbine_status(turbine_stats_df: DataFrame, fleet: Fleet) -> DataFrame:
    silent_hours = Span.of(
        turbine_stats_df.select(col("last_timestamp").alias("timestamp"))
    ).last
    silent_hours -= hour_number("last_timestamp")
    status = (
        when(silent_hours == 0, "reporting")
        .when(silent_hours > 0, "silent")
        .otherwise("never_seen")
    )
    return (
        turbine_stats_df.join(
            fleet.register.select("turbine_id"), "turbine_id", "right"
        )
        .fillna({"reading_count": 0})
        .withColumns({"silent_hours": silent_hours, "status": status})
    )
