"""Incrementally sessionize a stream of typed readings into reporting sessions per turbine.

A late reading can merge two sessions of any age. Spark's built-in session state supports that only
by rewriting every session after each micro-batch, so the target table serves as the state instead.
It is partitioned by session end date and turbine id range. Each micro-batch rewrites only the
partitions that contain a session it could affect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_dt_interval,
    make_interval,
    session_window,
    to_date,
    unix_seconds,
    when,
    zeroifnull,
)

from gustline.functions.clock import SECONDS_PER_HOUR
from gustline.sources.scratch import materialize
from gustline.sources.tables import Table, collect_partition_paths
from gustline.sources.warehouse import Warehouse
from gustline.streaming.runner import StreamRunner
from gustline.telemetry import DATE_COLUMN


def sessions_table(warehouse: Warehouse) -> Table:
    """Return the table with one row per open or closed session and the last batch to update it."""
    return warehouse.table(warehouse.gold, "reporting_sessions")


def maintain_reporting_sessions(
    warehouse: Warehouse,
    readings: DataFrame,
    runner: StreamRunner,
    *,
    max_pause_hours: int = 3
) -> None:
    """Group each turbine's readings into sessions with no gap longer than `max_pause_hours`."""
    warehouse.create_schemas()
    table = sessions_table(warehouse)
    gap_seconds = max_pause_hours * SECONDS_PER_HOUR

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = _merge_sessions(
            _readings_to_sessions(batch_df, batch_id), gap_seconds
        )
        if not table.open_for_update():
            table.replace_parts(new_sessions)
            return
        new_sessions = materialize(new_sessions)
        adjacent = materialize(
            _find_adjacent_sessions(table, new_sessions, gap_seconds)
        )
        candidates = adjacent.withColumn(
            "is_done", col("batch_no") >= batch_id
        ).unionByName(new_sessions, allowMissingColumns=True)
        # A merged session ends when one of its inputs does, so it is in one of their partitions.
        partitions = collect_partition_paths(candidates)
        unchanged = table.read_parts(partitions).join(
            adjacent, ["turbine_id", "first_timestamp"], "anti"
        )
        table.replace_parts(
            _merge_sessions(candidates, gap_seconds).unionByName(unchanged),
            covering=partitions,
        )

    runner.run(readings, upsert_batch)


def _find_adjacent_sessions(
    table: Table, new_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return stored sessions within `gap_seconds` of the time range of their turbine's new data."""
    gap = make_dt_interval(secs=lit(gap_seconds))
    time_bounds = new_sessions.groupBy("turbine_id").agg(
        (F.min("first_timestamp") - gap).alias("earliest"),
        (F.max("last_timestamp") + gap).alias("latest"),
    )
    min_date = time_bounds.agg(to_date(F.min("earliest"))).first()[0]
    return (
        table.read_ranges_of(new_sessions)
        .filter(col(DATE_COLUMN) >= lit(min_date))
        .join(time_bounds, "turbine_id")
        .filter("last_timestamp >= earliest AND first_timestamp <= latest")
        .drop("earliest", "latest")
    )


def _readings_to_sessions(readings: DataFrame, batch_id: int) -> DataFrame:
    return readings.select(
        "turbine_id",
        col("timestamp").alias("first_timestamp"),
        col("timestamp").alias("last_timestamp"),
        lit(1).alias("reading_count"),
        zeroifnull("power_output").alias("energy_mwh"),
        lit(batch_id).alias("batch_no"),
        lit(False).alias("is_done"),
    )


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each turbine's sessions that overlap or are within `gap_seconds` of each other.

    `is_done` marks a session written by an earlier attempt at the same batch. Its totals already
    include the sessions it merges with and are reused, which makes replaying a batch idempotent.
    """
    duration = unix_seconds("last_timestamp") - unix_seconds("first_timestamp")
    window = session_window(
        "first_timestamp", make_interval(secs=duration + gap_seconds)
    )

    def idempotent_sum(name: str) -> Column:
        return coalesce(F.max(when(col("is_done"), col(name))), F.sum(name)).alias(name)

    return (
        sessions.groupBy("turbine_id", window)
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            idempotent_sum("reading_count"),
            idempotent_sum("energy_mwh"),
            F.max("batch_no").alias("batch_no"),
            to_date(F.max("last_timestamp")).alias(DATE_COLUMN),
        )
        .drop("session_window")
    )
