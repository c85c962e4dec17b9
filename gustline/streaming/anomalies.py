"""Continuous anomaly detection on a stream of raw rows, with provisional alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, timestamp_micros, unix_micros, when

from gustline.functions.clock import HOURS_PER_DAY, hours_between
from gustline.operators.crowding import repartition_by_keys
from gustline.operators.turbine_days import TurbineDaySet
from gustline.plans.gold import score_averages, compute_window_averages
from gustline.plans.silver import impute_and_drop_incomplete, is_complete
from gustline.plans.validation import parse_raw
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.sources.tables import Table, collect_days
from gustline.sources.warehouse import Warehouse
from gustline.streaming.cleaning import materialize_valid_rows, upsert_batch
from gustline.streaming.runner import StreamRunner
from gustline.telemetry import (
    AVG_POWER_COLUMN,
    DATE_COLUMN,
    TURBINE_DAY_KEY,
    TURBINE_WINDOW_KEY,
)

_ALERT_METRIC_COLUMNS = ("observed_count", AVG_POWER_COLUMN, "z_score")


def live_anomalies_table(warehouse: Warehouse) -> Table:
    """Return the table of running average power and anomaly flags per measured turbine-window."""
    return warehouse.table(warehouse.gold, "live_power_anomalies")


def alerts_table(warehouse: Warehouse) -> Table:
    """Return the event log of raised, retracted and confirmed alerts, by batch."""
    return warehouse.table(warehouse.gold, "power_alerts")


def maintain_anomalies(
    warehouse: Warehouse,
    raw: DataFrame,
    fleet: Fleet,
    runner: StreamRunner,
    settings: Settings,
) -> None:
    """Incrementally update the anomaly table to match the batch job's output on all rows so far."""
    _prepare(warehouse, settings)
    runner.run(
        raw,
        lambda batch_df, batch_id: _refresh_anomalies(
            warehouse, batch_df, fleet, batch_id, settings
        ),
    )


def raise_early_alerts(
    warehouse: Warehouse,
    raw: DataFrame,
    fleet: Fleet,
    runner: StreamRunner,
    settings: Settings,
    *,
    settle_hours: int = 48,
) -> None:
    """Update anomalies and log alert changes per batch. Run this instead of `maintain_anomalies`.

    An alert is 'raised' as soon as a turbine is flagged, without waiting for the window to be
    complete. It is 'retracted' if later rows from that turbine or its peers clear the flag. It is
    'confirmed' if the flag is still set when a batch contains a row ingested at least
    `settle_hours` after the window's end, regardless of event time. Later rows can still retract
    a confirmed alert.
    """
    _prepare(warehouse, settings)
    alert_log = alerts_table(warehouse)
    pending_days_table = warehouse.table(warehouse.gold, "unsettled_alert_days")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # An alert can change because its day was updated or because its settling period elapsed.
        days = _refresh_anomalies(warehouse, batch_df, fleet, batch_id, settings)
        if pending_days_table.open_for_update():
            days = sorted({*days, *collect_days(pending_days_table.read())})
        max_ingestion_df = parse_raw(batch_df, settings).agg(
            unix_micros(F.max("ingestion_timestamp"))
        )
        max_ingestion_time = timestamp_micros(
            lit(max_ingestion_df.first()[0]).cast("long")
        )
        is_settled = hours_between("window_end", max_ingestion_time) >= settle_hours

        alerts_df = materialize(
            _compute_alert_events(warehouse, days, batch_id, is_settled)
        )
        events_df = alerts_df.filter("event != last_event").drop("last_event")
        alert_log.upsert(
            events_df.withColumn("batch_no", lit(batch_id)),
            [*TURBINE_WINDOW_KEY, "batch_no"],
        )
        pending_days_table.overwrite(
            alerts_df.filter("event = 'raised'").select(DATE_COLUMN).distinct()
        )

    runner.run(raw, write_batch)


def _prepare(warehouse: Warehouse, settings: Settings) -> None:
    if HOURS_PER_DAY % settings.window_hours:
        raise ValueError("streams revise whole days, so window_hours must divide 24")
    warehouse.create_schemas()


def _refresh_anomalies(
    warehouse: Warehouse,
    batch_df: DataFrame,
    fleet: Fleet,
    batch_id: int,
    settings: Settings,
) -> list[date]:
    """Recompute averages for the batch's turbine-days, then rescore and return the affected days.

    Whole days are rescored because one turbine's average can change the flags of all its peers.
    """
    readings_table = warehouse.table(warehouse.silver, "live_winners")
    anomalies_table = live_anomalies_table(warehouse)
    valid_df = materialize_valid_rows(batch_df, fleet, settings)
    affected_turbine_days = TurbineDaySet(valid_df)
    partition_paths = upsert_batch(
        readings_table, valid_df, affected_turbine_days, batch_id
    )
    days = collect_days(valid_df)
    affected_df, _ = affected_turbine_days.split(
        readings_table.read_parts(partition_paths)
    )
    # Only turbine-days with a null reading need to be shuffled for imputation.
    incomplete_df, complete_df = TurbineDaySet(
        affected_df.filter(~is_complete())
    ).split(affected_df)
    imputed_df = impute_and_drop_incomplete(
        repartition_by_keys(incomplete_df, TURBINE_DAY_KEY, incomplete_df.count())
    ).select(*complete_df.columns)
    averages_df = compute_window_averages(
        complete_df.union(imputed_df), settings, DATE_COLUMN
    )
    if anomalies_table.open_for_update():
        _, unaffected_df = affected_turbine_days.split(anomalies_table.read_days(days))
        averages_df = averages_df.unionByName(
            unaffected_df.select(*averages_df.columns)
        )
    anomalies_table.replace_parts(
        score_averages(averages_df, settings), covering=partition_paths
    )
    return days


def _compute_alert_events(
    warehouse: Warehouse, days: list[date], batch_id: int, is_settled: Column
) -> DataFrame:
    """Return alerts for `days` with the current `event` and the `last_event` of earlier batches."""
    join_keys = [*TURBINE_WINDOW_KEY, DATE_COLUMN]
    alert_log = alerts_table(warehouse)
    scored_df = live_anomalies_table(warehouse).read_days(days)
    if alert_log.open_for_update():
        prior_events_df = alert_log.read_days(days).filter(col("batch_no") < batch_id)
        last_events_df = prior_events_df.groupBy(*join_keys).agg(
            max_by("event", "batch_no").alias("last_event")
        )
        scored_df = scored_df.join(last_events_df, join_keys, "full").fillna(
            "retracted", ["last_event"]
        )
    else:
        scored_df = scored_df.withColumn("last_event", lit("retracted"))

    should_confirm = is_settled | (col("last_event") == "confirmed")
    anomaly_event = when(should_confirm, "confirmed").otherwise("raised")
    current_event = (
        when(col("is_anomaly"), anomaly_event).otherwise("retracted").alias("event")
    )
    alerts_df = scored_df.select(
        *join_keys, *_ALERT_METRIC_COLUMNS, current_event, "last_event"
    )
    return alerts_df.filter("event != 'retracted' OR last_event != 'retracted'")
