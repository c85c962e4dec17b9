"""Reprocess quarantined rows after a validation rule has been waived."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, find_in_set, lit, when

from gustline.operators.dedupe import DUPLICATE_COUNT_COL, keep_latest
from gustline.operators.lookup import join_lookup
from gustline.plans.silver import (
    RECENCY_COLUMNS,
    Outcome,
    build_ledger,
    impute_and_drop_incomplete,
    publish_ledger,
    original_readings,
)
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.sources.warehouse import Warehouse
from gustline.telemetry import (
    TURBINE_DAY_HOUR_KEY,
    READING_COLUMNS,
    TURBINE_DAY_KEY,
    TURBINE_HOUR_KEY,
)


def replay_rejects(
    warehouse: Warehouse,
    raw: DataFrame,
    fleet: Fleet,
    waived_rule: str,
    settings: Settings,
) -> DataFrame:
    """Publish the silver tables with one rule waived and report the affected turbine-hours.

    A row is replayed if it failed only this rule. It keeps its lineage and takes part in
    deduplication and turbine-day imputation like any valid row. The report has one row per
    turbine-hour with replayed rows, showing whether it had a measurement before and after the
    replay, and its current values.
    """
    replay_settings = replace(
        settings, waived_rules=(*settings.waived_rules, waived_rule)
    )
    ledger = materialize(
        build_ledger(raw, fleet, replay_settings, keep=["waived_codes"])
    )
    publish_ledger(warehouse, ledger, fleet, replay_settings)

    is_replayed = find_in_set(lit(waived_rule), "waived_codes") > 0
    valid = ledger.filter(~Outcome.INVALID.applies).withColumn(
        "is_replayed", is_replayed
    )
    affected_days = materialize(
        valid.filter("is_replayed").select(*TURBINE_DAY_KEY).distinct()
    )
    affected = join_lookup(valid, affected_days, TURBINE_DAY_KEY)

    is_accepted = Outcome.ACCEPTED.applies
    value_columns = [*READING_COLUMNS, DUPLICATE_COUNT_COL]
    after_replay = affected.groupBy(*TURBINE_HOUR_KEY).agg(
        count_if("is_replayed").alias("replayed_rows"),
        bool_or(is_accepted).alias("is_measured"),
        *(F.max(when(is_accepted, col(name))).alias(name) for name in value_columns),
    )
    return (
        after_replay.filter("replayed_rows > 0")
        .join(_measurements_before_replay(affected), TURBINE_HOUR_KEY, "left")
        .fillna({"was_measured": False})
        .select(
            *TURBINE_HOUR_KEY,
            "replayed_rows",
            "was_measured",
            "is_measured",
            *value_columns,
        )
    )


def _measurements_before_replay(affected: DataFrame) -> DataFrame:
    """Recompute which hours of the affected turbine-days have a measurement without replayed rows."""
    original = affected.filter("NOT is_replayed").withColumns(original_readings())
    # The latest row overall is also the latest in any subset that contains it, so it doesn't need
    # the raw tie-breaker strings, which the ledger nulls out for accepted rows.
    candidates = original.select(
        *TURBINE_DAY_HOUR_KEY,
        (~Outcome.SUPERSEDED.applies).alias("has_won"),
        *RECENCY_COLUMNS,
        *READING_COLUMNS,
    )
    latest = keep_latest(
        candidates, TURBINE_DAY_HOUR_KEY, ["has_won", *RECENCY_COLUMNS]
    )
    return impute_and_drop_incomplete(latest).select(
        *TURBINE_HOUR_KEY, lit(True).alias("was_measured")
    )
