"""Streaming validation of raw rows and deduplication by turbine-hour."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gustline.operators.crowding import SharedPartitioning
from gustline.operators.dedupe import (
    DUPLICATE_COUNT_COL,
    LAST_LOAD_COL,
    keep_latest,
    merge_latest,
)
from gustline.operators.turbine_days import TurbineDaySet
from gustline.plans.silver import RECENCY_COLUMNS, with_parsed_readings
from gustline.plans.validation import parse_and_validate, select_invalid_rows
from gustline.session import run_concurrently
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import cached, materialize
from gustline.sources.tables import (
    BLOCK_COLUMN,
    BLOCK_DAY_KEY,
    Table,
    collect_partition_paths,
    with_block,
)
from gustline.sources.warehouse import Warehouse
from gustline.streaming.runner import StreamRunner
from gustline.telemetry import (
    TURBINE_DAY_HOUR_KEY,
    DATE_COLUMN,
    LINEAGE_COLUMNS,
    READING_COLUMNS,
    TURBINE_DAY_KEY,
    TURBINE_HOUR_KEY,
)


def accepted_table(warehouse: Warehouse) -> Table:
    """Return the table of parsed, valid rows, without deduplication or imputation."""
    return warehouse.table(warehouse.silver, "accepted")


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid rows, with their raw values and error codes."""
    return warehouse.table(warehouse.silver, "quarantine")


def latest_readings_table(warehouse: Warehouse) -> Table:
    """Return the table of each turbine-hour's latest valid row (unimputed) and duplicate count."""
    return warehouse.table(warehouse.silver, "latest_readings")


def route_rows(
    warehouse: Warehouse,
    raw: DataFrame,
    fleet: Fleet,
    runner: StreamRunner,
    settings: Settings,
) -> None:
    """Append valid rows to the accepted table and quarantine invalid rows with their error codes.

    Each batch overwrites its own partition in both tables, so a batch that fails between the two
    writes can safely be retried.
    """
    warehouse.create_schemas()
    accepted = accepted_table(warehouse)
    quarantine = quarantine_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_and_validate(batch_df, fleet, settings)) as validated_df:
            valid_df = validated_df.filter("is_valid").select(
                *TURBINE_HOUR_KEY, *READING_COLUMNS, *LINEAGE_COLUMNS
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: accepted.put_load(valid_df, "batch_no", batch_id),
                lambda: quarantine.put_load(
                    select_invalid_rows(validated_df, settings), "batch_no", batch_id
                ),
            )

    runner.run(raw, write_batch)


def upsert_latest_readings(
    warehouse: Warehouse,
    raw: DataFrame,
    fleet: Fleet,
    runner: StreamRunner,
    settings: Settings,
) -> None:
    """Upsert valid rows by turbine-hour, ranking by `RECENCY_COLUMNS` rather than arrival order.

    All state is kept in the target table, so there is no growing state store.
    """
    warehouse.create_schemas()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = materialize_valid_rows(batch_df, fleet, settings)
        upsert_batch(
            latest_readings_table(warehouse),
            valid_df,
            TurbineDaySet(valid_df),
            batch_id,
        )

    runner.run(raw, write_batch)


def materialize_valid_rows(
    raw: DataFrame, fleet: Fleet, settings: Settings
) -> DataFrame:
    """Materialize valid rows, keeping raw values as tiebreakers because a file may span batches."""
    return materialize(
        parse_and_validate(raw, fleet, settings)
        .filter("is_valid")
        .select(*TURBINE_DAY_HOUR_KEY, *RECENCY_COLUMNS)
    )


def upsert_batch(
    target_table: Table,
    updates_df: DataFrame,
    affected_turbine_days: TurbineDaySet,
    batch_id: int,
) -> list[str]:
    """Merge the output of `materialize_valid_rows` into a deduplicated table.

    Only the updates and the existing rows of their turbine-days are shuffled, in a single packed
    shuffle. Returns the affected partition paths.
    """
    partition_paths = collect_partition_paths(updates_df)
    keys = [BLOCK_COLUMN, DATE_COLUMN, *TURBINE_HOUR_KEY]
    updates_df = with_block(updates_df)
    partitioning = SharedPartitioning.of(
        updates_df, BLOCK_DAY_KEY, unit=TURBINE_DAY_KEY, packed=True
    )
    if target_table.open_for_update():
        affected_df, unaffected_df = affected_turbine_days.split(
            target_table.read_parts(partition_paths)
        )
        partitioning = replace(
            partitioning, row_count=partitioning.row_count + affected_df.count()
        )
        affected_df = with_block(affected_df.drop(*READING_COLUMNS))
        merged_df = merge_latest(
            affected_df, updates_df, keys, RECENCY_COLUMNS, batch_id, partitioning
        )
        output_df = with_parsed_readings(merged_df.drop(BLOCK_COLUMN)).unionByName(
            unaffected_df
        )
    else:
        merged_df = partitioning.apply(
            updates_df, lambda df, _: keep_latest(df, keys, RECENCY_COLUMNS)
        )
        output_df = with_parsed_readings(merged_df.drop(BLOCK_COLUMN)).withColumn(
            LAST_LOAD_COL, lit(batch_id)
        )
    columns = (
        *TURBINE_DAY_HOUR_KEY,
        *RECENCY_COLUMNS,
        *READING_COLUMNS,
        DUPLICATE_COUNT_COL,
        LAST_LOAD_COL,
    )
    target_table.replace_parts(output_df.select(*columns), grouped=True)
    return partition_paths
