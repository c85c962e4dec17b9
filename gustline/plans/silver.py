"""Silver job: clean raw rows into measurements, rejects and gaps.

Every raw row is assigned an outcome in a single shuffle. The resulting ledger is split into
measurements and rejects, so no row can be lost or double-counted. The shuffle also groups rows to
match the table layout, so publishing doesn't need another one.
"""

from collections.abc import Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, now, when

from gustline.functions.parsing import parse_number
from gustline.operators.coverage import LazySpan, Span, missing_hours
from gustline.operators.crowding import find_skewed_keys, find_skewed_keys_lazily
from gustline.operators.dedupe import DUPLICATE_COUNT_COL, SALT_COL, mark_latest
from gustline.operators.impute import circular_mean, fill_nulls, lower_median
from gustline.operators.rules import Rule, failed_rule_codes, split_codes
from gustline.plans.validation import parse_raw, validate
from gustline.session import run_concurrently
from gustline.settings import Settings
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import (
    share_via_shuffle,
    materialize,
    materialize_partitioned,
    scratch_scope,
)
from gustline.sources.tables import BLOCK_DAY_KEY, with_block
from gustline.sources.warehouse import Warehouse
from gustline.telemetry import (
    TURBINE_DAY_HOUR_KEY,
    DATE_COLUMN,
    GAP_REASON,
    IMPUTED_FLAGS,
    LOAD_ID_COLUMN,
    RAW_TEXT_COLUMNS,
    READING_COLUMNS,
    SUPERSEDED_CODE,
    TURBINE_DAY_KEY,
    TURBINE_HOUR_KEY,
    MISSING_READING_CODES,
)

# Deduplication keeps the latest arrival. Raw strings only break ties, to keep it deterministic.
RECENCY_COLUMNS = (
    "ingestion_timestamp",
    "source_file_modified_at",
    "source_file",
    *(f"raw_{reading}" for reading in READING_COLUMNS),
    "raw_turbine_id",
)

IMPUTERS = {
    "wind_speed": lower_median,
    "wind_direction": circular_mean,
    "power_output": lower_median,
}

SOURCE_GROUP_COLUMNS = ("source_group_id", "expected_source_group_id")
_IDENTITY_COLUMNS = (
    "timestamp",
    DATE_COLUMN,
    "turbine_id",
    "source_file",
    *SOURCE_GROUP_COLUMNS,
)
_ARRIVAL_COLUMNS = ("ingestion_timestamp", "source_file_modified_at")

MEASUREMENT_COLUMNS = (
    *_IDENTITY_COLUMNS,
    *READING_COLUMNS,
    *IMPUTED_FLAGS,
    DUPLICATE_COUNT_COL,
    *_ARRIVAL_COLUMNS,
)

# Sentinel load ID recording that the silver tables were built from the raw table.
_REBUILD_MARKER = "(rebuild)"


class Outcome(StrEnum):
    """The result of cleaning a raw row."""

    ACCEPTED = "accepted"
    INVALID = "invalid"
    SUPERSEDED = "superseded"
    UNFILLABLE = "unfillable"

    @property
    def applies(self) -> Column:
        """Predicate matching ledger or reject rows with this outcome."""
        return col("outcome") == self.value


class Cleaned(NamedTuple):
    """The three outputs of the silver job."""

    measurements: DataFrame
    rejects: DataFrame
    gaps: DataFrame


@scratch_scope()
def publish_silver(
    warehouse: Warehouse, raw: DataFrame, fleet: Fleet, settings: Settings
) -> None:
    """Clean raw rows and overwrite the measurements, rejects and gaps tables."""
    ledger = materialize_partitioned(build_ledger(raw, fleet, settings), "outcome")
    publish_ledger(warehouse, ledger, fleet, settings)


def read_silver(warehouse: Warehouse) -> Cleaned:
    """Read the published measurements, rejects and gaps tables."""
    return Cleaned(
        warehouse.measurements.read(), warehouse.rejects.read(), warehouse.gaps.read()
    )


def clean(raw: DataFrame, fleet: Fleet, settings: Settings) -> Cleaned:
    """Clean raw rows lazily, with no Spark job, materialization or scratch directory.

    Each output is recomputed on every use, so `publish_silver` or `clean_keys` is cheaper when
    more than one is needed.
    """
    ledger = assign_outcomes(parse_raw(raw, settings), fleet, settings, lazily=True)
    measurements = build_measurements(ledger, settings)
    return Cleaned(
        measurements, build_rejects(ledger, settings), gaps_of(measurements, fleet)
    )


def clean_keys(
    raw: DataFrame,
    fleet: Fleet,
    settings: Settings,
    *value_columns: str,
    lazily: bool = False,
) -> Cleaned:
    """Like `clean`, but for reports: materialize only the keys, error codes and `value_columns`.

    Args:
        lazily: Skip materialization and trigger no Spark job. A query plan that uses all three
            outputs still runs the cleaning only once.
    """
    ledger = assign_outcomes(parse_raw(raw, settings), fleet, settings, lazily=lazily)
    ledger = ledger.select(*TURBINE_DAY_HOUR_KEY, *value_columns, "error_codes")
    shared_ledger = (share_via_shuffle if lazily else materialize)(ledger)
    error_codes = col("error_codes")
    measurements = shared_ledger.filter(error_codes == "").drop(error_codes)
    rejects = shared_ledger.filter(error_codes != "").withColumn(
        "validation_errors", split_codes(error_codes)
    )
    gaps = gaps_of(measurements, fleet, None if lazily else Span.of(measurements))
    return Cleaned(measurements, rejects.drop(error_codes), gaps)


def build_ledger(
    raw: DataFrame, fleet: Fleet, settings: Settings, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw rows and build the ledger with `assign_outcomes`."""
    return assign_outcomes(parse_raw(raw, settings), fleet, settings, keep=keep)


def assign_outcomes(
    parsed: DataFrame,
    fleet: Fleet,
    settings: Settings,
    *,
    keep: Sequence[str] = (),
    lazily: bool = False,
) -> DataFrame:
    """Return the ledger: every parsed row with its `outcome` and comma-separated `error_codes`.

    Only valid rows are deduplicated by turbine-hour, so a newer invalid row never supersedes a
    valid one. Null readings in each latest record are imputed from the latest records of the same
    turbine-day. If a reading is still null, the row is unfillable, with no fallback to an older
    duplicate. Raw strings are retained only for rejects.

    Args:
        keep: Additional columns to pass through from the validated rows.
        lazily: Whether to skip the eager fleet sizing and row sampling.
    """
    keep = [*keep, *_load_id_columns(parsed)]
    validated = validate(parsed, fleet.unmeasured() if lazily else fleet, settings)
    group_keys = [*BLOCK_DAY_KEY, "turbine_id"]
    ranked = mark_latest(
        with_block(_project_for_shuffle(validated, keep)),
        group=group_keys,
        within=["timestamp"],
        recency=[*RECENCY_COLUMNS, *keep],
        competes=col("is_valid"),
        crowded=(find_skewed_keys_lazily if lazily else find_skewed_keys)(
            parsed, TURBINE_DAY_KEY
        ),
        row_count=0 if lazily else parsed.count(),
        together=BLOCK_DAY_KEY,
        packed=True,
    )
    ranked = with_parsed_readings(ranked, col("is_valid"))
    imputed = fill_nulls(
        ranked, [*group_keys, SALT_COL], IMPUTERS, among=col("is_latest")
    )

    is_invalid = ~col("is_valid")
    is_not_latest = ~col("is_latest")
    is_reject = is_not_latest | ~is_complete()
    missing_reading_rules = [
        Rule(code, isnull(reading)) for reading, code in MISSING_READING_CODES.items()
    ]
    error_codes = (
        when(is_invalid, col("error_codes"))
        .when(is_not_latest, SUPERSEDED_CODE)
        .otherwise(failed_rule_codes(missing_reading_rules))
    )
    outcome = (
        when(is_invalid, Outcome.INVALID.value)
        .when(is_not_latest, Outcome.SUPERSEDED.value)
        .when(is_reject, Outcome.UNFILLABLE.value)
        .otherwise(Outcome.ACCEPTED.value)
    )
    raw_values = {name: col(name) for name in RAW_TEXT_COLUMNS}
    raw_values["raw_timestamp"] = coalesce(
        "raw_timestamp", col("timestamp").cast("string")
    )
    reject_raw_values = (
        when(is_reject, value).alias(name) for name, value in raw_values.items()
    )
    return imputed.select(
        *MEASUREMENT_COLUMNS,
        outcome.alias("outcome"),
        error_codes.alias("error_codes"),
        *reject_raw_values,
        *keep,
    )


def publish_ledger(
    warehouse: Warehouse, ledger: DataFrame, fleet: Fleet, settings: Settings
) -> None:
    """Overwrite the three silver tables from a materialized ledger.

    If the ledger comes from the raw table, record its loads so later ones can be merged incrementally.
    """
    warehouse.create_schemas()
    warehouse.merged_loads.clear()
    warehouse.revisions.clear()
    measurements = build_measurements(ledger, settings)
    rejects = build_rejects(ledger, settings)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.measurements.overwrite(
            measurements, by=[DATE_COLUMN], grouped=True
        ),
        lambda: warehouse.rejects.overwrite(
            rejects, by=_load_id_columns(ledger), grouped=True
        ),
        lambda: warehouse.gaps.overwrite(
            gaps_of(measurements, fleet, Span.of(measurements))
        ),
    )
    if _load_id_columns(ledger):
        warehouse.merged_loads.append(days_by_load(ledger, _REBUILD_MARKER))


def publish_gaps(warehouse: Warehouse, fleet: Fleet) -> None:
    """Rebuild only the gaps table from the keys of the published measurements."""
    measurements = warehouse.measurements.read()
    warehouse.gaps.overwrite(gaps_of(measurements, fleet, Span.of(measurements)))


def days_by_load(ledger: DataFrame, marker_id: str) -> DataFrame:
    """Return each load's dates with valid rows, plus a `marker_id` row, in a single partition."""
    load_dates = ledger.select(
        LOAD_ID_COLUMN,
        when(~Outcome.INVALID.applies, col(DATE_COLUMN)).alias(DATE_COLUMN),
    )
    marker_row = ledger.sparkSession.range(0, 1, 1, 1).select(lit(marker_id), lit(None))
    return load_dates.union(marker_row).distinct().coalesce(1)


def build_measurements(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return the accepted rows: one valid, complete row per turbine-hour."""
    accepted = ledger.filter(Outcome.ACCEPTED.applies)
    return accepted.select(*MEASUREMENT_COLUMNS, lit(settings.run_id).alias("run_id"))


def build_rejects(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return the rejected rows with their raw strings and an array of all their error codes."""
    return ledger.filter(~Outcome.ACCEPTED.applies).select(
        *RAW_TEXT_COLUMNS,
        *_IDENTITY_COLUMNS,
        *(
            value.alias(f"{reading}_original")
            for reading, value in original_readings().items()
        ),
        *READING_COLUMNS,
        split_codes(col("error_codes")).alias("validation_errors"),
        "outcome",
        DUPLICATE_COUNT_COL,
        *_ARRIVAL_COLUMNS,
        now().alias("rejected_at"),
        lit(settings.run_id).alias("run_id"),
        *_load_id_columns(ledger),
    )


def gaps_of(
    measurements: DataFrame, fleet: Fleet, span: Span | None = None
) -> DataFrame:
    """Return each registered turbine's hours with no measurement, without triggering a Spark job.

    Args:
        span: The time range to check. Defaults to the fleet's first through last measurement.
    """
    turbines = fleet.register.select("turbine_id")
    span = span or LazySpan(measurements)
    return missing_hours(measurements, turbines, "turbine_id", span).select(
        "timestamp",
        DATE_COLUMN,
        "turbine_id",
        lit(GAP_REASON).alias("missing_reason"),
        now().alias("gap_detected_at"),
    )


def select_valid_rows(validated: DataFrame) -> DataFrame:
    """Return valid rows with only the columns needed to deduplicate and build measurements."""
    return validated.filter("is_valid").select(
        *TURBINE_HOUR_KEY,
        DATE_COLUMN,
        *RECENCY_COLUMNS,
        *SOURCE_GROUP_COLUMNS,
        *READING_COLUMNS,
    )


def with_parsed_readings(df: DataFrame, is_valid: Column | bool = True) -> DataFrame:
    """Re-parse the readings from their raw strings, which are shuffled anyway as tie-breakers.

    Strings in valid rows have already passed validation and only need a cast.
    """
    raw_values = {reading: col(f"raw_{reading}") for reading in READING_COLUMNS}
    return df.withColumns(
        {
            reading: when(lit(is_valid), raw_value.try_cast("double")).otherwise(
                parse_number(raw_value)
            )
            for reading, raw_value in raw_values.items()
        }
    )


def impute_and_drop_incomplete(latest: DataFrame, *extra_keys: str) -> DataFrame:
    """Impute null readings per turbine-day and drop rows that are still incomplete.

    Args:
        latest: Deduplicated rows covering whole turbine-days.
        extra_keys: Additional grouping columns that separate independent sets of rows.
    """
    return fill_nulls(latest, [*TURBINE_DAY_KEY, *extra_keys], IMPUTERS).filter(
        is_complete()
    )


def is_complete() -> Column:
    """Return a predicate matching rows with no null readings."""
    return expr(" AND ".join(f"{reading} IS NOT NULL" for reading in READING_COLUMNS))


def original_readings() -> dict[str, Column]:
    """Return expressions that restore each reading to its value before imputation."""
    return {
        reading: when(~col(flag), col(reading))
        for reading, flag in zip(READING_COLUMNS, IMPUTED_FLAGS, strict=True)
    }


def _project_for_shuffle(validated: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Reduce shuffle size: keep readings only as strings, and the raw timestamp only if unparseable.

    Columns shared by all rows of a file are adjacent so that they compress together.
    """
    return validated.select(
        DATE_COLUMN,
        *SOURCE_GROUP_COLUMNS,
        *_ARRIVAL_COLUMNS,
        "is_valid",
        "source_file",
        *keep,
        "error_codes",
        when(isnull("timestamp"), col("raw_timestamp")).alias("raw_timestamp"),
        "raw_turbine_id",
        *TURBINE_HOUR_KEY,
        *(f"raw_{reading}" for reading in READING_COLUMNS),
    )


def _load_id_columns(df: DataFrame) -> list[str]:
    """Return `[LOAD_ID_COLUMN]` if `df` has it (rows from the raw table), else an empty list."""
    return [LOAD_ID_COLUMN] if LOAD_ID_COLUMN in df.columns else []
