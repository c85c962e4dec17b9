"""Parse raw strings into typed, validated rows without dropping rows or failing on bad values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, now, nvl, to_date, unix_seconds

from gustline.functions import parsing
from gustline.functions.clock import SECONDS_PER_HOUR
from gustline.operators.rules import (
    Rule,
    failed_rule_codes,
    split_codes,
    split_waived_rules,
)
from gustline.settings import Settings
from gustline.sources.fleet import Fleet, source_group
from gustline.telemetry import (
    GROUP_FILE_PREFIX,
    GROUP_FILE_SUFFIX,
    VALID_RANGES,
    LINEAGE_COLUMNS,
    LOAD_ID_COLUMN,
    RAW_TEXT_COLUMNS,
    READING_COLUMNS,
    RESCUED_COLUMN,
    TURBINE_HOUR_KEY,
)

FIELD_PARSERS = {
    "timestamp": parsing.parse_timestamp,
    "turbine_id": parsing.parse_integer,
    **dict.fromkeys(READING_COLUMNS, parsing.parse_number),
}

UNLISTED_CODE = "invalid_turbine_id"
MISROUTED_CODE = "turbine_file_mismatch"
RESCUED_CODE = "rescued_data_present"


def parse_raw(raw: DataFrame, settings: Settings) -> DataFrame:
    """Keep each field's raw string as `raw_<field>`, and add typed values and source groups.

    Columns missing from `raw` are treated as null, and a null ingestion timestamp defaults to the
    current time. Unknown columns are dropped, except for the raw table's `load_id`.
    """
    input_columns = set(raw.columns)

    def column_or_null(name: str, data_type: str = "string") -> Column:
        return (col(name) if name in input_columns else lit(None)).cast(data_type)

    projected = raw.select(
        *(column_or_null(field).alias(f"raw_{field}") for field in FIELD_PARSERS),
        column_or_null(RESCUED_COLUMN).alias(RESCUED_COLUMN),
        column_or_null("source_file").alias("source_file"),
        column_or_null("source_file_modified_at", "timestamp").alias(
            "source_file_modified_at"
        ),
        nvl(column_or_null("ingestion_timestamp", "timestamp"), now()).alias(
            "ingestion_timestamp"
        ),
        *input_columns & {LOAD_ID_COLUMN},
    )
    typed_columns = {
        field: parser(col(f"raw_{field}")) for field, parser in FIELD_PARSERS.items()
    }
    path = col("source_file")
    expected_group = source_group(settings.turbines_per_file)
    derived_columns = {
        "measurement_date": to_date("timestamp"),
        "source_file_name": parsing.file_name(path),
        "source_group_id": parsing.trailing_number(
            path, GROUP_FILE_PREFIX, GROUP_FILE_SUFFIX, likely=expected_group
        ),
        "expected_source_group_id": expected_group,
    }
    return projected.withColumns(typed_columns).withColumns(derived_columns)


def key_rules() -> list[Rule]:
    """Return the rules that validate the turbine-hour key. Their error codes are reported first."""
    timestamp = col("timestamp")
    return [
        Rule("invalid_timestamp", timestamp.isNull()),
        Rule("timestamp_not_on_hour", unix_seconds(timestamp) % SECONDS_PER_HOUR != 0),
        Rule(UNLISTED_CODE, ~col("is_listed")),
    ]


def content_rules() -> list[Rule]:
    """Return the non-key rules in the order their error codes are reported. These can be waived."""
    file_group = col("source_group_id")
    return [
        Rule("invalid_source_file", file_group.isNull()),
        Rule(MISROUTED_CODE, file_group != col("expected_source_group_id")),
        *(rule for reading in READING_COLUMNS for rule in _reading_rules(reading)),
        Rule(RESCUED_CODE, ~parsing.is_blank(col(RESCUED_COLUMN))),
    ]


def _reading_rules(reading: str) -> tuple[Rule, Rule]:
    """Return the format and range rules for a reading.

    Blanks pass both and are imputed later. NaN is out of range, as it sorts above every bound.
    """
    value = col(reading)
    raw_value = col(f"raw_{reading}")
    return (
        Rule(f"invalid_{reading}", value.isNull() & ~parsing.is_blank(raw_value)),
        Rule(f"{reading}_out_of_range", ~value.between(*VALID_RANGES[reading])),
    )


def validate(parsed: DataFrame, fleet: Fleet, settings: Settings) -> DataFrame:
    """Add `is_listed`, the comma-separated `error_codes` of all failed rules, and `is_valid`.

    Rules waived in `settings` don't affect validity. Their codes go to `waived_codes` instead.
    """
    enforced, waived = split_waived_rules(content_rules(), settings.waived_rules)
    with_codes = fleet.mark_listed(parsed).withColumns(
        {
            "error_codes": failed_rule_codes(key_rules() + enforced),
            "waived_codes": failed_rule_codes(waived),
        }
    )
    return with_codes.withColumn("is_valid", col("error_codes") == "")


def parse_and_validate(raw: DataFrame, fleet: Fleet, settings: Settings) -> DataFrame:
    """Parse and validate raw rows."""
    return validate(parse_raw(raw, settings), fleet, settings)


def select_invalid_rows(validated: DataFrame, settings: Settings) -> DataFrame:
    """Return the invalid rows with their raw strings, lineage and an array of error codes."""
    return validated.filter("NOT is_valid").select(
        *RAW_TEXT_COLUMNS,
        RESCUED_COLUMN,
        *TURBINE_HOUR_KEY,
        *LINEAGE_COLUMNS,
        split_codes(col("error_codes")).alias("validation_errors"),
        lit(settings.run_id).alias("run_id"),
    )
