"""Turbine telemetry constants: column names, keys, valid ranges, file naming and reject codes."""

READING_COLUMNS = ("wind_speed", "wind_direction", "power_output")

# The columns of a logger's CSV file, in their usual order. They are loaded as strings.
TEXT_FIELDS = ("timestamp", "turbine_id", *READING_COLUMNS)
RAW_TEXT_COLUMNS = tuple(f"raw_{field}" for field in TEXT_FIELDS)
RESCUED_COLUMN = "_rescued_data"
LINEAGE_COLUMNS = ("source_file", "source_file_modified_at", "ingestion_timestamp")
IMPUTED_FLAGS = tuple(f"{column}_was_imputed" for column in READING_COLUMNS)

DATE_COLUMN = "measurement_date"
LOAD_ID_COLUMN = "load_id"
AVG_POWER_COLUMN = "avg_power_output_mw"

TURBINE_HOUR_KEY = ["turbine_id", "timestamp"]
TURBINE_DAY_KEY = ["turbine_id", DATE_COLUMN]
TURBINE_DAY_HOUR_KEY = [*TURBINE_DAY_KEY, "timestamp"]
TURBINE_WINDOW_KEY = ["window_start", "window_end", "turbine_id"]

# Inclusive (min, max) bounds on plausible values, in m/s, degrees and MW respectively.
VALID_RANGES = {
    "wind_speed": (0.0, 60.0),
    "wind_direction": (0.0, 359.0),
    "power_output": (0.0, 10.0),
}

# Each file name ends with the number of the turbine group it covers.
GROUP_FILE_PREFIX = "data_group_"
GROUP_FILE_SUFFIX = ".csv"

# Reason codes for rows that pass validation but yield no measurement, and for missing hours.
SUPERSEDED_CODE = "duplicate_turbine_hour"
MISSING_READING_CODES = {column: f"missing_{column}" for column in READING_COLUMNS}
GAP_REASON = "no_measurement_for_expected_turbine_hour"

UNKNOWN_MODEL = "(unknown)"
