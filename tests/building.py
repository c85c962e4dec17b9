"""Helpers for building small test inputs."""

import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.session import BROADCAST_BYTES, HOT_KEY_ROWS, MATRIX_CELLS
from gustline.sources.tables import Table

# These settings force every operator onto its code path for very large, skewed tables.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES.key: "-1",
    HOT_KEY_ROWS.key: "20",
    MATRIX_CELLS.key: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
RAW_SCHEMA = (
    "timestamp string, turbine_id string, wind_speed string, wind_direction string,"
    " power_output string, _rescued_data string, source_file string,"
    " source_file_modified_at timestamp, ingestion_timestamp timestamp, run_id string"
)
READING_SCHEMA = (
    "turbine_id bigint, timestamp timestamp, wind_speed double, wind_direction double,"
    " power_output double"
)
REGISTER_SCHEMA = (
    "turbine_id bigint, farm_id bigint, model string, rated_power_mw double"
)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after the base time, Monday 2024-09-02 00:00."""
    return datetime(2024, 9, 2) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_raw_row(
    turbine: int,
    hour: float,
    power: str | None = "1.5",
    *,
    loaded: float = 100,
    **others,
):
    """Build a raw row with valid defaults, which `others` can override."""
    return {
        "timestamp": str(at(hour)),
        "turbine_id": str(turbine),
        "wind_speed": "8.5",
        "wind_direction": "225",
        "power_output": power,
        "source_file": f"north/data_group_{(turbine + 4) // 5}.csv",
        "ingestion_timestamp": at(loaded),
        **others,
    }


def make_raw_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return make_df(spark, RAW_SCHEMA, lines)


def make_reading(turbine: int, hour: int, power: float | None = 1.5, **others):
    """Build a typed reading."""
    return {
        "turbine_id": turbine,
        "timestamp": at(hour),
        "power_output": power,
        **others,
    }


def make_readings_df(spark: SparkSession, *readings: dict) -> DataFrame:
    return make_df(spark, READING_SCHEMA, readings)


def write_landing_file(
    landing_dir: Path, name: str, *lines: str, modified: float = 30
) -> None:
    """Write or overwrite a logger file and set its modification time to `at(modified)`."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    os.utime(path, (at(modified).timestamp(),) * 2)


def files_by_range(table: Table) -> list[set[str]]:
    """Return the table's files in each of the `turbine_range` partitions 0 and 1."""
    files = table.read().inputFiles()
    return [
        {path for path in files if f"/turbine_range={range_id}/" in path}
        for range_id in (0, 1)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted rows as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    sorted_rows = selected_df.orderBy(*selected_df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]
