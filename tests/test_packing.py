"""Raw lines cross a shuffle packed. The malformed values are made up for the tests."""

from itertools import product
from random import Random

import pytest

from gustline import Fleet, Settings, publish_silver
from gustline.operators.crowding import repartition_by_keys
from gustline.plans.validation import parse_and_validate, parse_raw
from gustline.quality.lateness import measure_settlement
from gustline.streaming.cleaning import upsert_latest_readings, latest_readings_table
from gustline.streaming.runner import StreamRunner, read_parquet_stream
from gustline.telemetry import (
    TURBINE_DAY_HOUR_KEY,
    DATE_COLUMN,
    RAW_TEXT_COLUMNS,
    READING_COLUMNS,
    TURBINE_DAY_KEY,
)
from tests.building import make_raw_row, make_raw_df, values
from tests.measuring import bytes_shuffled

RUN_SETTINGS = Settings()
TURBINES, HOURS = 200, 72
ROW_COUNT = TURBINES * HOURS
# An unpacked row takes at least 27 bytes.
PACKED_BYTES = 20


@pytest.fixture
def fleet(spark):
    return Fleet.numbered(spark, TURBINES)


@pytest.fixture
def raw(spark, tmp_path):
    """Return random readings for every turbine and hour, ordered as in the logger files."""
    uniform = Random(0).uniform
    raw_rows = (
        make_raw_row(
            first_turbine + offset,
            hour,
            f"{uniform(0, 5):.3f}",
            wind_speed=f"{uniform(0, 25):.2f}",
            wind_direction=f"{uniform(0, 359):.0f}",
        )
        for first_turbine, hour, offset in product(
            range(1, TURBINES, 5), range(HOURS), range(5)
        )
    )
    make_raw_df(spark, *raw_rows).coalesce(1).write.parquet(f"{tmp_path}/raw")
    return spark.read.parquet(f"{tmp_path}/raw")


@pytest.mark.parametrize("keys", [[DATE_COLUMN], TURBINE_DAY_KEY])
def test_packed_repartition_is_lossless(spark, keys):
    texts = [
        None,
        "",
        " ",
        "0",
        "007.50",
        ".",
        "-1",
        "1,5",
        "A",
        "B",
        "1b2",
        "1\n",
        "NaN",
        "٣",
    ]
    long_texts = [char * length for char in "09." for length in range(6, 36)]
    ids = [
        None,
        "",
        "x",
        "0",
        "-7",
        "+7",
        "07",
        " 7",
        *map(str, (2**58 - 1, 2**58, -(2**63))),
    ]
    timestamps = [
        None,
        "never",
        "1969-12-31 23:00:00",
        "0001-01-01 05:00:00",
        "2024-09-02 23:00:01",
    ]
    readings = [
        *product(texts, repeat=3),
        *product(long_texts, ["", "1"], [None, "2.5"]),
    ]
    raw_rows = [
        make_raw_row(1, 0) | dict(zip(READING_COLUMNS, reading, strict=True))
        for reading in readings
    ]
    raw_rows += [
        make_raw_row(1, 0, turbine_id=raw_id, timestamp=timestamp)
        for raw_id, timestamp in product(ids, timestamps)
    ]
    parsed_df = parse_raw(make_raw_df(spark, *raw_rows), RUN_SETTINGS).select(
        *TURBINE_DAY_HOUR_KEY, *RAW_TEXT_COLUMNS
    )

    def collect_as_strings(df):
        return values(
            df.withColumns(
                {name: df[name].cast("string") for name in TURBINE_DAY_HOUR_KEY}
            )
        )

    repartitioned_df = repartition_by_keys(parsed_df, keys, packed=True)
    assert repartitioned_df.dtypes == parsed_df.dtypes
    assert collect_as_strings(repartitioned_df) == collect_as_strings(parsed_df)


def test_cleaning_shuffles_packed_rows(spark, warehouse, raw, fleet):
    shuffle_bytes = bytes_shuffled(
        spark, lambda: publish_silver(warehouse, raw, fleet, RUN_SETTINGS)
    )
    assert shuffle_bytes < PACKED_BYTES * ROW_COUNT
    assert warehouse.measurements.read().count() == ROW_COUNT


def test_streaming_upsert_shuffles_packed_rows(spark, warehouse, raw, fleet, tmp_path):
    stream_df = read_parquet_stream(spark, f"{tmp_path}/raw")
    runner = StreamRunner(f"{tmp_path}/progress")

    def run_upsert() -> None:
        upsert_latest_readings(warehouse, stream_df, fleet, runner, RUN_SETTINGS)

    assert bytes_shuffled(spark, run_upsert) < PACKED_BYTES * ROW_COUNT
    latest_df = latest_readings_table(warehouse).read()
    assert values(latest_df, "raw_power_output") == values(raw, "power_output")


def test_daily_settlement_shuffles_packed_rows(spark, raw, fleet):
    settlement_df = measure_settlement(
        parse_and_validate(raw, fleet, RUN_SETTINGS), waits=[28]
    )
    assert bytes_shuffled(spark, settlement_df.collect) < PACKED_BYTES * ROW_COUNT
    assert values(settlement_df, "settled_hours") == [0, 0, TURBINES * 24]
