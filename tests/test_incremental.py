"""Incremental merges and refreshes produce the same results as a single full run."""

import pytest

from gustline import Fleet, Settings, publish_silver, read_silver
from gustline.plans.daily_refresh import daily_power_table, refresh_daily_power
from gustline.plans.replay import replay_rejects
from gustline.sources.tables import Table
from tests.building import (
    at,
    make_raw_row,
    make_raw_df,
    make_reading,
    make_readings_df,
    values,
)

RUN_SETTINGS = Settings(run_id="nightly")


def read_published_measurements(warehouse) -> list[tuple]:
    return values(
        warehouse.measurements.read(), "timestamp", "power_output", "duplicate_count"
    )


def test_hour_filled_only_by_replay_is_reported_as_newly_measured(spark, warehouse):
    rescued_row = make_raw_row(1, 0, "2", loaded=101, _rescued_data='{"note":"x"}')
    raw_df = make_raw_df(
        spark, make_raw_row(1, 0, None), make_raw_row(1, 1, None), rescued_row
    )
    report_df = replay_rejects(
        warehouse,
        raw_df,
        Fleet.numbered(spark, 1),
        "rescued_data_present",
        RUN_SETTINGS,
    )
    assert values(report_df, "timestamp", "was_measured", "is_measured") == [
        (at(0), False, True)
    ]


def test_replayed_rows_are_included_in_deduplication_and_imputation(spark, warehouse):
    mismatched_source = {"source_file": "data_group_7.csv", "loaded": 101}
    raw_df = make_raw_df(
        spark,
        *(make_raw_row(1, 0, "1"), make_raw_row(1, 0, "2", **mismatched_source)),
        *(
            make_raw_row(1, 30, None),
            make_raw_row(1, 31, "3", **mismatched_source),
            make_raw_row(1, 32, "bad", **mismatched_source),
        ),
    )
    report_df = replay_rejects(
        warehouse,
        raw_df,
        Fleet.numbered(spark, 1),
        "turbine_file_mismatch",
        RUN_SETTINGS,
    )
    assert values(report_df, "timestamp", "was_measured", "is_measured") == [
        (at(0), True, True),
        (at(31), False, True),
    ]
    assert read_published_measurements(warehouse) == [
        (at(0), 2, 2),
        (at(30), 3, 1),
        (at(31), 3, 1),
    ]
    assert values(warehouse.rejects.read(), "raw_power_output") == ["1", "bad"]


def test_late_reading_overwrites_only_its_date_partition(spark, warehouse):
    initial_rows = [
        make_reading(turbine, hour, float(turbine))
        for turbine in (1, 2)
        for hour in (0, 24)
    ]
    refresh_daily_power(
        warehouse, make_readings_df(spark, *initial_rows), 1, RUN_SETTINGS
    )
    table = daily_power_table(warehouse)
    other_day_files = table.read_days([at(24).date()]).inputFiles()

    late_df = make_readings_df(
        spark, make_reading(1, 1, 7.0), make_reading(1, 25, None)
    )
    for _ in range(2):
        refresh_daily_power(warehouse, late_df, 2, RUN_SETTINGS)
    columns = (
        "last_load",
        "turbine_id",
        "observed_count",
        "avg_power_output_mw",
        "z_score",
    )
    assert values(table.read(), *columns) == [
        (1, 1, 1, 1, -0.707107),
        (1, 2, 1, 2, 0.707107),
        (2, 1, 2, 4, 0.707107),
        (2, 2, 1, 2, -0.707107),
    ]
    assert table.read_days([at(24).date()]).inputFiles() == other_day_files
