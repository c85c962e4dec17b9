"""Tests for the reporting job: window summaries and anomaly flags."""

import statistics
from datetime import datetime, timedelta

import pytest

from gustline import (
    Fleet,
    Settings,
    flag_anomalies,
    publish_gold,
    read_silver,
    summarise,
)
from gustline.plans.gold import ROW_COUNT_COLUMNS, read_report
from gustline.plans.queries import build_summarised_warehouse
from gustline.quality.reconciliation import reconcile_layers
from tests.building import (
    at,
    make_df,
    make_raw_row,
    make_raw_df,
    make_reading,
    make_readings_df,
    values,
)

HOUR_SCHEMA = "turbine_id int, timestamp timestamp"
REJECT_SCHEMA = f"{HOUR_SCHEMA}, validation_errors array<string>"


def collect_anomaly_results(
    spark, *averages: float | None, sigma: float = 2
) -> list[tuple]:
    summary_df = make_df(
        spark,
        "window_start timestamp, window_end timestamp, turbine_id int, avg_power_output_mw double",
        [(at(0), at(24), turbine, average) for turbine, average in enumerate(averages)],
    )
    flags_df = flag_anomalies(summary_df, Settings(sigma=sigma))
    rows = values(flags_df, "turbine_id", "evaluation_status", "is_anomaly", "z_score")
    return [row[1:] for row in rows]


def test_window_summary_includes_statistics_and_all_row_counts(spark):
    measurements_df = make_readings_df(
        spark,
        make_reading(1, 0, 1.0),
        make_reading(1, 9, 2.0),
        make_reading(1, 23, 6.0),
    )
    rejected_rows = [
        *[(1, at(9), ["duplicate_turbine_hour"])] * 4,
        *((1, at(9.5), ["timestamp_not_on_hour"]), (1, at(10), None)),
        *((None, at(9), ["invalid_turbine_id"]), (1, None, ["invalid_timestamp"])),
    ]
    gaps_df = make_df(spark, HOUR_SCHEMA, [(1, at(10))])
    summary_df = summarise(
        measurements_df,
        make_df(spark, REJECT_SCHEMA, rejected_rows),
        gaps_df,
        settings=Settings(),
    )
    expected_stddev = pytest.approx(statistics.stdev([1, 2, 6]))
    assert values(summary_df) == [
        (at(0), at(24), 1, 24, 3, 2, 4, 1, 12.5, 1, 6, 3, expected_stddev)
    ]


def test_gaps_and_rejects_without_error_codes_produce_null_statistics(spark):
    rejects_df = make_df(spark, HOUR_SCHEMA, [(99, at(3))] * 2)
    gaps_df = make_df(spark, HOUR_SCHEMA, [(1, at(3))])
    summary_df = summarise(
        make_readings_df(spark), rejects_df, gaps_df, settings=Settings()
    )
    rows = values(
        summary_df,
        "turbine_id",
        *ROW_COUNT_COLUMNS,
        "completeness_pct",
        "avg_power_output_mw",
    )
    assert rows == [(1, 0, 0, 0, 1, 0, None), (99, 0, 2, 0, 0, 0, None)]


def test_windows_of_any_length_are_aligned_to_the_epoch(spark):
    measurements_df = make_readings_df(
        spark, *(make_reading(1, hour) for hour in range(30))
    )
    summary_rows = summarise(
        measurements_df, settings=Settings(window_hours=7)
    ).collect()
    assert sum(row.observed_count for row in summary_rows) == 30
    for row in summary_rows:
        assert not (row.window_start - datetime(1970, 1, 1)) % timedelta(hours=7)
        assert row.completeness_pct == round(
            100 * row.observed_count / row.expected_count, 2
        )


def test_only_outlier_turbine_is_flagged(spark):
    averages = [2.4, 2.6, 2.5, 2.7, 2.3, 2.5, 2.6, 2.4, 0.1]
    mean = statistics.mean(averages)
    stddev = statistics.stdev(averages)
    assert collect_anomaly_results(spark, *averages, None) == [
        *(
            ("evaluated", average < 1, round((average - mean) / stddev, 6))
            for average in averages
        ),
        ("missing_measurements", False, None),
    ]


def test_average_exactly_at_threshold_is_not_flagged(spark):
    assert collect_anomaly_results(spark, 1, 2, 3, sigma=1) == [
        ("evaluated", False, z) for z in (-1, 0, 1)
    ]


@pytest.mark.parametrize("count", [1, 7])
def test_identical_averages_report_insufficient_variance(spark, count):
    assert (
        collect_anomaly_results(spark, *[0.1] * count)
        == [("insufficient_variance", False, None)] * count
    )


def test_rerun_overwrites_both_gold_tables(spark, warehouse):
    measurements_df = make_readings_df(spark, make_reading(1, 0), make_reading(1, 13))
    publish_gold(warehouse, measurements_df, None, None, Settings(window_hours=12))
    publish_gold(warehouse, measurements_df, None, None, Settings())
    assert values(read_report(warehouse), "window_end", "observed_count") == [
        (at(24), 2)
    ]
    for table in (warehouse.power_summary, warehouse.power_anomalies):
        assert [row.created_at > at(24) for row in table.read().collect()] == [True]


def test_reconciliation_detects_row_count_mismatches(spark):
    raw_df = make_raw_df(
        spark, make_raw_row(1, 0), make_raw_row(1, 1, "bad"), make_raw_row(1, 2)
    )
    warehouse = build_summarised_warehouse(raw_df, Fleet.numbered(spark, 1))
    silver = read_silver(warehouse)
    summary_df = warehouse.power_summary.read()
    for name, df in silver._asdict().items():
        duplicated_silver = silver._replace(**{name: df.union(df)})
        assert values(
            reconcile_layers(raw_df, duplicated_silver, summary_df), "is_balanced"
        ) == [False]
    assert values(
        reconcile_layers(raw_df.limit(2), silver, summary_df), "is_balanced"
    ) == [False]
