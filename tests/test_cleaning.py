"""Tests for the cleaning job: deduplication, imputation and row count reconciliation."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, raise_error

from gustline import Cleaned, Fleet, Settings, clean, publish_silver, read_silver
from gustline.plans.silver import build_ledger
from gustline.telemetry import TURBINE_HOUR_KEY
from tests.building import LOW_THRESHOLD_CONF, at, make_raw_row, make_raw_df, values
from tests.comparing import assert_same_rows

RUN_SETTINGS = Settings(run_id="nightly")


def run_cleaning(spark, *rows: dict, num_turbines: int = 2) -> Cleaned:
    return clean(
        make_raw_df(spark, *rows), Fleet.numbered(spark, num_turbines), RUN_SETTINGS
    )


def test_duplicates_rank_by_ingestion_time_then_mtime_then_path_then_text(
    spark, either_route
):
    older_file = {"source_file_modified_at": at(50)}
    newer_file = {"source_file_modified_at": at(60)}
    west_file = {"source_file": "west/data_group_1.csv"}
    result = run_cleaning(
        spark,
        *(
            make_raw_row(1, 0, "1", loaded=101, **older_file),
            make_raw_row(1, 0, "9", **newer_file),
        ),
        *(make_raw_row(1, 1, "2", **older_file), make_raw_row(1, 1, "9", **west_file)),
        *(make_raw_row(1, 2, "3", **west_file), make_raw_row(1, 2, "9")),
        *(
            make_raw_row(1, 3, "4"),
            make_raw_row(1, 3, "4"),
            make_raw_row(1, 3, "10", turbine_id=" 001"),
        ),
    )
    deduplicated = values(
        result.measurements, "power_output", "duplicate_count", "run_id"
    )
    assert deduplicated == [
        (1, 2, "nightly"),
        (2, 2, "nightly"),
        (3, 2, "nightly"),
        (4, 3, "nightly"),
    ]
    assert (
        values(result.rejects, "validation_errors") == [["duplicate_turbine_hour"]] * 5
    )


def test_deduplication_ignores_invalid_newer_row(spark):
    result = run_cleaning(
        spark, make_raw_row(1, 0, "2"), make_raw_row(1, 0, "12", loaded=200)
    )
    assert values(result.measurements, "power_output", "duplicate_count") == [(2, 1)]
    assert values(result.rejects, "raw_power_output", "outcome") == [("12", "invalid")]


def test_imputes_from_deduplicated_rows_of_same_turbine_day(spark, either_route):
    result = run_cleaning(
        spark,
        *(
            make_raw_row(1, hour, str(hour), wind_direction=str(356 + hour))
            for hour in (1, 2)
        ),
        *(
            make_raw_row(1, hour, str(hour), wind_direction=str(hour - 1))
            for hour in (3, 4)
        ),
        make_raw_row(1, 5, " ", wind_direction=None),
        *(make_raw_row(1, 5, "9", loaded=50), make_raw_row(1, 6, "9", wind_speed="x")),
        *(make_raw_row(1, 24, "9"), make_raw_row(2, 5, "9")),
    )
    imputed_df = result.measurements.filter(
        "power_output_was_imputed OR wind_direction_was_imputed"
    )
    assert values(imputed_df, "timestamp", "power_output", "wind_direction") == [
        (at(5), 2, 0)
    ]
    assert values(imputed_df, "wind_speed", "wind_speed_was_imputed") == [(8.5, False)]


def test_failed_imputation_rejects_latest_row_without_fallback_to_older(spark):
    result = run_cleaning(
        spark,
        make_raw_row(1, 0, None, wind_speed=""),
        make_raw_row(1, 0, "3", loaded=50),
        make_raw_row(1, 1, None),
    )
    assert result.measurements.isEmpty()
    assert result.gaps.isEmpty()
    unfillable_df = result.rejects.filter("outcome = 'unfillable'")
    assert values(
        unfillable_df, "wind_speed_original", "wind_speed", "validation_errors"
    ) == [
        (None, 8.5, ["missing_power_output"]),
        (8.5, 8.5, ["missing_power_output"]),
    ]


def test_gaps_cover_measured_time_range_for_all_registered_turbines(spark):
    result = run_cleaning(
        spark,
        make_raw_row(1, 23),
        make_raw_row(1, 24, "bad"),
        make_raw_row(1, 25),
        make_raw_row(2, 90, "bad"),
    )
    assert values(result.gaps, *TURBINE_HOUR_KEY) == [
        (1, at(24)),
        *((2, at(h)) for h in (23, 24, 25)),
    ]


def test_outputs_reconcile_with_input_rows_and_expected_hours(awkward):
    measurements_df, rejects_df, gaps_df = clean(
        awkward.raw, awkward.fleet, RUN_SETTINGS
    )
    assert measurements_df.count() + rejects_df.count() == awkward.raw.count()

    turbine_hours = values(measurements_df, *TURBINE_HOUR_KEY) + values(
        gaps_df, *TURBINE_HOUR_KEY
    )
    start, end = measurements_df.agg(F.min("timestamp"), F.max("timestamp")).first()
    num_hours = (end - start).total_seconds() / 3600 + 1
    assert (
        len(turbine_hours)
        == len(set(turbine_hours))
        == num_hours * awkward.fleet.register.count()
    )


def test_result_is_independent_of_row_order_partitioning_and_task_retries(
    awkward, set_conf
):
    def fail_odd_partitions_once(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() % 2 and not task.attemptNumber():
            raise OSError("a failure made up for the test")

    expected = build_ledger(awkward.raw, awkward.fleet, RUN_SETTINGS).toArrow()
    set_conf(LOW_THRESHOLD_CONF | {"spark.sql.shuffle.partitions": "3"})
    reordered_df = awkward.raw.repartition(5, "wind_speed").sortWithinPartitions(
        desc("run_id")
    )
    flaky_df = reordered_df.mapInArrow(fail_odd_partitions_once, reordered_df.schema)
    assert_same_rows(build_ledger(flaky_df, awkward.fleet, RUN_SETTINGS), expected)


def test_rerun_overwrites_all_silver_tables(spark, warehouse):
    fleet = Fleet.numbered(spark, 2)
    publish_silver(
        warehouse,
        make_raw_df(spark, make_raw_row(1, 0), make_raw_row(2, 30), make_raw_row(9, 0)),
        fleet,
        RUN_SETTINGS,
    )
    publish_silver(
        warehouse,
        make_raw_df(spark, make_raw_row(2, 60), make_raw_row(8, 60)),
        fleet,
        RUN_SETTINGS,
    )

    measurements_df, rejects_df, gaps_df = read_silver(warehouse)
    assert values(measurements_df, *TURBINE_HOUR_KEY) == [(2, at(60))]
    assert values(rejects_df.dropna(subset="rejected_at"), *TURBINE_HOUR_KEY) == [
        (8, at(60))
    ]
    assert values(gaps_df.dropna(subset="gap_detected_at"), *TURBINE_HOUR_KEY) == [
        (1, at(60))
    ]


def test_unreadable_input_leaves_published_tables_unchanged(spark, warehouse):
    fleet = Fleet.numbered(spark, 1)
    raw_df = make_raw_df(spark, make_raw_row(1, 0))
    publish_silver(warehouse, raw_df, fleet, RUN_SETTINGS)
    failing_df = raw_df.withColumn(
        "wind_speed", raise_error("made up for the test").cast("string")
    )
    with pytest.raises(Exception, match="made up for the test"):
        publish_silver(warehouse, failing_df, fleet, RUN_SETTINGS)
    assert warehouse.measurements.read().count() == 1
