"""Tests for each job's shuffle volume, which determines the disk space it needs."""

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, to_date

from gustline import Fleet, Settings, preview, publish_silver
from gustline.operators.turbine_days import TurbineDaySet
from gustline.plans.silver import build_ledger
from gustline.plans.validation import parse_and_validate
from gustline.quality import lateness
from gustline.session import TASK_ROWS
from gustline.sources.tables import Table
from gustline.streaming import anomalies, cleaning
from gustline.streaming.runner import StreamRunner, read_parquet_stream
from gustline.telemetry import DATE_COLUMN, TURBINE_HOUR_KEY
from tests.building import at, make_df, make_raw_row, make_raw_df, values
from tests.measuring import bytes_collected

RUN_SETTINGS = Settings()
TURBINES, HOURS = 40, 72
ROW_COUNT = TURBINES * HOURS
ROWS_PER_DAY = TURBINES * 24
LATE_ROW = make_raw_row(1, 0, "9", loaded=101)


@pytest.fixture
def fleet(spark):
    return Fleet.numbered(spark, TURBINES)


@pytest.fixture
def raw(spark, tmp_path):
    """Return a raw DataFrame with one valid row per turbine and hour."""
    rows = (
        make_raw_row(turbine + 1, hour)
        for turbine in range(TURBINES)
        for hour in range(HOURS)
    )
    make_raw_df(spark, *rows).coalesce(1).write.parquet(f"{tmp_path}/raw")
    return spark.read.parquet(f"{tmp_path}/raw")


@pytest.fixture
def shuffled(spark):
    """Return a function that runs an action and counts its shuffle write records."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def count_shuffled_rows(action) -> int:
        first_job_id = context.dagScheduler().numTotalJobs()
        action()
        context.listenerBus().waitUntilEmpty()
        job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
        jobs = filter(None, map(tracker.getJobInfo, job_ids))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
        executed_stages = (info for info in stage_infos if info.numCompletedTasks)
        attempts = (
            context.statusStore().lastStageAttempt(info.stageId)
            for info in executed_stages
        )
        return sum(attempt.shuffleWriteRecords() for attempt in attempts)

    return count_shuffled_rows


@pytest.fixture
def stream_twice(spark, warehouse, raw, fleet, shuffled, tmp_path):
    """Return a function that counts a stream's shuffled rows for `raw`, then for one late row."""

    def measure_shuffles(job) -> tuple[int, int]:
        def run_stream() -> None:
            stream_df = read_parquet_stream(spark, f"{tmp_path}/raw")
            job(
                warehouse,
                stream_df,
                fleet,
                StreamRunner(f"{tmp_path}/progress"),
                RUN_SETTINGS,
            )

        initial_shuffle_rows = shuffled(run_stream)
        make_raw_df(spark, LATE_ROW).write.parquet(f"{tmp_path}/raw", mode="append")
        return initial_shuffle_rows, shuffled(run_stream)

    return measure_shuffles


def test_preview_cleans_rows_once(raw, fleet, shuffled):
    tables = preview(raw, fleet, RUN_SETTINGS)
    assert ROW_COUNT <= shuffled(tables.anomalies.collect) < 2.5 * ROW_COUNT
    assert values(tables.summary, "window_start", "observed_count") == [
        (at(hour), 24) for hour in range(0, HOURS, 24) for _ in range(TURBINES)
    ]


def test_late_row_raises_alert_without_shuffling_entire_day(warehouse, stream_twice):
    _, late_shuffle_rows = stream_twice(anomalies.raise_early_alerts)
    assert late_shuffle_rows < ROWS_PER_DAY / 2
    alerts_df = anomalies.alerts_table(warehouse).read()
    assert values(alerts_df, "turbine_id", "batch_no", "event") == [(1, 1, "confirmed")]


def test_turbine_day_set_has_no_id_collisions(spark, either_route):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    rows = [(turbine_id, at(hour).date()) for turbine_id in ids for hour in (0, 24, 48)]
    null_key_rows = [(None, at(0).date()), (1, None)]
    schema = "turbine_id long, measurement_date date"
    turbine_days = TurbineDaySet(make_df(spark, schema, rows[::2] * 2 + null_key_rows))
    matched_df, unmatched_df = turbine_days.split(
        make_df(spark, schema, rows + null_key_rows)
    )
    assert values(matched_df) == rows[::2]
    assert values(unmatched_df) == values(
        make_df(spark, schema, rows[1::2] + null_key_rows)
    )


def test_publish_silver_shuffles_once(warehouse, raw, fleet, shuffled):
    assert (
        shuffled(lambda: publish_silver(warehouse, raw, fleet, RUN_SETTINGS))
        < 1.25 * ROW_COUNT
    )
    measurements_df = warehouse.measurements.read()
    assert measurements_df.count() == ROW_COUNT
    assert len(measurements_df.inputFiles()) == HOURS / 24


def test_cleaning_partition_count_scales_with_row_count(spark, raw, fleet, set_conf):
    set_conf({TASK_ROWS.key: str(HOURS)})
    num_partitions = build_ledger(raw, fleet, RUN_SETTINGS).rdd.getNumPartitions()
    assert num_partitions == max(TURBINES, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("grouped", [True, False])
def test_upsert_does_not_collect_keys_to_driver(spark, warehouse, tmp_path, grouped):
    row_count = 2000 * 24
    table = warehouse.measurements
    spark.range(0, row_count, 1, 1).select(
        expr("id div 24").alias("turbine_id"),
        timestamp_seconds(col("id") % 24 * 3600).alias("timestamp"),
    ).withColumn(DATE_COLUMN, to_date("timestamp")).write.parquet(f"{tmp_path}/hours")
    hours_df = spark.read.parquet(f"{tmp_path}/hours")
    table.upsert(hours_df.withColumn("edition", lit(1)), TURBINE_HOUR_KEY)
    updates_df = hours_df.filter("turbine_id > 0").withColumn("edition", lit(2))

    result_bytes = bytes_collected(
        spark, lambda: table.upsert(updates_df, TURBINE_HOUR_KEY, grouped=grouped)
    )
    assert result_bytes < row_count / 2
    assert values(table.read().groupBy("edition").count()) == [
        (1, 24),
        (2, row_count - 24),
    ]


def test_failed_run_and_retry_shuffle_once_each(
    warehouse, raw, fleet, shuffled, monkeypatch
):
    original_write = Table._write

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("a failure made up for the test")

    def fail_and_retry() -> None:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(Table, "_write", write_then_fail)
            publish_silver(warehouse, raw, fleet, RUN_SETTINGS)
        publish_silver(warehouse, raw, fleet, RUN_SETTINGS)

    assert shuffled(fail_and_retry) < 2.5 * ROW_COUNT
    assert warehouse.measurements.read().count() == ROW_COUNT


def test_days_without_null_readings_are_averaged_without_extra_shuffle(
    warehouse, stream_twice
):
    initial_shuffle_rows, _ = stream_twice(anomalies.maintain_anomalies)
    assert initial_shuffle_rows < 1.25 * ROW_COUNT
    counts = values(anomalies.live_anomalies_table(warehouse).read(), "observed_count")
    assert counts == [24] * (ROW_COUNT // 24)


def test_batch_shuffles_only_new_rows_and_matching_stored_rows(warehouse, stream_twice):
    initial_shuffle_rows, late_shuffle_rows = stream_twice(
        cleaning.upsert_latest_readings
    )
    assert initial_shuffle_rows < 1.25 * ROW_COUNT
    assert late_shuffle_rows < ROWS_PER_DAY / 4
    latest_df = cleaning.latest_readings_table(warehouse).read()
    assert values(latest_df, "power_output", "duplicate_count") == [(1.5, 1)] * (
        ROW_COUNT - 1
    ) + [(9, 2)]


def test_find_restatements_shuffles_once(raw, fleet, shuffled):
    validated_df = parse_and_validate(raw, fleet, RUN_SETTINGS)
    assert (
        shuffled(
            lambda: lateness.find_restatements(validated_df, RUN_SETTINGS).collect()
        )
        < 1.25 * ROW_COUNT
    )


def test_build_reading_history_shuffles_once(raw, fleet, shuffled):
    validated_df = parse_and_validate(raw, fleet, RUN_SETTINGS)
    assert (
        shuffled(lambda: lateness.build_reading_history(validated_df).collect())
        < 1.25 * ROW_COUNT
    )


def test_measure_settlement_shuffles_once(raw, fleet, shuffled):
    validated_df = parse_and_validate(raw, fleet, RUN_SETTINGS)
    assert (
        shuffled(lambda: lateness.measure_settlement(validated_df).collect())
        < 1.25 * ROW_COUNT
    )
