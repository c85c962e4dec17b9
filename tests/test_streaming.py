"""Tests that streaming results match batch results regardless of batching, order or crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnotnull

from gustline import Fleet, Settings
from gustline.plain_sql import load_statement
from gustline.plans.gold import summarise
from gustline.streaming import anomalies, cleaning, monitoring, sessions
from gustline.streaming.runner import StreamRunner, read_parquet_stream
from gustline.telemetry import DATE_COLUMN
from tests.building import (
    at,
    files_by_range,
    make_raw_row,
    make_raw_df,
    make_reading,
    make_readings_df,
    values,
)
from tests.comparing import assert_same_rows, run_sql

RUN_SETTINGS = Settings()


class CrashingRunner(StreamRunner):
    """Runner that crashes between writing and committing a micro-batch, then restarts."""

    def run(self, stream, write_batch, mode="append"):
        def write_then_crash(batch_df, batch_no):
            write_batch(batch_df, batch_no)
            raise OSError("a crash made up for the test")

        with pytest.raises(StreamingQueryException, match="made up for the test"):
            super().run(stream, write_then_crash, mode)
        super().run(stream, write_batch, mode)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a generator function that streams one batch at a time, replaying the second."""

    def deliver_batches(*batches):
        for i, batch_df in enumerate(batches):
            batch_df.write.parquet(f"{tmp_path}/inbox", mode="append")
            runner_cls = CrashingRunner if i == 1 else StreamRunner
            yield read_parquet_stream(spark, f"{tmp_path}/inbox"), runner_cls(
                f"{tmp_path}/progress"
            )

    return deliver_batches


def split_in_half(df):
    """Split rows randomly so that source files and duplicate groups span both halves."""
    return df.randomSplit([1.0, 1.0], seed=3)


def test_routes_each_row_to_exactly_one_table(awkward, warehouse, deliver):
    for stream, runner in deliver(*split_in_half(awkward.raw)):
        cleaning.route_rows(warehouse, stream, awkward.fleet, runner, RUN_SETTINGS)

    error_codes = run_sql(load_statement("validate_readings"), awkward.folder)[
        "validation_errors"
    ].to_pylist()
    quarantined = values(
        cleaning.quarantine_table(warehouse).read(), "validation_errors"
    )
    assert sorted(map(",".join, quarantined)) == sorted(filter(None, error_codes))
    assert cleaning.accepted_table(warehouse).read().count() == error_codes.count("")


def test_upsert_keeps_latest_record_across_batches(awkward, warehouse, deliver):
    for stream, runner in deliver(*split_in_half(awkward.raw)):
        cleaning.upsert_latest_readings(
            warehouse, stream, awkward.fleet, runner, RUN_SETTINGS
        )

    expected = run_sql(load_statement("dedupe_latest"), awkward.folder)
    latest_df = cleaning.latest_readings_table(warehouse).read()
    assert_same_rows(latest_df.select(*expected.column_names), expected)


def make_hour_with_stopped_turbine(hour: int, stopped: int, loaded: int) -> list[dict]:
    return [
        make_raw_row(n, hour, "0" if n == stopped else "3", loaded=loaded)
        for n in range(1, 9)
    ]


def test_alert_is_raised_then_retracted_or_confirmed(spark, warehouse, deliver):
    batches = [
        [
            row
            for day in range(3)
            for row in make_hour_with_stopped_turbine(24 * day, day + 1, loaded=49)
        ],
        [make_raw_row(1, 0, "3", loaded=95), make_raw_row(3, 48, None, loaded=95)],
        [make_raw_row(1, 95, loaded=96)],
    ]
    for stream, runner in deliver(*(make_raw_df(spark, *rows) for rows in batches)):
        anomalies.raise_early_alerts(
            warehouse, stream, Fleet.numbered(spark, 8), runner, RUN_SETTINGS
        )

    assert values(
        anomalies.alerts_table(warehouse).read(), "turbine_id", "batch_no", "event"
    ) == [
        *((1, 0, "raised"), (1, 1, "retracted")),
        *((2, 0, "raised"), (2, 2, "confirmed")),
        *((3, 0, "raised"), (3, 1, "retracted")),
    ]
    retracted_day_df = anomalies.live_anomalies_table(warehouse).read_days(
        [at(48).date()]
    )
    assert 3 not in values(retracted_day_df, "turbine_id")


def test_future_timestamp_does_not_finalize_alerts(spark, warehouse, deliver):
    rows = *make_hour_with_stopped_turbine(0, stopped=1, loaded=1), make_raw_row(
        2, 400 * 24, loaded=1
    )
    for stream, runner in deliver(make_raw_df(spark, *rows)):
        anomalies.raise_early_alerts(
            warehouse, stream, Fleet.numbered(spark, 8), runner, RUN_SETTINGS
        )
    assert values(anomalies.alerts_table(warehouse).read(), "event") == ["raised"]


@pytest.mark.parametrize("name", ["latest", "summary", "sessions"])
def test_batch_does_not_rewrite_other_turbine_range_partitions(
    spark, warehouse, deliver, name
):
    fleet = Fleet.numbered(spark, 5000)
    table, update_table = {
        "latest": (
            cleaning.latest_readings_table(warehouse),
            lambda df, runner: cleaning.upsert_latest_readings(
                warehouse, df, fleet, runner, RUN_SETTINGS
            ),
        ),
        "summary": (
            monitoring.live_summary_table(warehouse),
            lambda df, runner: monitoring.maintain_power_summary(
                warehouse, df, runner, RUN_SETTINGS
            ),
        ),
        "sessions": (
            sessions.sessions_table(warehouse),
            lambda df, runner: sessions.maintain_reporting_sessions(
                warehouse, df, runner
            ),
        ),
    }[name]
    make_batch, make_row = (
        (make_raw_df, make_raw_row)
        if name == "latest"
        else (make_readings_df, make_reading)
    )
    file_snapshots = []
    for stream, runner in deliver(
        make_batch(spark, make_row(1, 5), make_row(5000, 5)),
        make_batch(spark, make_row(1, 4)),
    ):
        update_table(stream, runner)
        file_snapshots.append(files_by_range(table))
    (affected_before, unaffected_before), (affected_after, unaffected_after) = (
        file_snapshots
    )
    assert unaffected_after == unaffected_before != set()
    assert affected_after.isdisjoint(affected_before)


def test_live_windows_must_not_cross_midnight(warehouse):
    with pytest.raises(ValueError, match="divide 24"):
        anomalies.maintain_anomalies(
            warehouse, None, None, None, Settings(window_hours=7)
        )


def test_live_summary_matches_batch_summary(awkward, warehouse, deliver):
    for stream, runner in deliver(*split_in_half(awkward.readings)):
        monitoring.maintain_power_summary(warehouse, stream, runner, RUN_SETTINGS)

    live_df = (
        monitoring.live_summary_table(warehouse).read().drop(DATE_COLUMN, "batch_no")
    )
    expected_df = summarise(
        awkward.readings.filter(isnotnull("power_output")), settings=RUN_SETTINGS
    )
    assert_same_rows(live_df, expected_df.select(*live_df.columns))


def test_late_reading_merges_two_sessions(spark, warehouse, deliver):
    batches = [
        [
            make_reading(1, -60),
            make_reading(1, 20),
            make_reading(1, 23),
            make_reading(1, 29),
            make_reading(2, 22, None),
        ],
        [make_reading(1, 26, None), make_reading(1, 33), make_reading(2, 26)],
    ]
    table = sessions.sessions_table(warehouse)
    old_partition_files = []
    for stream, runner in deliver(
        *(make_readings_df(spark, *rows) for rows in batches)
    ):
        sessions.maintain_reporting_sessions(warehouse, stream, runner)
        old_partition_files.append(table.read_days([at(-60).date()]).inputFiles())

    assert values(table.read().drop(DATE_COLUMN, "batch_no")) == [
        (1, at(-60), at(-60), 1, 1.5),
        (1, at(20), at(29), 4, 4.5),
        (1, at(33), at(33), 1, 1.5),
        (2, at(22), at(22), 1, 0),
        (2, at(26), at(26), 1, 1.5),
    ]
    assert old_partition_files[0] == old_partition_files[1]


def test_out_of_order_reading_does_not_overwrite_newer_status(
    spark, warehouse, deliver
):
    batches = [
        [make_reading(1, 5, 2.0), make_reading(1, 6, None), make_reading(2, 9, None)],
        [make_reading(1, 1, 9.0), make_reading(7, 9)],
    ]
    for stream, runner in deliver(
        *(make_readings_df(spark, *rows) for rows in batches)
    ):
        monitoring.maintain_turbine_status(
            warehouse, stream, Fleet.numbered(spark, 3), runner
        )

    assert values(monitoring.status_table(warehouse).read()) == [
        (1, 3, at(6), 2.0, 3, "silent"),
        (2, 1, at(9), None, 0, "reporting"),
        (3, 0, None, None, None, "never_seen"),
    ]


def test_stream_with_trigger_interval_waits_for_new_rows(spark, tmp_path):
    input_dir, processed_ids = f"{tmp_path}/inbox", []

    def write_batch(batch_df, batch_no):
        processed_ids.extend(values(batch_df, "turbine_id"))
        if batch_no:
            raise OSError("a stop made up for the test")
        make_readings_df(spark, make_reading(2, 0)).write.parquet(
            input_dir, mode="append"
        )

    make_readings_df(spark, make_reading(1, 0)).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        StreamRunner(f"{tmp_path}/progress", "1 second").run(
            read_parquet_stream(spark, input_dir), write_batch
        )
    assert processed_ids == [1, 2]


@pytest.mark.parametrize("mode", ["append", "update"])
def test_batches_are_written_with_adaptive_execution(spark, deliver, mode):
    """Without adaptive query execution, a single task would write all rows for a day."""
    aqe_settings = []

    def write_batch(batch_df, _):
        batch_df.count()
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    for stream, runner in deliver(make_readings_df(spark, make_reading(1, 0))):
        counts_df = stream.groupBy("turbine_id").count()
        runner.run(stream if mode == "append" else counts_df, write_batch, mode)
    assert aqe_settings == ["true"]
