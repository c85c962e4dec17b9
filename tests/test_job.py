"""End-to-end tests of the job through the Python API and the CLI."""

from uuid import uuid4

import pytest

from gustline import Fleet, Settings, TaskFailed, run_job
from gustline.cli import dataset_queries, main
from gustline.plans.gold import ROW_COUNT_COLUMNS, read_report
from gustline.sources.tables import Table
from tests.building import (
    HEADER,
    at,
    write_landing_file,
    make_raw_row,
    make_raw_df,
    make_reading,
    make_readings_df,
    values,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def landing(spark, tmp_path):
    lines = (
        f"{at(0)},1,7,90,1.0",
        f"{at(1)},1,7,90,",
        f"{at(0)},2,7,90,3.0",
        f"{at(1)},2,7,90,99",
    )
    write_landing_file(tmp_path / "landing", "data_group_1.csv", HEADER, *lines)
    return tmp_path / "landing"


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command with an empty catalog, simulating a new process."""
    prefix = f"cli_{uuid4().hex}"
    schemas = {layer: f"{prefix}_{layer}" for layer in ("bronze", "silver", "gold")}

    def run(command_line: str, layer: str, table: str):
        for schema in schemas.values():
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
            spark.sql(f"CREATE SCHEMA {schema}")
        schema_args = (
            f"--{layer_name}-schema={schema}" for layer_name, schema in schemas.items()
        )
        main([*command_line.split(), f"--warehouse={tmp_path}/tables", *schema_args])
        return spark.read.parquet(f"{tmp_path}/tables/{schemas[layer]}/{table}")

    return run


def test_job_stops_on_task_failure_and_completes_on_restart(
    spark, warehouse, landing, tmp_path, monkeypatch
):
    job_args = (
        warehouse,
        str(landing),
        str(tmp_path / "progress"),
        Fleet.numbered(spark, 3),
        Settings(),
    )
    original_overwrite = Table.overwrite

    def fail_on_rejects(table, *args, **options):
        if table == warehouse.rejects:
            raise OSError("a failure made up for the test")
        original_overwrite(table, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(TaskFailed) as exc_info:
        patch.setattr(Table, "overwrite", fail_on_rejects)
        run_job(*job_args)
    assert str(exc_info.value) == "task clean failed; skipped: report"
    assert warehouse.measurements.exists()
    assert not warehouse.power_summary.exists()

    run_job(*job_args)
    assert values(
        read_report(warehouse), "turbine_id", *ROW_COUNT_COLUMNS, "evaluation_status"
    ) == [
        (1, 2, 0, 0, 0, "evaluated"),
        (2, 1, 1, 0, 1, "evaluated"),
        (3, 0, 0, 0, 2, "missing_measurements"),
    ]


def test_incremental_report_matches_full_run(spark, warehouse, landing, tmp_path):
    def run(**options):
        paths = str(landing), str(tmp_path / "progress")
        run_job(warehouse, *paths, Fleet.numbered(spark, 3), Settings(), **options)
        return read_report(warehouse).drop("created_at").toArrow()

    write_landing_file(landing, "old/data_group_1.csv", HEADER, f"{at(-20)},1,7,90,2")
    run(incremental=True)
    old_day_files = warehouse.measurements.read_days([at(-20).date()]).inputFiles()

    lines = (
        f"{at(0)},1,7,90,4.0",
        f"{at(0)},2,7,90,",
        f"{at(30)},3,7,90,1",
        f"{at(30)},9,7,90,1",
    )
    write_landing_file(landing, "data_group_1.csv", HEADER, *lines, modified=40)
    incremental_report = run(incremental=True)
    assert (
        warehouse.measurements.read_days([at(-20).date()]).inputFiles() == old_day_files
    )
    assert_same_rows(incremental_report, run())


def test_tasks_share_state_only_through_files(spark, command, landing, tmp_path):
    ingest_command = f"ingest --landing={landing} --checkpoint={tmp_path}/progress"
    assert command(ingest_command, "bronze", "turbine_raw").count() == 4
    assert command("compact", "bronze", "turbine_raw_compacted").count() == 4
    assert command("clean --turbines=2", "silver", "gaps").count() == 1

    make_raw_df(spark, make_raw_row(2, 1, "5")).write.parquet(f"{tmp_path}/card")
    merge_command = f"merge --rows={tmp_path}/card --load-id=card --turbines=2"
    assert command(merge_command, "silver", "gaps").isEmpty()
    summary_df = command("report --window-hours=2", "gold", "power_summary")
    assert values(summary_df, "avg_power_output_mw", "completeness_pct") == [
        (1, 100),
        (4, 100),
    ]


def test_cli_stream_resumes_from_checkpoint(spark, command, tmp_path):
    stream_command = (
        f"stream summary --rows={tmp_path}/inbox --checkpoint={tmp_path}/progress"
    )
    for hour in (1, 2):
        make_readings_df(spark, make_reading(1, hour)).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        summary_df = command(stream_command, "gold", "live_power_summary")
        assert values(summary_df, "observed_count") == [hour]


@pytest.mark.parametrize(
    ("words", "layer", "table"),
    [
        ("stream validate --turbines=1", "silver", "accepted"),
        ("stream latest --turbines=1", "silver", "latest_readings"),
        (
            "stream anomalies --turbines=1 --window-hours=6",
            "gold",
            "live_power_anomalies",
        ),
        ("stream alerts --turbines=1 --sigma=3", "gold", "live_power_anomalies"),
        ("stream sessions", "gold", "reporting_sessions"),
        ("stream status --turbines=1", "gold", "turbine_status"),
        ("refresh --load-no=1", "gold", "daily_power"),
    ],
)
def test_cli_command_populates_target_table(
    spark, command, tmp_path, words, layer, table
):
    # Typed values can also be read as strings, so this row works as both a raw row and a reading.
    input_df = make_readings_df(
        spark, make_reading(1, 0, wind_speed=7.0, wind_direction=90.0)
    )
    input_df.selectExpr("*", "'data_group_1.csv' AS source_file").write.parquet(
        f"{tmp_path}/inbox"
    )
    checkpoint_arg = (
        f"--checkpoint={tmp_path}/progress" if words.startswith("stream") else ""
    )
    assert (
        command(
            f"{words} --rows={tmp_path}/inbox {checkpoint_arg}", layer, table
        ).count()
        == 1
    )


def test_cli_writes_query_result(spark, awkward_dir, tmp_path):
    main(["query", "wind_rose", f"--data={awkward_dir}", f"--output={tmp_path}/rose"])
    assert set(values(spark.read.parquet(f"{tmp_path}/rose"), "sector")) == set(
        range(16)
    )


def test_cli_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(dataset_queries())
    assert all(description.endswith(".") for description in descriptions.values())
