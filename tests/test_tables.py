"""Tests for idempotent table writes and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from gustline import Warehouse
from gustline.sources import scratch, staging
from gustline.sources.scratch import (
    RollingCheckpoint,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from gustline.telemetry import DATE_COLUMN
from tests.building import at, make_df, values

MONDAY, TUESDAY, WEDNESDAY = (at(24 * day).date() for day in range(3))
DATED_SCHEMA = "key int, value string, measurement_date date"


@pytest.fixture
def table(warehouse):
    return warehouse.table(warehouse.silver, "example")


def test_reading_missing_table_raises(table):
    with pytest.raises(LookupError, match="example"):
        table.read()


def test_overwrite_replaces_rows_schema_and_partitioning(spark, table):
    table.overwrite(make_df(spark, DATED_SCHEMA, [(1, "a", MONDAY)]), by=[DATE_COLUMN])
    table.overwrite(make_df(spark, "value double", [(0.5,)]))
    assert [row.asDict() for row in table.read().collect()] == [{"value": 0.5}]


def test_overwrite_rejects_directory_with_unrelated_files(spark, table):
    unrelated_file = Path(urlparse(table.location).path, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not a table")
    with pytest.raises(FileExistsError):
        table.overwrite(spark.range(1))
    assert unrelated_file.exists()


def test_relative_root_resolves_against_working_directory(spark):
    location = Warehouse(spark, "tables").gaps.location
    assert urlparse(location).path == str(Path.cwd() / "tables/silver/gaps")


def test_load_evolves_schema_and_overwrites_only_its_partition(spark, table):
    table.put_load(make_df(spark, "a string, b string", [("a1", "b1")]), "load", 1)
    first_load_files = set(table.read().inputFiles())
    for attempt in ("failed", "c2"):
        table.put_load(
            make_df(spark, "c string, a string", [(attempt, "a2")]), "load", 2
        )

    assert values(table.read(), "a", "b", "c") == [
        ("a1", "b1", None),
        ("a2", None, "c2"),
    ]
    assert first_load_files < set(table.read().inputFiles())
    assert table.partition_values() == ["1", "2"]


@pytest.mark.parametrize("load", ["007", "2024-09-02", "a/b", ""])
def test_rejects_load_names_unsafe_as_string_partition_values(spark, table, load):
    with pytest.raises(ValueError, match="must be a letter"):
        table.put_load(spark.range(1), "load", load)


def test_upsert_rewrites_only_affected_partitions_and_can_empty_one(spark, table):
    table.upsert(
        make_df(spark, DATED_SCHEMA, [(1, "a", MONDAY), (2, "b", TUESDAY)]), ["key"]
    )
    table.upsert(
        make_df(spark, DATED_SCHEMA, [(3, "c", WEDNESDAY), (4, "d", WEDNESDAY)]),
        ["key"],
    )
    unaffected_files = table.read_days([MONDAY]).inputFiles()

    changes_df = make_df(
        spark, DATED_SCHEMA, [(2, None, TUESDAY), (3, "new", WEDNESDAY)]
    )
    table.upsert(changes_df, ["key"], delete_if=isnull("value"))
    assert values(table.read(), "key", "value") == [(1, "a"), (3, "new"), (4, "d")]
    assert table.read_days([MONDAY]).inputFiles() == unaffected_files


@pytest.mark.parametrize("write", ["overwrite", "replace_parts"])
def test_failed_write_preserves_existing_rows(spark, table, write):
    table.overwrite(
        make_df(spark, DATED_SCHEMA, [(1, "old", MONDAY)]), by=[DATE_COLUMN]
    )
    failing_expr = when(col("id") < 99, "new").otherwise(
        raise_error("made up for the test")
    )
    df = spark.range(0, 100, 1, 4).select(
        col("id").cast("int"), failing_expr, lit(MONDAY)
    )
    with pytest.raises(PySparkException, match="made up"):
        getattr(table, write)(df.toDF("key", "value", DATE_COLUMN))

    assert values(spark.newSession().table(table.name)) == [(1, "old", MONDAY)]
    spark.sql(f"DROP TABLE {table.name}")
    assert values(table.read()) == [(1, "old", MONDAY)]


@pytest.mark.parametrize("moves_done", [1, 2])
def test_next_write_completes_interrupted_swap(spark, table, monkeypatch, moves_done):
    table.upsert(
        make_df(spark, DATED_SCHEMA, [(1, "a", MONDAY), (2, "b", TUESDAY)]), ["key"]
    )
    original_move, moves = staging.move, []

    def move_until_crash(*args):
        if len(moves) == moves_done:
            raise OSError("a crash made up for the test")
        moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(staging, "move", move_until_crash)
        table.upsert(
            make_df(spark, DATED_SCHEMA, [(3, "c", MONDAY), (4, "d", TUESDAY)]), ["key"]
        )
    with pytest.raises(LookupError, match="being swapped"):
        table.read()
    table.upsert(make_df(spark, DATED_SCHEMA, [(5, "e", WEDNESDAY)]), ["key"])
    assert values(table.read(), "value") == list("abcde")


def test_partition_overwrite_rejects_schema_mismatch(spark, table):
    df = make_df(spark, DATED_SCHEMA, [(1, "a", MONDAY)])
    table.overwrite(df, by=[DATE_COLUMN])
    with pytest.raises(ValueError, match="differ in key, turbine_id, turbine_range"):
        table.replace_parts(df.withColumnRenamed("key", "turbine_id"))


def test_replaced_files_are_deleted_only_if_written_by_current_run(
    spark, table, monkeypatch
):
    table.overwrite(spark.range(1))
    monkeypatch.setattr(staging, "_OWN_FOLDERS", set())
    for row_count in (2, 3):
        table.overwrite(spark.range(row_count))
    (backup_dir,) = Path(urlparse(table.location).path).parent.glob(
        "_replaced/example/*/files"
    )
    assert spark.read.parquet(str(backup_dir)).count() == 1


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, table):
    table.put_load(make_df(spark, "a string", [("a1",)]), "load", 1)
    table.put_load(make_df(spark, "b string", [("b2",)]), "load", 2)
    spark.sql(f"DROP TABLE {table.name}")
    table.put_load(make_df(spark, "a string", [("a3",)]), "load", 3)
    rows = values(table.read(), "load", "a", "b")
    assert rows == [(1, "a1", None), (2, None, "b2"), (3, "a3", None)]


def test_empty_partitioned_table_is_recovered_after_catalog_entry_is_dropped(
    spark, table
):
    table.overwrite(make_df(spark, DATED_SCHEMA, []), by=[DATE_COLUMN])
    spark.sql(f"DROP TABLE {table.name}")
    assert table.read().columns == ["key", "value", "measurement_date"]
    table.upsert(make_df(spark, DATED_SCHEMA, [(1, "a", MONDAY)]), ["key"])
    assert values(table.read()) == [(1, "a", MONDAY)]


def test_cleared_table_is_recovered_after_catalog_entry_is_dropped(spark, table):
    table.put_load(spark.range(3), "load_id", "first")
    table.clear()
    spark.sql(f"DROP TABLE {table.name}")
    assert table.read().isEmpty()
    table.put_load(spark.range(1), "load_id", "second")
    assert values(table.read()) == [(0, "second")]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        inner_dir = Path(urlparse(create_scratch_folder(spark)).path)
        assert inner_dir.is_dir()
        assert inner_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        raise ZeroDivisionError
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    (first_dir,) = {Path(urlparse(path).path).parent for path in first_df.inputFiles()}
    assert checkpoint.store(first_df.filter("id > 0")).count() == 2
    assert not first_dir.exists()


def test_scratch_warehouse_drops_schemas_on_scope_exit(spark):
    with scratch_scope():
        warehouse = Warehouse.scratch(spark)
        warehouse.create_schemas()
        warehouse.gaps.overwrite(spark.range(1))
    assert not spark.catalog.databaseExists(warehouse.silver)


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
