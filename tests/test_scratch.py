"""Tests for materializing intermediate results."""

import pytest
from pyspark.sql.functions import assert_true, col

from gustline.sources.scratch import materialize_partitioned, write_once
from tests.building import make_df, values


@pytest.mark.parametrize("rows", [[], [("a", 1), ("a", 2), ("b", 3)]])
def test_materialize_partitioned_preserves_rows(spark, rows):
    assert (
        values(
            materialize_partitioned(make_df(spark, "kind string, n int", rows), "kind")
        )
        == rows
    )


def test_materialize_partitioned_enables_partition_pruning(spark):
    materialized_df = materialize_partitioned(
        make_df(spark, "kind string, n int", [("a", 1), ("b", 2)]), "kind"
    )
    plan = (
        materialized_df.filter("kind = 'a'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(kind" in plan


def test_write_once_rebuilds_after_failure_and_reuses_completed_output(spark, tmp_path):
    path = str(tmp_path / "result")
    failing_df = spark.range(8).filter(assert_true(col("id") < 7, "half way").isNull())
    with pytest.raises(Exception, match="half way"):
        write_once(spark, path, lambda: failing_df)
    assert [entry.name for entry in tmp_path.rglob("*")] == ["_staging"]
    assert values(write_once(spark, path, lambda: spark.range(2))) == [0, 1]
    assert values(write_once(spark, path, lambda: failing_df)) == [0, 1]


def test_write_once_rejects_unrelated_folder_without_overwriting_it(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_once(spark, str(tmp_path), lambda: spark.range(2))
    assert (tmp_path / "notes.txt").read_text() == "mine"
