"""Tests for the query plan properties required to run at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from gustline import Fleet, Settings, preview, summarise
from gustline.operators.coverage import Span
from gustline.operators.lookup import join_lookup
from gustline.plans.silver import build_ledger, gaps_of
from gustline.session import BROADCAST_BYTES, HOT_KEY_ROWS
from gustline.sources import scratch
from tests.building import make_raw_row


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_cleaning_uses_one_shuffle_and_no_python_udfs(awkward, plan_of):
    plan = plan_of(build_ledger(awkward.raw, awkward.fleet, Settings()))
    assert count_shuffles(plan) == 1
    assert "Python" not in plan


def test_summary_uses_one_shuffle_with_partial_aggregation(awkward, plan_of):
    plan = plan_of(summarise(*[awkward.readings] * 3, settings=Settings()))
    assert count_shuffles(plan) == 1
    assert "partial_count" in plan
    assert "wind_speed" not in plan


def test_gap_detection_avoids_cross_join_and_prunes_columns(awkward, plan_of):
    plan = plan_of(gaps_of(awkward.readings, awkward.fleet, Span.of(awkward.readings)))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
    assert "ReadSchema: struct<turbine_id:bigint,timestamp:timestamp>" in plan


def test_preview_is_lazy_and_needs_no_scratch_folder(spark, awkward, monkeypatch):
    raw_df = awkward.raw
    fleet = awkward.fleet
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    monkeypatch.setattr(
        scratch, "_new_folder", lambda _: pytest.fail("scratch was asked for")
    )
    initial_job_count = scheduler.numTotalJobs()
    tables = preview(raw_df, fleet, Settings())
    assert scheduler.numTotalJobs() == initial_job_count
    assert tables.measurements.count() + tables.rejects.count() == raw_df.count()
    assert tables.anomalies.count() > 0


def test_lookup_is_broadcast_only_below_size_threshold(spark, set_conf, plan_of):
    set_conf(
        {BROADCAST_BYTES.key: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for width, is_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), width))
        plan = plan_of(join_lookup(spark.range(99), lookup_df, ["id"]))
        assert ("Broadcast" in plan) is is_broadcast


@pytest.mark.parametrize(
    "changes", [{}, {"timestamp": "never"}, {"power_output": "99"}]
)
def test_heavily_duplicated_row_is_spread_across_partitions(spark, set_conf, changes):
    set_conf(
        {
            HOT_KEY_ROWS.key: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    columns = (
        when(col("id") >= 0, value).alias(name)
        for name, value in make_raw_row(1, 0, **changes).items()
    )
    duplicates_df = spark.range(0, 32_000, 1, 32).select(*columns)
    ledger_df = build_ledger(duplicates_df, Fleet.numbered(spark, 1), Settings())
    partition_sizes = [
        row_count
        for _, row_count in ledger_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 3


def test_hot_key_salting_order_is_deterministic_across_retries(
    awkward, set_conf, plan_of
):
    set_conf({HOT_KEY_ROWS.key: "100"})
    plan = plan_of(build_ledger(awkward.raw, awkward.fleet, Settings()))
    assert re.search(r"monotonically_increasing_id.*\n.*Sort \[xxhash64", plan)
