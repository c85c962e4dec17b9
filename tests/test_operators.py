"""Compare the generic operators with brute-force references on random data with one hot key."""

import random
import statistics
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gustline.functions.clock import hour_start
from gustline.operators.clipping import clip_outliers
from gustline.operators.components import component_roots
from gustline.operators.correlation import correlation_clusters
from gustline.operators.coverage import Span, missing_hours, missing_intervals
from gustline.operators.crowding import find_skewed_keys
from gustline.operators.impute import lower_median
from gustline.operators.lookup import join_lookup
from gustline.operators.median import group_medians
from gustline.operators.nearby import with_hourly_window
from gustline.operators.running import RunningAggregate, with_running_aggregates
from gustline.operators.runs import merge_runs
from gustline.operators.sampling import sample_per_group
from gustline.operators.two_way_fit import fit_member_effects
from gustline.session import HOT_KEY_ROWS, MATRIX_CELLS
from tests.building import at, make_df, make_reading, make_readings_df, values

CELL_SCHEMA = "farm bigint, turbine bigint, timestamp timestamp, value double"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def reference_runs(positions) -> list[list[int]]:
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [[position for _, position in run] for _, run in grouped]


def reference_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for _ in roots:
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, rng, how, either_route):
    keys = rng.choices([1, None, 2, 3, 9], [10, 10, 1, 1, 1], k=300)
    names = {1: "one", 2: "two", 3: None, 4: "four"}
    df = make_df(spark, "key int", [(key,) for key in keys]).repartition(4)
    joined_df = join_lookup(
        df, make_df(spark, "key int, name string", names.items()), ["key"], how
    )
    expected = [(key, names.get(key)) for key in keys if how == "left" or key in names]
    assert Counter(values(joined_df)) == Counter(expected)


def test_only_keys_well_above_threshold_are_skewed(spark):
    uniform_df = spark.range(400_000).select((col("id") % 10).alias("key"))
    assert find_skewed_keys(uniform_df, ["key"]) is None

    skewed_df = uniform_df.union(spark.range(200_000).select(lit(None)))
    parts = find_skewed_keys(skewed_df, ["key"]).split(skewed_df)
    assert [part.count() for part in parts] == [400_000, 200_000]


def test_keys_small_relative_to_partition_size_are_not_skewed(spark, set_conf):
    set_conf({HOT_KEY_ROWS.key: "10"})
    assert (
        find_skewed_keys(
            spark.range(5000).select((col("id") % 100).alias("key")), ["key"]
        )
        is None
    )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_running_aggregates(spark, rng, set_conf, in_blocks):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = rng.choices("aaaaabc", k=150)
    rows = [
        (key, position, rng.choice([None, *range(9)]))
        for position, key in enumerate(keys)
    ]
    df = make_df(spark, "key string, place int, value int", rows)
    aggregates = {
        "sum_before": RunningAggregate("sum", "value", "before"),
        "min_after": RunningAggregate("min", "value", "after"),
        "max_of_all": RunningAggregate("max", "value", "all"),
    }
    result_df = with_running_aggregates(
        df, ["key"], ["place"], aggregates, in_blocks=in_blocks
    )

    def compute_expected(key: str, position: int) -> tuple:
        non_null = {
            row[1]: row[2] for row in rows if row[0] == key and row[2] is not None
        }
        before = [
            value
            for other_position, value in non_null.items()
            if other_position < position
        ]
        after = [
            value
            for other_position, value in non_null.items()
            if other_position > position
        ]
        return (
            position,
            sum(before) if before else None,
            min(after, default=None),
            max(non_null.values()),
        )

    assert values(result_df, "place", *aggregates) == [
        compute_expected(*row[:2]) for row in rows
    ]


@pytest.mark.parametrize("block_length", [1, 7, 1024])
def test_runs_are_merged_across_blocks(spark, rng, block_length):
    positions = {key: rng.sample(range(-100, 100), key) for key in (1, 100, 190, 200)}
    rows = [
        (key, start, 1, start % 13)
        for key, starts in positions.items()
        for start in starts
    ]
    intervals_df = make_df(spark, "key int, start int, length int, peak int", rows)
    runs_df = merge_runs(
        intervals_df, ["key"], {"peak": F.max}, block_length=block_length
    )
    assert values(runs_df) == [
        (key, run[0], len(run), max(start % 13 for start in run))
        for key, starts in positions.items()
        for run in reference_runs(starts)
    ]


def test_missing_hours_are_complement_of_observed_hours(spark, rng):
    span = range(5, 100)
    observed_hours = {1: list(span), 2: rng.sample(span, 50), 3: [], 9: [50]}
    df = make_readings_df(
        spark,
        *(
            make_reading(key, hour)
            for key in observed_hours
            for hour in observed_hours[key]
        ),
    )
    turbines_df = make_df(spark, "turbine_id bigint", [(1,), (2,), (3,)])
    expected = [
        (key, at(hour))
        for key in (1, 2, 3)
        for hour in span
        if hour not in observed_hours[key]
    ]

    missing_df = missing_hours(df, turbines_df, "turbine_id", Span.of(df))
    assert values(missing_df, "turbine_id", "timestamp") == expected
    exploded_df = missing_intervals(
        df, turbines_df, "turbine_id", Span.of(df)
    ).selectExpr("turbine_id", "explode(sequence(start, start + length - 1)) AS hour")
    assert values(exploded_df.withColumn("hour", hour_start(col("hour")))) == expected


def test_hourly_window_spans_block_boundaries(spark, rng):
    power_by_hour = {
        hour: float(rng.randrange(9)) for hour in sorted(rng.sample(range(800), 600))
    }

    def build_columns(window):
        return {
            "recent": F.sum("power_output").over(window.between(-5, 0)),
            **{
                f"at_{offset + 5}": window.at("power_output", offset)
                for offset in (-1, 1, 2)
            },
        }

    df = make_readings_df(
        spark,
        *(make_reading(1, *hour_and_power) for hour_and_power in power_by_hour.items()),
    )
    result_df = with_hourly_window(df, "turbine_id", build_columns, back=5, ahead=2)
    assert values(result_df, "timestamp", *result_df.columns[-4:]) == [
        (
            at(hour),
            sum(power_by_hour.get(hour - lag, 0) for lag in range(6)),
            *(power_by_hour.get(hour + offset) for offset in (-1, 1, 2)),
        )
        for hour in power_by_hour
    ]


def test_daily_median_is_lower_median(spark, rng):
    days = {size: [rng.randrange(20) / 2 for _ in range(size)] for size in range(1, 25)}
    rows = [(size, value) for size, day in days.items() for value in (*day, None)]
    median = lower_median(col("value"), Window.partitionBy("size")).alias("median")
    medians_df = (
        make_df(spark, "size int, value double", rows).select("size", median).distinct()
    )
    assert values(medians_df) == [
        (size, statistics.median_low(day)) for size, day in days.items()
    ]


def test_median_is_exact_for_large_groups(spark, rng):
    groups = {
        "even": [rng.random() for _ in range(120_000)],
        "half zero": [0.0] * 5000 + [rng.random() for _ in range(5001)],
        "pair": [2.0, 1.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in (*group, None)]
    medians_df = group_medians(
        make_df(spark, "key string, value double", rows), ["key"], "value", "mid"
    )
    assert values(medians_df) == [
        (key, statistics.median_low(group)) for key, group in groups.items()
    ]


def test_clipping_iterates_until_no_outliers_remain(spark, rng, either_route):
    groups = {
        "flat": [0.3] * 30,
        "layered": [*(rng.gauss(0, 1) for _ in range(60)), 9.0, -80.0, 900.0, 9000.0],
        "single": [1.0],
    }
    expected = []
    for key, remaining in groups.items():
        for iteration in range(1, len(remaining)):
            mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
            clipped = [value for value in remaining if abs(value - mean) > 3 * stddev]
            expected += [(key, value, iteration) for value in clipped]
            remaining = [value for value in remaining if value not in clipped]
        expected += [(key, value, None) for value in remaining]

    df = make_df(spark, "key string, value double", [row[:2] for row in expected])
    result = values(
        clip_outliers(df, ["key"], "value", 3), "key", "value", "clipped_in"
    )
    assert Counter(result) == Counter(expected)
    assert ("layered", 9.0, 4) in result


@pytest.mark.parametrize("partitions", [1, 7])
def test_values_exactly_at_threshold_are_not_clipped(
    spark, rng, either_route, partitions
):
    # With 17 values at the mean, the value on each side is exactly three standard deviations away.
    groups = [(rng.uniform(1, 9), rng.random()) for _ in range(40)]
    rows = [
        (key, value)
        for key, (mean, offset) in enumerate(groups)
        for value in (*[mean] * 17, mean - offset, mean + offset)
    ]
    df = make_df(spark, "key int, value double", rows).repartition(partitions)
    assert values(clip_outliers(df, ["key"], "value", 3), "clipped_in") == [None] * len(
        rows
    )


def test_connected_components_handle_long_chains_and_large_stars(spark, rng):
    nodes = rng.sample(range(-100, 100), 90)
    chain, star = nodes[:40], nodes[40:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], dst) for dst in star)]
    roots_df = component_roots(
        make_df(spark, "one int, other int", edges * 2), "one", "other"
    )
    expected = reference_components(nodes, edges).items()
    assert values(roots_df) == sorted(
        (node, root) for node, root in expected if node != root
    )


@pytest.mark.parametrize("matrix_cells", ["100", "1000000"])
def test_correlation_uses_only_overlapping_hours(spark, rng, set_conf, matrix_cells):
    set_conf({MATRIX_CELLS.key: matrix_cells})
    rows = [
        (
            1,
            turbine,
            at(hour),
            5.0 if turbine < 2 else 30 + np.sin(hour / 3 + turbine**2 / 50),
        )
        for turbine in range(14)
        for hour in rng.sample(range(40), 12 if turbine == 5 else 32)
    ]
    series_pdf = pd.DataFrame(rows).pivot(index=2, columns=1, values=3)
    adjacency = (series_pdf.corr(min_periods=20) >= 0.95).to_numpy() & ~np.eye(
        14, dtype=bool
    )
    roots = reference_components(range(14), np.argwhere(adjacency).tolist())
    assert 3 < len(set(roots.values())) < 12

    other_farm_rows = [
        (2, 99, timestamp, value)
        for _, turbine, timestamp, value in rows
        if turbine == 3
    ]
    cells_df = make_df(spark, CELL_SCHEMA, rows + other_farm_rows)
    clusters_df = correlation_clusters(
        cells_df, "farm", "turbine", "value", min_shared=20, threshold=0.95
    )
    expected = [
        (turbine, adjacency[turbine].sum(), root) for turbine, root in roots.items()
    ]
    assert values(clusters_df) == [*expected, (99, 0, 99)]


@pytest.mark.parametrize("matrix_cells", ["20", "1000000"])
def test_two_way_fit_matches_least_squares_solution(spark, rng, set_conf, matrix_cells):
    set_conf({MATRIX_CELLS.key: matrix_cells})
    # Connected components as (farm, hours by turbine). The first is a chain.
    components = [
        (1, {1: [0, 1, 2], 2: [1, 2, 3, 4], 3: [4, 5, 6]}),
        (1, {4: [10, 11, 12], 5: [11, 12]}),
        (1, {6: [20]}),
        (2, {7: [0, 1, 2], 8: [2, 3]}),
    ]
    rows, expected = [], {}
    for farm, hours in components:
        cells = [
            (farm, turbine, at(hour), rng.random())
            for turbine in hours
            for hour in hours[turbine]
        ]
        cells_pdf = pd.DataFrame(cells, columns=["farm", "turbine", "time", "value"])
        turbine_dummies = pd.get_dummies(cells_pdf.turbine)
        time_dummies = pd.get_dummies(cells_pdf.time)
        sum_to_zero_constraint = [*[0] * len(hours), *time_dummies.sum()]
        design_matrix = np.vstack(
            [np.hstack([turbine_dummies, time_dummies]), sum_to_zero_constraint]
        ).astype(float)
        solution = np.linalg.lstsq(design_matrix, [*cells_pdf.value, 0])[0]
        rows += cells
        expected |= dict(zip(hours, solution, strict=False))

    fitted_df = fit_member_effects(
        make_df(spark, CELL_SCHEMA, rows), "farm", "turbine", "value"
    )
    assert dict(values(fitted_df)) == pytest.approx(expected, abs=1e-9)


def test_sampling_is_frequency_weighted_and_deterministic(spark):
    frequencies = {"common": 30, "rare": 9, "single": 1}
    rows = [(group, *item) for group in range(500) for item in frequencies.items()] + [
        (-1, "only", 2)
    ]
    counts_df = make_df(spark, "group int, text string, copies int", rows)

    def draw_sample(df, seed):
        sampled_df = sample_per_group(df, ["group"], "copies", 4, seed)
        return values(sampled_df, "group", "sample_no", "text")

    sample = draw_sample(counts_df, 1)
    assert sample[:2] == [(-1, 1, "only"), (-1, 2, "only")]
    assert [row[1] for row in sample[2:]] == [1, 2, 3, 4] * 500
    assert max(Counter(row[0] for row in sample if row[2] == "single").values()) == 1
    for text, count in Counter(row[2] for row in sample[2:]).items():
        expected_count = 2000 * frequencies[text] / 40
        assert abs(count - expected_count) < 4 * expected_count**0.5
    assert (
        sample
        == draw_sample(counts_df.repartition(3, "text"), 1)
        != draw_sample(counts_df, 2)
    )
