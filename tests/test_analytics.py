"""Tests for fleet analytics against brute-force references and known results."""

import numpy as np
import pytest

from gustline import Fleet
from gustline.analytics.availability import find_standstills
from gustline.analytics.power import find_ramps
from gustline.analytics.queries import gap_adjusted_averages
from gustline.analytics.wind import fit_wind_distributions
from gustline.quality.imputation import interpolate_short_gaps
from tests.building import (
    REGISTER_SCHEMA,
    at,
    make_df,
    make_reading,
    make_readings_df,
    values,
)
from tests.comparing import run_sql


@pytest.fixture
def pair(spark) -> Fleet:
    """Return a fleet with two identical turbines in one farm."""
    return Fleet(
        make_df(spark, REGISTER_SCHEMA, [(1, 1, "Bris 3", 3.0), (2, 1, "Bris 3", 3.0)])
    )


def test_gap_adjusted_averages_match_alternating_least_squares(spark, data_dir):
    sql = "FROM turbine_readings JOIN turbines USING (turbine_id) WHERE power_output IS NOT NULL"
    readings_df = run_sql(sql, data_dir).to_pandas()
    farm_hour = readings_df.groupby(["farm_id", "timestamp"]).ngroup()
    farm_hour_effect = 0
    for _ in range(200):
        turbine_mean = (
            (readings_df.power_output - farm_hour_effect)
            .groupby(readings_df.turbine_id)
            .transform("mean")
        )
        farm_hour_effect = (
            (readings_df.power_output - turbine_mean)
            .groupby(farm_hour)
            .transform("mean")
        )

    adjusted = values(
        gap_adjusted_averages(spark, data_dir), "turbine_id", "adjusted_avg_power_mw"
    )
    expected = turbine_mean.groupby(readings_df.turbine_id).first().to_dict()
    assert dict(adjusted) == pytest.approx(expected, abs=1e-9)


def test_wind_fit_recovers_weibull_parameters(spark, pair):
    speeds = [0.0, None, *(8 * np.random.default_rng(2).weibull(2.2, 20_000))]
    rows = (
        make_reading(1, hour, wind_speed=speed) for hour, speed in enumerate(speeds)
    )
    (fit,) = fit_wind_distributions(make_readings_df(spark, *rows), pair).collect()
    assert (fit.reading_count, fit.calm_count) == (20_001, 1)
    assert (fit.weibull_shape, fit.weibull_scale) == pytest.approx((2.2, 8), rel=0.03)


def test_zero_power_is_standstill_only_in_operating_wind_range(spark, pair):
    speeds = [2.0] * 3 + [9.0] * 4 + [27.0] * 3 + [9.0] * 2
    zero_power_rows = [
        make_reading(1, hour, 0.0, wind_speed=speed)
        for hour, speed in enumerate(speeds)
    ]
    readings_df = make_readings_df(
        spark, *zero_power_rows, make_reading(2, 50, 1.5, wind_speed=9.2)
    )
    assert values(find_standstills(readings_df, pair)) == [(1, at(3), at(7), 4, 9, 6)]


def test_missing_turbine_reading_does_not_trigger_ramp(spark, pair):
    complete_series = [
        make_reading(1, hour, power) for hour, power in enumerate([3.0, 3.0, 3.0, 1.5])
    ]
    readings_df = make_readings_df(
        spark, *complete_series, *(make_reading(2, hour, 3.0) for hour in (0, 2, 3))
    )
    assert values(find_ramps(readings_df, pair)) == [(1, at(3), 2, -1.5, 6, -0.25)]


def test_interpolates_only_gaps_with_nearby_values_on_both_sides(spark):
    readings_df = make_readings_df(
        spark,
        make_reading(1, 22, 1.0, wind_direction=350.0),
        make_reading(1, 25, None),
        make_reading(1, 26, 3.0, wind_direction=10.0),
        make_reading(1, 27, None),
        make_reading(1, 31, 3.0),
    )
    gaps_df = interpolate_short_gaps(readings_df).where("hour(timestamp) IN (1, 3)")
    assert values(gaps_df, "timestamp", "power_output", "wind_direction") == [
        (at(25), 2.5, 5),
        (at(27), None, None),
    ]
