"""Wind resource analytics: wind roses, Weibull fits and correlation-based turbine clustering."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from gustline.functions.angles import compass_sector
from gustline.functions.stats import stddev, sum_where
from gustline.operators.correlation import correlation_clusters
from gustline.operators.lookup import with_group_stats
from gustline.sources.fleet import Fleet

# Standard sea-level air density, in kg per cubic metre.
_AIR_DENSITY = 1.225
_EULER_GAMMA = 0.5772156649015329


def compute_wind_roses(
    readings: DataFrame, fleet: Fleet, *, sectors: int = 16
) -> DataFrame:
    """Compute wind frequency, mean wind speed and energy per farm and compass sector."""
    farm_reading_count = F.sum(count("*")).over(Window.partitionBy("farm_id"))
    return (
        fleet.describe(readings.filter(isnotnull("wind_direction")), "farm_id")
        .groupBy(
            "farm_id", compass_sector(col("wind_direction"), sectors).alias("sector")
        )
        .agg(
            count("*").alias("reading_count"),
            (count("*") / farm_reading_count).alias("share"),
            avg("wind_speed").alias("avg_wind_speed"),
            sum_where("power_output").alias("energy_mwh"),
        )
    )


def fit_wind_distributions(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Fit a Weibull wind speed distribution and compute wind power density for each farm.

    Shape and scale are estimated in one pass from the mean and standard deviation of log speed.
    Zero speeds have no logarithm and are counted separately. The fit is null for constant speeds.
    """
    speed = col("wind_speed")
    log_speed = when(speed > 0, log(speed))
    shape = try_divide(lit(math.pi / math.sqrt(6)), stddev(log_speed))
    return (
        fleet.describe(readings.filter(speed.isNotNull()), "farm_id")
        .groupBy("farm_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(speed == 0).alias("calm_count"),
            avg(speed).alias("avg_wind_speed"),
            shape.alias("weibull_shape"),
            exp(avg(log_speed) + _EULER_GAMMA / shape).alias("weibull_scale"),
            (_AIR_DENSITY / 2 * avg(speed**3)).alias("power_density_w_m2"),
        )
    )


def cluster_by_wind_correlation(
    readings: DataFrame,
    fleet: Fleet,
    *,
    min_shared_hours: int = 48,
    min_correlation: float = 0.98
) -> DataFrame:
    """Cluster each farm's registered turbines into peer groups by wind speed correlation.

    Groups are the connected components of the correlation graph. A turbine with no readings or no
    correlated peers forms a singleton group.
    """
    clusters = correlation_clusters(
        fleet.describe(readings, "farm_id"),
        "farm_id",
        "turbine_id",
        "wind_speed",
        min_shared=min_shared_hours,
        threshold=min_correlation,
    )
    assignments = fleet.register.join(clusters, "turbine_id", "left").select(
        "turbine_id",
        "farm_id",
        coalesce("root", "turbine_id").alias("peer_group_id"),
        zeroifnull("link_count").alias("link_count"),
    )
    with_group_size = with_group_stats(
        assignments, ["peer_group_id"], count("*").alias("group_size")
    )
    return with_group_size.select(
        "turbine_id", "farm_id", "peer_group_id", "group_size", "link_count"
    )
