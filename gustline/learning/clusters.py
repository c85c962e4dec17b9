"""K-means clustering of turbines by their daily power profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from gustline.functions.clock import HOURS_PER_DAY
from gustline.operators.lookup import with_group_stats
from gustline.sources.scratch import materialize

_MIN_KMEANS_RUNS = 3
_MAX_KMEANS_RUNS = 20
_MAX_ITERATIONS = 300


def daily_profiles(readings_df: DataFrame) -> DataFrame:
    """Compute each turbine's mean power by hour of day, normalized by the mean of the 24 values.

    Turbines that are missing an hour of the day or never produced power are excluded.
    """
    hourly_df = (
        readings_df.filter(isnotnull("power_output"))
        .groupBy("turbine_id", F.hour("timestamp").alias("hour"))
        .agg(avg("power_output").alias("power"))
    )
    cycles_df = hourly_df.groupBy("turbine_id").agg(
        sort_array(collect_list(struct("hour", "power"))).alias("cycle"),
        avg("power").alias("level"),
    )
    # Round so that profiles differing only by floating-point summation order compare equal.
    profile = transform("cycle.power", lambda power: F.round(power / col("level"), 12))
    is_valid = (F.size("cycle") == HOURS_PER_DAY) & (col("level") > 0)
    return cycles_df.filter(is_valid).select("turbine_id", profile.alias("profile"))


def cluster_by_daily_cycle(
    readings_df: DataFrame, *, num_clusters: int = 4
) -> DataFrame:
    """Cluster turbine profiles with k-means. Each cluster's ID is its lowest turbine ID."""
    profiles_df = materialize(daily_profiles(readings_df))
    num_clusters = profiles_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered_df = profiles_df.withColumn("prediction", lit(0))
    else:
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        clustered_df = _fit_best_kmeans(features_df, num_clusters).transform(
            features_df
        )

    centroid = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    with_stats_df = with_group_stats(
        clustered_df,
        ["prediction"],
        F.min("turbine_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        centroid.alias("centre"),
    )
    squared_diffs = zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return with_stats_df.select(
        "turbine_id", "cluster_id", "cluster_size", distance.alias("centre_distance")
    )


def _fit_best_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Try several seeds and return the lowest-cost model that converged with no empty clusters."""
    candidates = []
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=k, seed=seed, initSteps=3, maxIter=_MAX_ITERATIONS, tol=1e-9
        ).fit(features_df)
        all_nonempty = sum(size > 0 for size in model.summary.clusterSizes) == k
        if all_nonempty and model.summary.numIter < _MAX_ITERATIONS:
            candidates.append(model)
        if len(candidates) == _MIN_KMEANS_RUNS:
            break
    if not candidates:
        raise ArithmeticError(
            f"no {k} stable clusters in {_MAX_KMEANS_RUNS} runs of k-means"
        )
    return min(candidates, key=lambda candidate: candidate.summary.trainingCost)
