"""Two-way fixed effects for series with gaps: value = level(member) + effect(group, hour).

Both least-squares solvers start from the per-member means, and every update preserves the
row-weighted mean of each connected component of members. This selects the solution whose hour
effects average 0 within each component, without computing the components explicitly.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
)

from gustline.functions.clock import hour_number
from gustline.operators.lookup import join_lookup, measure_size_bytes
from gustline.operators.matrices import fit_fixed_effects
from gustline.session import MATRIX_CELLS, get_shuffle_partitions
from gustline.sources.scratch import RollingCheckpoint, cached, materialize

# Convergence tolerance for each member's mean residual, relative to the largest level.
_TOLERANCE = 1e-12


def fit_member_effects(
    df: DataFrame, group_col: str, member_col: str, value_col: str
) -> DataFrame:
    """Estimate the fixed effect (`level`) of each member with at least one non-null value.

    Groups whose matrices have at most `spark.gustline.matrixCells` cells are each solved directly
    in one task. Larger groups are solved together by conjugate gradients, using joins and aggregations.
    """
    observations_df = df.where(isnotnull(value_col)).select(
        group_col, member_col, hour_number("timestamp"), value_col
    )
    observations_df = observations_df.toDF("group", "member", "hour", "value")

    member_count = count_distinct("member")
    max_hours = least(F.max("hour") - F.min("hour") + 1, F.count("*"))
    is_large = member_count * greatest(member_count, max_hours) > MATRIX_CELLS.of(
        df.sparkSession
    )
    large_groups_df = materialize(
        observations_df.groupBy("group")
        .agg(is_large.alias("is_large"))
        .where("is_large")
    )
    if large_groups_df.isEmpty():
        return _solve_directly(observations_df).toDF(member_col, "level")

    flagged_df = join_lookup(observations_df, large_groups_df, ["group"], "left")
    small_group_levels_df = _solve_directly(
        flagged_df.where("is_large IS NULL").drop("is_large")
    )
    # Cache the observations partitioned by group and hour to avoid reshuffling on every iteration.
    partitioned_df = flagged_df.where("is_large").drop("is_large")
    partitioned_df = partitioned_df.repartition(
        get_shuffle_partitions(df.sparkSession), "group", "hour"
    )
    with cached(partitioned_df.sortWithinPartitions("group", "hour")) as cached_df:
        large_group_levels_df = _solve_iteratively(cached_df)
    return small_group_levels_df.unionByName(large_group_levels_df).toDF(
        member_col, "level"
    )


def _solve_directly(observations_df: DataFrame) -> DataFrame:
    return observations_df.groupBy("group").applyInPandas(
        fit_fixed_effects, "member bigint, level double"
    )


def _solve_iteratively(observations_df: DataFrame) -> DataFrame:
    """Solve the normal equations by conjugate gradients, preconditioned by member row counts."""
    count, level, residual, direction = map(
        col, ("count", "level", "residual", "direction")
    )
    checkpoint = RollingCheckpoint()
    means_df = checkpoint.store(
        observations_df.groupBy("member").agg(
            F.count("*").alias("count"), avg("value").alias("level")
        )
    )
    vector_bytes = measure_size_bytes(means_df)
    scale = means_df.agg(F.max(F.abs(level))).first()[0]

    def join_to_observations(vector_df: DataFrame) -> DataFrame:
        return join_lookup(
            observations_df, vector_df, ["member"], lookup_bytes=vector_bytes
        )

    errors_df = join_to_observations(means_df).withColumn("x", col("value") - level)
    state_df = checkpoint.store(
        means_df.join(_sum_hourly_deviations(errors_df, "residual"), "member")
    )
    state_df = state_df.withColumn("direction", lit(0.0))
    prev_norm_sq = 1.0

    # The system always has a solution, so no iteration limit is needed.
    while True:
        norm_sq, max_residual = state_df.agg(
            F.sum(residual**2 / count), F.max(F.abs(residual) / count)
        ).first()
        if not math.isfinite(max_residual):
            raise ArithmeticError("the two-way fit needs finite values")
        if max_residual <= _TOLERANCE * max(scale, 1.0):
            return state_df.select("member", "level")
        state_df = state_df.withColumn(
            "direction", residual / count + norm_sq / prev_norm_sq * direction
        )
        directions_df = join_to_observations(
            state_df.select("member", direction.alias("x"))
        )
        state_df = checkpoint.store(
            state_df.join(_sum_hourly_deviations(directions_df, "response"), "member")
        )
        step_size = (
            norm_sq / state_df.agg(F.sum(direction * col("response"))).first()[0]
        )
        updates = {
            "level": level + step_size * direction,
            "residual": residual - step_size * col("response"),
        }
        state_df = state_df.withColumns(updates).drop("response")
        prev_norm_sq = norm_sq


def _sum_hourly_deviations(df: DataFrame, output_col: str) -> DataFrame:
    """Demean `x` within each group and hour, then sum the deviations per member."""
    deviation = col("x") - avg("x").over(Window.partitionBy("group", "hour"))
    return (
        df.withColumn("above", deviation)
        .groupBy("member")
        .agg(F.sum("above").alias(output_col))
    )
