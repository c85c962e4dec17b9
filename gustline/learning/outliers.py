"""Unsupervised multivariate outlier detection for turbine-days."""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_contains,
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from gustline.operators.lookup import with_group_stats
from gustline.operators.tally import sum_by_key
from gustline.plans.silver import Cleaned
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.telemetry import DATE_COLUMN, SUPERSEDED_CODE, TURBINE_DAY_KEY

# Standard deviation floor for each feature. Without it, a feature that is almost always 0 would
# make a single rejected row score higher than a turbine outage.
FEATURE_FLOORS = {
    "power_vs_farm": 0.05,
    "wind_vs_farm": 0.02,
    "missing_share": 0.1,
    "log_rejected": 0.4,
    "log_superseded": 0.7,
}
_INLIER_FRACTION = 0.9


def score_turbine_days(
    cleaned: Cleaned, fleet: Fleet, *, threshold: float = 5.0
) -> DataFrame:
    """Compute an outlier score for each registered turbine and day in the data's date range.

    `outlier_score` is the Mahalanobis distance, so low power is unusual in high wind but not in
    low wind. The model is refitted on the closest 90% of rows so that outliers are not masked by
    an inflated covariance. `main_factor` is the feature with the largest absolute z-score.
    """
    features_df = materialize(build_turbine_day_features(cleaned, fleet))
    initial_distance = _FeatureDistribution.fit(features_df).distance()
    cutoff = features_df.agg(
        approx_percentile(initial_distance, _INLIER_FRACTION)
    ).first()[0]
    model = _FeatureDistribution.fit(
        features_df.filter(initial_distance <= lit(cutoff))
    )
    return features_df.withColumn("outlier_score", model.distance()).withColumns(
        {
            "is_outlier": col("outlier_score") > threshold,
            "main_factor": model.main_factor(),
        }
    )


def build_turbine_day_features(cleaned: Cleaned, fleet: Fleet) -> DataFrame:
    """Build features per expected turbine-day, with power and wind relative to daily farm medians."""
    is_superseded = array_contains("validation_errors", SUPERSEDED_CODE).cast("int")
    metrics = {"hours": lit(1), "power": col("power_output"), "wind": col("wind_speed")}
    totals_df = sum_by_key(
        TURBINE_DAY_KEY,
        (cleaned.measurements, metrics),
        (cleaned.rejects, {"superseded": is_superseded, "rejected": 1 - is_superseded}),
        (cleaned.gaps, {"gaps": lit(1)}),
    )
    means = {name: try_divide(name, "hours") for name in ("power", "wind")}
    daily_df = materialize(
        fleet.describe(
            totals_df.filter("hours + gaps > 0").withColumns(means), "farm_id"
        )
    )

    def relative_to_farm(name: str, smoothing: float) -> Column:
        median = col(f"farm_{name}")
        return zeroifnull((col(name) - median) / (median + smoothing)).alias(
            f"{name}_vs_farm"
        )

    medians = (approx_percentile(name, 0.5).alias(f"farm_{name}") for name in means)
    return with_group_stats(daily_df, ["farm_id", DATE_COLUMN], *medians).select(
        *TURBINE_DAY_KEY,
        "farm_id",
        relative_to_farm("power", smoothing=0.2),
        relative_to_farm("wind", smoothing=1.0),
        (col("gaps") / (col("hours") + col("gaps"))).alias("missing_share"),
        log1p("rejected").alias("log_rejected"),
        log1p("superseded").alias("log_superseded"),
    )


@dataclass(frozen=True)
class _FeatureDistribution:
    """Mean vector and covariance matrix of the features."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, features_df: DataFrame) -> Self:
        feature_cols = list(FEATURE_FLOORS)
        pairs = combinations_with_replacement(feature_cols, 2)
        mean, upper_triangle = features_df.agg(
            array(*(zeroifnull(avg(name)) for name in feature_cols)),
            array(*(zeroifnull(covar_pop(*pair)) for pair in pairs)),
        ).first()
        covariance = np.zeros((len(feature_cols), len(feature_cols)))
        row_idx, col_idx = np.triu_indices(len(feature_cols))
        covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = upper_triangle
        return cls(
            np.array(mean),
            covariance + np.diag(np.square(list(FEATURE_FLOORS.values()))),
        )

    def distance(self) -> Column:
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(self.covariance))
        deviations = self._offsets()
        components = (
            sum(
                deviation * weight
                for deviation, weight in zip(deviations, row, strict=True)
            )
            for row in whitening_matrix.tolist()
        )
        return sqrt(sum(component**2 for component in components))

    def main_factor(self) -> Column:
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            struct((F.abs(deviation) / stddev).alias("size"), lit(name).alias("name"))
            for name, deviation, stddev in zip(
                FEATURE_FLOORS, self._offsets(), stddevs, strict=True
            )
        )
        return greatest(*z_scores)["name"]

    def _offsets(self) -> list[Column]:
        means = zip(FEATURE_FLOORS, self.mean.tolist(), strict=True)
        return [col(name) - mean for name, mean in means]
