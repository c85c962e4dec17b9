"""Tests that approximate and sampled reports stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pandas as pd

from gustline.analytics.queries import approx_median_fallback
from gustline.plain_sql import load_statement
from gustline.quality import queries as quality
from gustline.telemetry import DATE_COLUMN, RAW_TEXT_COLUMNS
from tests.building import values
from tests.comparing import run_sql


def run_exact_query(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def assert_near_rank(value: float, observations: pd.Series, quantile: float) -> None:
    """Assert that the value occurs within 1% of the row count, plus one, of the target rank."""
    ranks = np.flatnonzero(np.sort(observations) == value) + 1
    assert (
        np.abs(ranks - quantile * len(observations)).min()
        <= len(observations) / 100 + 1
    )


def test_daily_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings_by_day = run_exact_query(load_statement("archive"), data_dir).groupby(
        DATE_COLUMN
    )
    quantiles = quality.approx_daily_quantiles(spark, data_dir).collect()
    assert len(quantiles) == len(readings_by_day) * 2 * 5
    for row in quantiles:
        observations = readings_by_day.get_group(row[DATE_COLUMN])[
            row.field_name
        ].dropna()
        assert row.value_count == len(observations)
        assert_near_rank(row.quantile_value, observations, row.percentile / 100)


def test_all_null_days_are_imputed_with_farm_median(spark, data_dir):
    readings = run_exact_query(
        f"FROM ({load_statement('archive')}) JOIN turbines USING (turbine_id)", data_dir
    )
    null_day_rows = readings[
        readings.groupby(["turbine_id", DATE_COLUMN]).power_output.transform("count")
        == 0
    ]
    imputed = approx_median_fallback(spark, data_dir).toPandas()
    assert (
        len(null_day_rows)
        == len(imputed)
        == len(imputed.merge(null_day_rows, on=["turbine_id", "timestamp"]))
        > 0
    )

    donors = readings.groupby(["farm_id", DATE_COLUMN]).power_output
    for farm_day, rows in imputed.groupby(["farm_id", imputed.timestamp.dt.date]):
        donor_values = donors.get_group(farm_day).dropna()
        (imputed_row,) = rows.iloc[:, 3:].drop_duplicates().itertuples()
        assert (imputed_row.donor_count, imputed_row.power_output_was_imputed) == (
            len(donor_values),
            len(donor_values) > 0,
        )
        if len(donor_values):
            assert_near_rank(imputed_row.power_output, donor_values, 0.5)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    raw = run_exact_query("FROM turbine_raw", data_dir)
    ingestion_dates = raw.ingestion_timestamp.dt.tz_convert("UTC").dt.date

    def count_distinct_keys(pdf: pd.DataFrame) -> int:
        return len(pdf[["turbine_id", "timestamp"]].dropna().drop_duplicates())

    estimates = values(quality.approx_distinct_keys(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(Counter(ingestion_dates).items())
    for date, _, *approx_counts in estimates:
        daily_rows = raw[ingestion_dates == date]
        exact_counts = np.array(
            [
                count_distinct_keys(daily_rows),
                count_distinct_keys(raw[ingestion_dates <= date]),
                daily_rows.source_file.nunique(),
            ]
        )
        assert (
            np.abs(approx_counts - exact_counts) <= np.maximum(exact_counts / 20, 2)
        ).all()


def test_review_sample_contains_source_rows_for_every_error_code(spark, data_dir):
    text_columns = (*RAW_TEXT_COLUMNS, "source_file")
    sql = f"SELECT unnest(codes), {', '.join(text_columns)} FROM ({load_statement('checked_rows')})"
    error_rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    sample_df = quality.reject_review_sample(spark, data_dir)

    assert Counter(values(sample_df, "error_code", *text_columns)) <= Counter(
        error_rows
    )
    assert values(sample_df, "error_code", "code_rows", "sample_no") == [
        (code, count, i + 1)
        for code, count in sorted(Counter(row[0] for row in error_rows).items())
        for i in range(min(count, 20))
    ]
