"""Row count reconciliation to detect rows lost or duplicated between layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, nvl, to_date

from gustline.functions.parsing import parse_timestamp
from gustline.operators.tally import sum_by_key
from gustline.plans.silver import Cleaned


def reconcile_layers(raw: DataFrame, cleaned: Cleaned, summary: DataFrame) -> DataFrame:
    """Return each layer's row counts per measurement day, and whether they reconcile.

    Rows with unparseable timestamps are grouped under 'unknown'. Rejects with no timestamp or
    turbine id are 'unplaced': the summary can't count them. Summary windows must not cross midnight.
    """
    one = lit(1)
    missing_key_flag = (isnull("timestamp") | isnull("turbine_id")).cast("int")
    summary_metrics = {
        "summary_observed": col("observed_count"),
        "summary_rejects": col("rejected_count").cast("bigint")
        + col("superseded_count"),
        "summary_gaps": col("gap_count"),
    }
    counts = sum_by_key(
        [to_date("timestamp").alias("day")],
        (
            raw.withColumn("timestamp", parse_timestamp(col("timestamp"))),
            {"raw_rows": one},
        ),
        (cleaned.measurements, {"measurement_rows": one}),
        (cleaned.rejects, {"reject_rows": one, "unplaced_rejects": missing_key_flag}),
        (cleaned.gaps, {"gap_rows": one}),
        (summary.withColumnRenamed("window_start", "timestamp"), summary_metrics),
    )
    is_balanced = expr("""raw_rows = measurement_rows + reject_rows
        AND summary_observed = measurement_rows
        AND summary_rejects = reject_rows - unplaced_rejects
        AND summary_gaps = gap_rows""")
    return counts.select(
        nvl(col("day").cast("string"), lit("unknown")).alias("measurement_day"),
        "raw_rows",
        "measurement_rows",
        "reject_rows",
        "gap_rows",
        "unplaced_rejects",
        *summary_metrics,
        is_balanced.alias("is_balanced"),
    )
