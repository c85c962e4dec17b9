"""The reporting job: power summaries per turbine and window, and anomaly flags."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    lit,
    now,
    when,
    window,
)

from gustline.functions import stats
from gustline.operators.peers import (
    ANOMALY_COLUMNS,
    score_against_peers,
    peer_stats,
    with_anomaly_columns,
)
from gustline.settings import Settings
from gustline.sources.scratch import materialize, scratch_scope
from gustline.sources.warehouse import Warehouse
from gustline.telemetry import (
    AVG_POWER_COLUMN,
    SUPERSEDED_CODE,
    TURBINE_HOUR_KEY,
    TURBINE_WINDOW_KEY,
)

ROW_COUNT_COLUMNS = (
    "observed_count",
    "rejected_count",
    "superseded_count",
    "gap_count",
)


def summarise(
    measurements: DataFrame,
    rejects: DataFrame | None = None,
    gaps: DataFrame | None = None,
    *,
    settings: Settings,
) -> DataFrame:
    """Power statistics and completeness for each turbine and window that occurs in any input.

    All inputs need `turbine_id` and `timestamp`; rows with a null in either count nowhere. A
    reject counts as superseded rather than rejected if it has `validation_errors` that say so,
    and stands for several rejects if it has a `row_count`.

    The inputs are labelled and counted together, which takes a single shuffle of partial sums.
    `measurements` may be a stream.
    """
    labelled = [_label_rows(measurements, lit("observed_count"), "power_output")]
    if rejects is not None:
        labelled.append(_label_rejects(rejects))
    if gaps is not None:
        labelled.append(_label_rows(gaps, lit("gap_count")))
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)

    hours = settings.window_hours
    counts = {
        name: stats.sum_where("rows", col("counts_as") == name)
        for name in ROW_COUNT_COLUMNS
    }
    windows = rows.groupBy(_time_window(settings), "turbine_id").agg(
        lit(hours).alias("expected_count"),
        *(count.cast("int").alias(name) for name, count in counts.items()),
        F.round(100 * counts["observed_count"] / hours, 2).alias("completeness_pct"),
        F.min("power_output").alias("min_power_output_mw"),
        F.max("power_output").alias("max_power_output_mw"),
        stats.mean("power_output").alias(AVG_POWER_COLUMN),
        stats.stddev("power_output").alias("stddev_power_output_mw"),
    )
    return _with_window_bounds(windows)


def compute_window_averages(
    measurements: DataFrame, settings: Settings, *apart: str
) -> DataFrame:
    """Just the summary's count and average, for each turbine and window with a measurement.

    Args:
        apart: Columns that tell independent sets of measurements apart.
    """
    windows = measurements.groupBy(_time_window(settings), "turbine_id", *apart).agg(
        F.count("*").cast("int").alias("observed_count"),
        stats.mean("power_output").alias(AVG_POWER_COLUMN),
    )
    return _with_window_bounds(windows)


def flag_anomalies(
    summary: DataFrame, settings: Settings, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Judge each turbine's average power against those of all turbines in the same window.

    This starts no job and stores nothing. `keep` names further columns of the summary to pass on.
    """
    peers = summary.groupBy("window_start").agg(*peer_stats(AVG_POWER_COLUMN))
    judged = with_anomaly_columns(
        summary.join(peers, "window_start"), AVG_POWER_COLUMN, settings.sigma
    )
    return _with_thresholds(judged, settings, keep)


def _with_thresholds(
    judged: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    mean = col("peer_mean")
    deviation = col("peer_stddev")
    margin = deviation * settings.sigma
    return judged.select(
        *TURBINE_WINDOW_KEY,
        AVG_POWER_COLUMN,
        mean.alias("farm_mean_power_output_mw"),
        deviation.alias("farm_stddev_power_output_mw"),
        (mean - margin).alias("lower_threshold_mw"),
        (mean + margin).alias("upper_threshold_mw"),
        *ANOMALY_COLUMNS,
        *keep,
    )


def score_averages(averages: DataFrame, settings: Settings) -> DataFrame:
    """Add the verdict to the `window_averages` of all turbines, without publishing anything.

    It equals the reporting job's, since rejects and gaps only add windows without an average.
    """
    judged = score_against_peers(
        materialize(averages), ["window_start"], AVG_POWER_COLUMN, settings.sigma
    )
    return judged.select(*averages.columns, *ANOMALY_COLUMNS)


def publish_gold(
    warehouse: Warehouse,
    measurements: DataFrame,
    rejects: DataFrame | None,
    gaps: DataFrame | None,
    settings: Settings,
) -> None:
    """Replace the summary table, then the anomalies table, which is derived from it."""
    publish_summary(
        warehouse, summarise(measurements, rejects, gaps, settings=settings)
    )
    with scratch_scope():
        summary = warehouse.power_summary.read()
        judged = score_against_peers(
            summary, ["window_start"], AVG_POWER_COLUMN, settings.sigma
        )
        anomalies = _with_thresholds(judged, settings)
        warehouse.power_anomalies.overwrite(anomalies.withColumn("created_at", now()))


def publish_summary(warehouse: Warehouse, summary: DataFrame) -> None:
    """Replace the summary table alone."""
    warehouse.create_schemas()
    warehouse.power_summary.overwrite(summary.withColumn("created_at", now()))


def read_report(warehouse: Warehouse) -> DataFrame:
    """The published summary, with the verdict on each of its rows."""
    verdicts = warehouse.power_anomalies.read().select(
        *TURBINE_WINDOW_KEY, *ANOMALY_COLUMNS
    )
    return warehouse.power_summary.read().join(verdicts, TURBINE_WINDOW_KEY)


def _time_window(settings: Settings) -> Column:
    return window("timestamp", f"{settings.window_hours} hours")


def _with_window_bounds(windows: DataFrame) -> DataFrame:
    edges = (col(f"window.{edge}").alias(f"window_{edge}") for edge in ("start", "end"))
    return windows.select(*edges, *windows.columns[1:])


def _label_rows(
    table: DataFrame, counts_as: Column, *values: str, rows: Column | int = 1
) -> DataFrame:
    labels = counts_as.alias("counts_as"), lit(rows).alias("rows")
    return table.filter(isnotnull("turbine_id")).select(
        *TURBINE_HOUR_KEY, *labels, *values
    )


def _label_rejects(rejects: DataFrame) -> DataFrame:
    counts_as = lit("rejected_count")
    rows = lit(1)
    if "validation_errors" in rejects.columns:
        has_lost = array_contains("validation_errors", SUPERSEDED_CODE)
        counts_as = when(has_lost, "superseded_count").otherwise(counts_as)
    if "row_count" in rejects.columns:
        rows = coalesce("row_count", rows)
    return _label_rows(rejects, counts_as, rows=rows)
