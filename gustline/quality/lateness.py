"""Measure ingestion lag and the impact of late-arriving and corrected rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_trunc,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from gustline.functions.clock import hours_between
from gustline.functions.stats import sum_where
from gustline.operators.crowding import (
    SharedPartitioning,
    apply_with_skew_split,
    find_skewed_keys,
)
from gustline.operators.dedupe import keep_latest, latest_record_agg
from gustline.operators.peers import score_against_peers
from gustline.operators.running import RunningAggregate, with_running_aggregates
from gustline.plans import gold, silver
from gustline.settings import Settings
from gustline.sources.scratch import materialize
from gustline.telemetry import (
    AVG_POWER_COLUMN,
    TURBINE_DAY_HOUR_KEY,
    DATE_COLUMN,
    READING_COLUMNS,
    TURBINE_DAY_KEY,
    TURBINE_HOUR_KEY,
)

_SNAPSHOTS = ("early", "final")
_TOLERANCE_MW = 1e-9


def measure_arrival_lag(validated: DataFrame) -> DataFrame:
    """Compute exact lag percentiles and the out-of-order count for each turbine's valid rows.

    A row is out of order if a row for a later hour was ingested strictly before it.
    """
    arrivals = materialize(
        validated.filter("is_valid")
        .groupBy(*TURBINE_HOUR_KEY, "ingestion_timestamp")
        .agg(count("*").alias("rows"))
    ).withColumn("lag", hours_between("timestamp", "ingestion_timestamp"))

    def add_running_stats(df: DataFrame, is_skewed: bool) -> DataFrame:
        add_aggregates = partial(
            with_running_aggregates, keys=["turbine_id"], in_blocks=is_skewed
        )
        out_of_order_agg = {
            "overtaken_at": RunningAggregate("min", "ingestion_timestamp", "after")
        }
        df = add_aggregates(
            df, order=["timestamp", "ingestion_timestamp"], columns=out_of_order_agg
        )
        rank_aggs = {
            "quicker": RunningAggregate("sum", "rows", "before"),
            "all": RunningAggregate("sum", "rows", "all"),
        }
        return add_aggregates(df, order=["lag", "timestamp"], columns=rank_aggs)

    def lag_percentile(percent: int) -> Column:
        cumulative_count = zeroifnull("quicker") + col("rows")
        return F.min(when(100 * cumulative_count >= percent * col("all"), col("lag")))

    is_out_of_order = col("overtaken_at") < col("ingestion_timestamp")
    ranked = apply_with_skew_split(
        arrivals, find_skewed_keys(arrivals, ["turbine_id"]), add_running_stats
    )
    return ranked.groupBy("turbine_id").agg(
        F.sum("rows").alias("row_count"),
        lag_percentile(50).alias("median_lag_hours"),
        lag_percentile(95).alias("p95_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        sum_where("rows", where=is_out_of_order).alias("out_of_order_rows"),
    )


def measure_settlement(
    validated: DataFrame, waits: Sequence[int] = (6, 24, 72, 168)
) -> DataFrame:
    """Count arrived and settled turbine-hours per measurement date, `waits` hours after it ends.

    A turbine-hour arrives with its first valid record and settles once it reaches its current
    values; unchanged duplicates don't reset this. Arrived and settled metrics are null for waits
    that extend past the latest ingestion timestamp.
    """
    day_end = date_add(DATE_COLUMN, 1).cast("timestamp")
    versions = build_reading_history(validated).withColumn(
        DATE_COLUMN, to_date("timestamp")
    )
    last_ingestion = validated.agg(F.max("ingestion_timestamp")).scalar()

    def aggregate_progress(wait_hours: int) -> Column:
        is_on_time = hours_between(day_end, "valid_from") <= wait_hours
        return struct(
            lit(wait_hours).alias("waited_hours"),
            count_if("is_current").alias("turbine_hours"),
            count_if(is_on_time & (col("version_no") == 1)).alias("arrived_hours"),
            count_if(is_on_time & col("is_current")).alias("settled_hours"),
        )

    has_passed = col("has_passed")
    return (
        versions.groupBy(DATE_COLUMN)
        .agg(array(*map(aggregate_progress, waits)).alias("progress"))
        .select(DATE_COLUMN, inline("progress"))
        .withColumn(
            "has_passed", hours_between(day_end, last_ingestion) >= col("waited_hours")
        )
        .withColumn("arrived_hours", when(has_passed, col("arrived_hours")))
        .withColumn("settled_hours", when(has_passed, col("settled_hours")))
        .withColumn("arrived_pct", 100 * col("arrived_hours") / col("turbine_hours"))
    )


def build_reading_history(validated: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each turbine-hour's readings, versioned by ingestion time.

    An unchanged duplicate doesn't create a version, but reverting to earlier values does.
    """
    ingestion_column, *tie_breakers = silver.RECENCY_COLUMNS

    def build_versions(records: DataFrame, is_skewed: bool) -> DataFrame:
        def add_aggregates(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
            return with_running_aggregates(
                df,
                TURBINE_DAY_HOUR_KEY,
                ["valid_from"],
                aggregates,
                in_blocks=is_skewed,
            )

        latest = silver.with_parsed_readings(
            keep_latest(
                records, [*TURBINE_DAY_HOUR_KEY, ingestion_column], tie_breakers
            )
        )
        states = latest.select(
            *TURBINE_DAY_HOUR_KEY,
            col(ingestion_column).alias("valid_from"),
            struct(*READING_COLUMNS).alias("state"),
        )
        timestamped_state = struct("valid_from", "state")
        with_previous = add_aggregates(
            states, previous=RunningAggregate("max", timestamped_state, "before")
        )
        return add_aggregates(
            with_previous.filter(~equal_null("previous.state", "state")).drop(
                "previous"
            ),
            earlier_versions=RunningAggregate("sum", lit(1), "before"),
            valid_to=RunningAggregate("min", "valid_from", "after"),
        )

    valid = validated.filter("is_valid").select(
        *TURBINE_DAY_HOUR_KEY, *silver.RECENCY_COLUMNS
    )
    versions = SharedPartitioning.of(validated, TURBINE_DAY_KEY, packed=True).apply(
        valid, build_versions
    )
    return versions.select(
        *TURBINE_HOUR_KEY,
        (zeroifnull("earlier_versions") + 1).cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def find_restatements(
    validated: DataFrame, settings: Settings, *, deadline_hours: int = 48
) -> DataFrame:
    """Find turbine-windows whose count, average or anomaly flag changed due to late-arriving rows.

    The early snapshot uses only rows ingested less than `deadline_hours` after their day began.
    Both the early and final snapshots are deduplicated and imputed in a single shuffle.
    """
    day_start = date_trunc("day", "timestamp")
    is_on_time = hours_between(day_start, "ingestion_timestamp") < deadline_hours
    # Use a generator because, unlike `unpivot`, Spark knows that it preserves partitioning.
    snapshots = array(
        *(
            struct(lit(name).alias("edition"), col(name).alias("winner"))
            for name in _SNAPSHOTS
        )
    )

    def compute_snapshot_averages(records: DataFrame, _: bool) -> DataFrame:
        latest = (
            records.groupBy(*TURBINE_DAY_HOUR_KEY)
            .agg(
                latest_record_agg(silver.RECENCY_COLUMNS, [], among=is_on_time).alias(
                    "early"
                ),
                latest_record_agg(silver.RECENCY_COLUMNS, []).alias("final"),
            )
            .select(*TURBINE_DAY_HOUR_KEY, inline(snapshots))
            .filter(isnotnull("winner"))
            .select(*TURBINE_DAY_HOUR_KEY, "edition", "winner.*")
        )
        measurements = silver.impute_and_drop_incomplete(
            silver.with_parsed_readings(latest), "edition"
        )
        return gold.compute_window_averages(measurements, settings, "edition")

    averages = SharedPartitioning.of(validated, TURBINE_DAY_KEY).apply(
        silver.select_valid_rows(validated), compute_snapshot_averages
    )
    peer_group_keys = ["edition", "window_start"]
    scored = score_against_peers(
        materialize(averages), peer_group_keys, AVG_POWER_COLUMN, settings.sigma
    )

    pivoted = scored.groupBy("window_start", "turbine_id").agg(
        *(
            F.max(when(col("edition") == snapshot, col(metric))).alias(
                f"{snapshot}_{metric}"
            )
            for metric in ("observed_count", AVG_POWER_COLUMN, "is_anomaly")
            for snapshot in _SNAPSHOTS
        )
    )
    has_changed = (
        (col("early_observed_count") != col("final_observed_count"))
        | (col("early_is_anomaly") != col("final_is_anomaly"))
        | (
            F.abs(col(f"early_{AVG_POWER_COLUMN}") - col(f"final_{AVG_POWER_COLUMN}"))
            > _TOLERANCE_MW
        )
    )
    count_columns = [f"{snapshot}_observed_count" for snapshot in _SNAPSHOTS]
    return pivoted.fillna(0, count_columns).fillna(False).filter(has_changed)
