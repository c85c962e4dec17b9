"""Reports on rejection reasons and the resulting data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_trunc,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    to_date,
    when,
)

from gustline.functions.stats import sum_where
from gustline.operators.lookup import join_lookup
from gustline.operators.rules import split_codes
from gustline.operators.sampling import sample_per_group
from gustline.plans.silver import Outcome
from gustline.plans.validation import MISROUTED_CODE, UNLISTED_CODE
from gustline.sources.fleet import Fleet
from gustline.sources.scratch import materialize
from gustline.telemetry import RAW_TEXT_COLUMNS, TURBINE_HOUR_KEY, MISSING_READING_CODES


def count_error_codes(rejects: DataFrame) -> DataFrame:
    """Count rejects, single-error rejects, turbines and files per ingestion date and error code."""
    is_sole_cause = size("validation_errors") == 1
    counts_by_source = (
        rejects.withColumn("error_code", explode("validation_errors"))
        .groupBy(
            to_date("ingestion_timestamp").alias("ingestion_date"),
            "error_code",
            "turbine_id",
            "source_file",
        )
        .agg(count("*").alias("rows"), count_if(is_sole_cause).alias("sole_rows"))
    )
    return counts_by_source.groupBy("ingestion_date", "error_code").agg(
        F.sum("rows").alias("reject_rows"),
        F.sum("sole_rows").alias("sole_cause_rows"),
        count_distinct("turbine_id").alias("turbine_count"),
        count_distinct("source_file").alias("file_count"),
    )


def score_source_files(ledger: DataFrame) -> DataFrame:
    """Return row counts by outcome, load count and latest ingestion time per source file."""
    return ledger.groupBy("source_file").agg(
        count("*").alias("raw_rows"),
        *(count_if(outcome.applies).alias(f"{outcome}_rows") for outcome in Outcome),
        count_distinct("ingestion_timestamp").alias("load_count"),
        F.max("ingestion_timestamp").alias("last_ingested_at"),
    )


def find_misrouted_turbines(validated: DataFrame) -> DataFrame:
    """Count misrouted rows and lost hours per registered turbine and incorrect source group.

    An hour is lost if a misrouted row was otherwise valid and the hour has no valid row at all.
    """
    route_key = ["turbine_id", "source_group_id", "expected_source_group_id"]
    misrouted_hours = materialize(
        validated.filter("is_listed AND source_group_id != expected_source_group_id")
        .groupBy(*route_key, "timestamp")
        .agg(
            count("*").alias("rows"),
            bool_or(col("error_codes") == MISROUTED_CODE).alias("was_usable"),
        )
    )
    candidate_hours = materialize(
        misrouted_hours.filter("was_usable").select(*TURBINE_HOUR_KEY).distinct()
    )
    valid_rows = validated.filter("is_valid").select(*TURBINE_HOUR_KEY)
    valid_hours = join_lookup(valid_rows, candidate_hours, TURBINE_HOUR_KEY).distinct()
    return (
        misrouted_hours.join(
            valid_hours.withColumn("arrived", lit(True)), TURBINE_HOUR_KEY, "left"
        )
        .groupBy(*route_key)
        .agg(
            F.sum("rows").alias("misrouted_rows"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            count_if(col("was_usable") & isnull("arrived")).alias("lost_hours"),
        )
    )


def explain_gaps(gaps: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return each gap's cause and a summary of the rejects timestamped anywhere in its hour."""
    hour = date_trunc("hour", "timestamp").alias("timestamp")
    reject_counts = (
        rejects.select(
            "turbine_id", hour, posexplode("validation_errors").alias("place", "code")
        )
        .groupBy(*TURBINE_HOUR_KEY, "code")
        .agg(count_if(col("place") == 0).alias("rows"))
    )
    cause = (
        when(bool_or(col("code").isin(*MISSING_READING_CODES.values())), "unfillable")
        .when(count("code") > 0, "invalid")
        .otherwise("never_sent")
    )
    return (
        gaps.join(reject_counts, TURBINE_HOUR_KEY, "left")
        .groupBy(*TURBINE_HOUR_KEY)
        .agg(
            cause.alias("cause"),
            sum_where("rows").alias("reject_rows"),
            array_join(sort_array(collect_list("code")), ",").alias("error_codes"),
        )
    )


def sample_invalid_rows(
    validated: DataFrame, *, per_code: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample per error code, with the code's total row count."""
    text_columns = (*RAW_TEXT_COLUMNS, "source_file")
    row_counts = materialize(
        validated.select(
            explode(split_codes(col("error_codes"))).alias("error_code"), *text_columns
        )
        .groupBy("error_code", *text_columns)
        .count()
    )
    code_totals = row_counts.groupBy("error_code").agg(
        F.sum("count").alias("code_rows")
    )
    sampled = sample_per_group(row_counts, ["error_code"], "count", per_code, seed)
    return sampled.join(code_totals, "error_code").select(
        "error_code", "sample_no", "code_rows", *text_columns
    )


def compare_with_register(validated: DataFrame, fleet: Fleet) -> DataFrame:
    """Find turbine mismatches between the fleet register and the raw data.

    `finding` is 'unlisted' for an unregistered id with otherwise valid rows, 'never_sent' for a
    registered turbine with no rows, and 'never_valid' for one with only invalid rows.
    """
    turbine_stats = (
        validated.filter(isnotnull("turbine_id"))
        .groupBy("turbine_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("error_codes").isin("", UNLISTED_CODE)).alias("usable_rows"),
            F.max("ingestion_timestamp").alias("last_ingested_at"),
        )
    )
    registered = fleet.register.select("turbine_id", lit(True).alias("is_listed"))
    finding = when(~col("is_listed"), "unlisted").when(
        col("raw_rows") == 0, "never_sent"
    )
    return (
        turbine_stats.join(registered, "turbine_id", "full")
        .fillna({"raw_rows": 0, "usable_rows": 0, "is_listed": False})
        .filter(col("is_listed") == (col("usable_rows") == 0))
        .withColumn("finding", finding.otherwise("never_valid"))
        .drop("is_listed")
    )
