"""Detect schema drift in logger output: changed headers, field formats and unexpected fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    nvl,
    struct,
    to_date,
    when,
)

from gustline.functions.csv_text import first_line, header_names
from gustline.functions.parsing import is_blank, object_keys
from gustline.functions.stats import sum_where
from gustline.operators.crowding import apply_with_skew_split, find_skewed_keys
from gustline.operators.running import RunningAggregate, with_running_aggregates
from gustline.plans.validation import FIELD_PARSERS
from gustline.telemetry import RESCUED_COLUMN, TEXT_FIELDS

UNREADABLE = "(unreadable)"


def compare_headers(file_versions: DataFrame) -> DataFrame:
    """Compare each file version's header with the expected header and the previous version's."""
    headers = file_versions.select(
        "file_path",
        "modified_at",
        header_names(first_line(col("content"))).alias("names"),
    )
    previous_header_agg = {
        "previous": RunningAggregate("max", struct("modified_at", "names"), "before")
    }

    def add_previous_header(df: DataFrame, is_skewed: bool) -> DataFrame:
        return with_running_aggregates(
            df, ["file_path"], ["modified_at"], previous_header_agg, in_blocks=is_skewed
        )

    with_previous = apply_with_skew_split(
        headers, find_skewed_keys(file_versions, ["file_path"]), add_previous_header
    )
    expected = lit(list(TEXT_FIELDS))
    unknown = F.filter("names", lambda name: ~name.isin(*TEXT_FIELDS))
    is_reordered = array_intersect("names", expected) != array_intersect(
        expected, "names"
    )
    return with_previous.select(
        "file_path",
        "modified_at",
        array_join(array_except(expected, "names"), ",").alias("missing_columns"),
        array_join(unknown, ",").alias("unknown_columns"),
        is_reordered.alias("is_reordered"),
        nvl(col("previous.names") != col("names"), lit(False)).alias("header_changed"),
    )


def profile_raw_fields(raw: DataFrame) -> DataFrame:
    """Count null, blank, malformed, parsed and distinct values per ingestion date and field.

    Also reports the maximum length. Values are pre-aggregated to avoid parsing duplicates.
    """
    ingestion_date = to_date("ingestion_timestamp").alias("ingestion_date")
    value_counts = (
        raw.unpivot([ingestion_date], list(TEXT_FIELDS), "field_name", "text")
        .groupBy("ingestion_date", "field_name", "text")
        .count()
    )
    text = col("text")
    is_parseable = coalesce(
        *(
            when(col("field_name") == field, parser(text).isNotNull())
            for field, parser in FIELD_PARSERS.items()
        )
    )
    parse_status = (
        when(text.isNull(), "null")
        .when(is_blank(text), "blank")
        .when(is_parseable, "parsed")
        .otherwise("malformed")
    )
    status_counts = (
        sum_where("count", where=col("kind") == status).alias(f"{status}_count")
        for status in ("null", "blank", "malformed", "parsed")
    )
    return (
        value_counts.withColumn("kind", parse_status)
        .groupBy("ingestion_date", "field_name")
        .agg(
            *status_counts,
            count(text).alias("distinct_texts"),
            F.max(length(text)).alias("max_length"),
        )
    )


def count_rescued_fields(raw: DataFrame) -> DataFrame:
    """Return row and file counts, first and last seen times, and max payload length per rescued field."""
    rescued_data = col(RESCUED_COLUMN)
    field_names = coalesce(object_keys(rescued_data), array(lit(UNREADABLE)))
    return (
        raw.filter(~is_blank(rescued_data))
        .withColumn("text_length", length(rescued_data))
        .withColumn("field_name", explode(field_names))
        .groupBy("field_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("ingestion_timestamp").alias("first_seen_at"),
            F.max("ingestion_timestamp").alias("last_seen_at"),
            F.max("text_length").alias("max_text_length"),
        )
    )
