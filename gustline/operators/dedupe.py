"""Deduplicate by keeping the latest record for each key.

`recency` lists the columns that order a key's duplicates, most significant first. The record with
the greatest values is kept, and nulls sort lowest. Only interchangeable rows should tie, so that a
recomputed partition selects the same record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from gustline.functions.stats import sum_where
from gustline.operators.crowding import (
    SkewedKeys,
    SharedPartitioning,
    repartition_by_keys,
)
from gustline.session import HOT_KEY_ROWS, get_shuffle_partitions

DUPLICATE_COUNT_COL = "duplicate_count"
LAST_LOAD_COL = "last_load"

# Skewed groups are salted into many small buckets. Rows that may still be latest get a null salt.
SALT_COL = "lane"
_SALT_BUCKETS_AT_THRESHOLD = 20


def latest_record_agg(
    recency: Sequence[str], value_cols: Sequence[str], among: Column | None = None
) -> Column:
    """Aggregate a group to its latest record, as a struct of the recency and value columns."""
    record = struct(*dict.fromkeys([*recency, *value_cols]))
    return F.max(record if among is None else when(among, record))


def keep_latest(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, with the key's row count as `duplicate_count`.

    Map-side aggregation leaves one row per key and task before the shuffle, which avoids skew.
    """
    latest_record = latest_record_agg(
        recency, [name for name in df.columns if name not in keys]
    )
    return (
        df.groupBy(*keys)
        .agg(latest_record.alias("winner"), count("*").alias(DUPLICATE_COUNT_COL))
        .select(*keys, "winner.*", DUPLICATE_COUNT_COL)
    )


def merge_latest(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    load_no: int,
    partitioning: SharedPartitioning | None = None,
) -> DataFrame:
    """Upsert a load into the existing records, keeping the latest per key and updating the counts.

    Each record tracks the last load merged into it, and only later loads add to its count. The merge
    is therefore idempotent: replaying a load, after a failure or by mistake, never double-counts.
    """
    latest_record = latest_record_agg(
        recency, [name for name in incoming_df.columns if name not in keys]
    )
    added_count = when(F.max(LAST_LOAD_COL) >= load_no, 0).otherwise(
        count_if(isnull(LAST_LOAD_COL))
    )

    def deduplicate(df: DataFrame, _: bool) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(
                latest_record.alias("winner"),
                (sum_where(DUPLICATE_COUNT_COL) + added_count).alias(
                    DUPLICATE_COUNT_COL
                ),
                greatest(F.max(LAST_LOAD_COL), lit(load_no)).alias(LAST_LOAD_COL),
            )
            .select(*keys, "winner.*", DUPLICATE_COUNT_COL, LAST_LOAD_COL)
        )

    combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
    return (
        partitioning.apply(combined_df, deduplicate)
        if partitioning
        else deduplicate(combined_df, False)
    )


def mark_latest(
    df: DataFrame,
    group: Sequence[str],
    within: Sequence[str],
    recency: Sequence[str],
    *,
    competes: Column,
    crowded: SkewedKeys | None,
    row_count: int = 0,
    together: Sequence[str] = (),
    packed: bool = False,
) -> DataFrame:
    """Keep every row, adding `is_latest` and, for the latest records, `duplicate_count`.

    The output is partitioned and sorted by `group` and the salt column `lane`, which is null for
    all latest records. A window over these columns needs no further shuffle.

    Args:
        group: The leading columns of the deduplication key, used as the shuffle key.
        within: The remaining columns of the deduplication key.
        competes: Predicate for the rows to rank and count. Other rows only pass through.
        crowded: Skewed groups, too large for one task. Their rows are first ranked within salt
            buckets, and only each bucket's latest record per key enters the final ranking.
        row_count: The number of rows, if known, used to size the shuffle.
        together: A subset of the `group` columns to use as the shuffle key instead.
        packed: Whether the rows are parsed raw lines, which can be packed for the shuffle.
    """
    df = df.withColumns(
        {"is_latest": competes, DUPLICATE_COUNT_COL: lit(1).cast("bigint")}
    )
    df = df.withColumn(SALT_COL, lit(0))
    if crowded is not None:
        non_skewed_df, skewed_df = crowded.split(df)
        df = non_skewed_df.unionByName(
            _flag_latest_in_window(
                _salt_within_partitions(skewed_df), group, within, recency
            )
        )
    final_pass_df = df.withColumn(SALT_COL, when(~col("is_latest"), col(SALT_COL)))
    final_pass_df = repartition_by_keys(
        final_pass_df, [*(together or group), SALT_COL], row_count, packed=packed
    )
    return _flag_latest_in_window(final_pass_df, group, within, recency)


def _salt_within_partitions(df: DataFrame) -> DataFrame:
    """Split each partition into salt buckets, sorting first so task retries are deterministic."""
    bucket_size = max(HOT_KEY_ROWS.of(df.sparkSession) // _SALT_BUCKETS_AT_THRESHOLD, 2)
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    salt = floor(monotonically_increasing_id() / bucket_size)
    salted_df = df.sortWithinPartitions(row_hash).withColumn(SALT_COL, salt)
    # Duplicates compress so well that AQE would otherwise coalesce all buckets into a few tasks.
    return salted_df.repartition(get_shuffle_partitions(df.sparkSession), SALT_COL)


def _flag_latest_in_window(
    df: DataFrame, group: Sequence[str], within: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group, SALT_COL, *within, "is_latest").orderBy(
        *map(desc, recency)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.withColumns(
        {
            "copy_rank": row_number().over(window),
            DUPLICATE_COUNT_COL: F.sum(DUPLICATE_COUNT_COL).over(full_window),
        }
    )
    is_latest = col("is_latest") & (col("copy_rank") == 1)
    flagged_df = ranked_df.withColumns(
        {
            "is_latest": is_latest,
            DUPLICATE_COUNT_COL: when(is_latest, col(DUPLICATE_COUNT_COL)),
        }
    )
    return flagged_df.drop("copy_rank")
