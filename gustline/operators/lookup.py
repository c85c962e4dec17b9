"""Skew-aware many-to-one joins, for when a single key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gustline.functions.stats import sum_where
from gustline.operators.crowding import find_skewed_keys
from gustline.session import BROADCAST_BYTES
from gustline.sources.scratch import materialize

_WORD_BYTES = 8
# Assumed ratio of a table's in-memory size to its size on disk.
_MEMORY_EXPANSION_FACTOR = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def measure_size_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's approximate in-memory size by scanning its rows."""
    size_bytes = count("*") * (_WORD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            size_bytes += sum_where(octet_length(df[field.name].cast("string")))
    return df.agg(size_bytes).first()[0]


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from plan statistics, without triggering a job."""
    return _MEMORY_EXPANSION_FACTOR * int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Inner- or left-join to a lookup table with one row per join key.

    The lookup is broadcast if it is no larger than `spark.gustline.broadcastBytes`. Otherwise both
    sides are shuffled and skewed keys are salted. The salt comes from the input partition id, so it
    is stable across task retries, and only the lookup rows of skewed keys are replicated.

    Args:
        lookup_bytes: An upper bound on the lookup's size, if known. Without it the lookup is
            read twice, so it should be materialized or cached.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_size_bytes(lookup_df)
    if lookup_bytes <= BROADCAST_BYTES.of(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)

    skewed_keys = find_skewed_keys(df, keys)
    if skewed_keys is None:
        return df.join(lookup_df, list(keys), how)
    num_buckets = col("slices")
    salted_df = skewed_keys.with_slices(df).withColumn(
        "salt", spark_partition_id() % num_buckets
    )
    replicated_df = skewed_keys.with_slices(lookup_df).withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("slices")
        .join(replicated_df.drop("slices"), [*keys, "salt"], how)
        .drop("salt")
    )


def with_group_stats(df: DataFrame, keys: Sequence[str], *stats: Column) -> DataFrame:
    """Add group aggregates to each row, without moving a whole group to one task as a window would.

    The keys must not be null. `df` is read twice.
    """
    return join_lookup(df, materialize(df.groupBy(*keys).agg(*stats)), keys)
