"""Detect skewed keys, which have too many rows for one task, so that operators can split them.

Detection uses a sample. It only selects which of two exact methods is applied to a key, so sampling
never affects the results.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    grouping_id,
    lit,
    nvl,
)

from gustline.operators.packing import shuffle_packed
from gustline.session import HOT_KEY_ROWS, TASK_ROWS, get_shuffle_partitions

# The sample is sized so that a key at the skew threshold appears about this many times.
_SAMPLE_HITS_AT_THRESHOLD = 100
_KEYS_PER_PARTITION = 4


@dataclass(frozen=True)
class SkewedKeys:
    """A small, fixed set of skewed keys, each with its number of salt buckets (`slices`)."""

    keys: Sequence[str]
    listing: DataFrame

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows by key into (non-skewed, skewed)."""
        return self._join(rows, "left_anti"), self._join(rows, "left_semi")

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add `slices`, the number of salt buckets, which is 1 for non-skewed keys."""
        return self._join(rows, "left").select(
            rows["*"], nvl("slices", lit(1)).alias("slices")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        conditions = (col(key).eqNullSafe(col(f"crowded_{key}")) for key in self.keys)
        return rows.join(
            broadcast(self.listing), reduce(operator.and_, conditions), how
        )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
    """Return the keys that are skewed enough to split, or None if there are none.

    A skewed key has more than `spark.gustline.crowdRows` rows and exceeds a quarter of an average
    shuffle partition. There are thus at most four per partition, which bounds the broadcast size.
    """
    spark = rows.sparkSession
    hot_key_rows = HOT_KEY_ROWS.of(spark)
    min_hits = min(hot_key_rows, _SAMPLE_HITS_AT_THRESHOLD)
    max_keys = _KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    key_aliases = [f"crowded_{key}" for key in keys]
    # The first row is the sample's grand total, followed by the most frequent keys. The total row
    # has null keys, which Arrow allows for a struct only if the struct's fields are nullable too.
    nullable_schema = rows.select(*keys).schema.toNullable()
    counts = (
        rows.select(
            *(col(field.name).cast(field.dataType) for field in nullable_schema)
        )
        .toDF(*key_aliases)
        .sample(min_hits / hot_key_rows, seed=0)
        .groupingSets([key_aliases, []], *key_aliases)
        .agg(count("*").alias("hits"), (grouping_id() > 0).alias("is_total"))
        .filter(col("hits") > min_hits)
        .orderBy(desc("is_total"), desc("hits"))
        .limit(max_keys + 1)
        .toArrow()
    )
    total_hits, *key_hits = counts["hits"].to_pylist() or [0]
    threshold = max(min_hits, total_hits / max_keys)
    bucket_counts = [
        math.ceil(hits / threshold) for hits in key_hits if hits > threshold
    ]
    if not bucket_counts:
        return None
    skew_table = (
        counts.select(key_aliases)
        .slice(1, len(bucket_counts))
        .append_column("slices", [bucket_counts])
    )
    return SkewedKeys(keys, spark.createDataFrame(skew_table))


def find_skewed_keys_lazily(rows: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Return the keys with more than `spark.gustline.crowdRows` rows, without triggering a job.

    The query plan counts all rows instead of sampling, so every evaluation finds the same keys.
    """
    grouped = rows.groupBy(*(col(key).alias(f"crowded_{key}") for key in keys))
    num_buckets = ceil(count("*") / HOT_KEY_ROWS.of(rows.sparkSession)).alias("slices")
    return SkewedKeys(keys, grouped.agg(num_buckets).filter("slices > 1"))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int = 0, *, packed: bool = False
) -> DataFrame:
    """Shuffle rows by keys, into enough partitions to sort `row_count` rows without spilling.

    Args:
        packed: Whether the rows are parsed raw lines, which can be packed for the shuffle.
    """
    if packed:
        return shuffle_packed(
            rows, keys, lambda df: repartition_by_keys(df, keys, row_count)
        )
    num_partitions = math.ceil(row_count / TASK_ROWS.of(rows.sparkSession))
    # Set the count explicitly: AQE coalesces by compressed size, giving millions of rows per task.
    if num_partitions > 1:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(max(num_partitions, parallelism), *keys)
    return rows.repartition(*keys)


def apply_with_skew_split(
    rows: DataFrame,
    skewed_keys: SkewedKeys | None,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform(df, is_skewed)` to non-skewed and skewed keys separately, then union."""
    if skewed_keys is None:
        return transform(rows, False)
    non_skewed_df, skewed_df = skewed_keys.split(rows)
    return transform(non_skewed_df, False).unionByName(transform(skewed_df, True))


@dataclass(frozen=True)
class SharedPartitioning:
    """A single shuffle by coarse keys, reused by aggregations and windows whose keys include them.

    Adjacent rows stay co-located and so compress well, and nothing is sorted before the shuffle.
    """

    keys: Sequence[str]
    crowded: SkewedKeys | None
    row_count: int
    packed: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        unit: Sequence[str] = (),
        packed: bool = False,
    ) -> Self:
        """Count the rows and detect skew on the `unit` columns, which default to `keys`."""
        return cls(keys, find_skewed_keys(rows, unit or keys), rows.count(), packed)

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        """Like `apply_with_skew_split`, but repartition the non-skewed rows first.

        Skewed keys aren't repartitioned, so partial aggregation can reduce them before a shuffle.
        """

        def repartition_and_transform(df: DataFrame, is_skewed: bool) -> DataFrame:
            if not is_skewed:
                df = repartition_by_keys(
                    df, self.keys, self.row_count, packed=self.packed
                )
            return transform(df, is_skewed)

        return apply_with_skew_split(rows, self.crowded, repartition_and_transform)
