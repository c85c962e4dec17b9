"""Cluster hourly time series by pairwise correlation.

A correlation over only the overlapping hours of two series can't be bounded from either one alone,
so an exact result must compare every pair in a group. To avoid materializing pairs as rows, each
group is split into member tiles and time blocks. A task computes the moments of two tiles over one
block by matrix multiplication, and these are summed across blocks. The cost is therefore linear in
the length of the history.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gustline.functions.clock import hour_number
from gustline.operators.components import component_roots
from gustline.operators.lookup import join_lookup
from gustline.operators.matrices import Moments, link_correlated
from gustline.session import MATRIX_CELLS
from gustline.sources.scratch import materialize


def correlation_clusters(
    df: DataFrame,
    group_col: str,
    member_col: str,
    value_col: str,
    *,
    min_shared: int,
    threshold: float,
) -> DataFrame:
    """Return each member that has a value, its `link_count` and its cluster's minimum (`root`).

    Two members of a group are linked if they overlap for at least `min_shared` hours, neither is
    constant over those hours, and their correlation over them is at least `threshold`. Clusters are
    the connected components of these links.
    """
    max_cells = MATRIX_CELLS.of(df.sparkSession)
    cells_df = df.where(isnotnull(value_col)).select(
        group_col, member_col, hour_number("timestamp"), value_col
    )
    cells_df = cells_df.toDF("group", "member", "hour", "value")
    members_df = materialize(
        cells_df.groupBy("group", "member").agg(avg("value").alias("centre"))
    )

    def compute_block_moments(key: tuple, tiles_pdf: pd.DataFrame) -> pd.DataFrame:
        moments = Moments.of(
            *(tiles_pdf[tiles_pdf["tile"] == tile] for tile in key[1:3])
        )
        return pd.DataFrame([(*key[:3], moments.pack())])

    def find_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block_moments = (
            Moments.unpack(packed) for batch in batches for packed in batch["moments"]
        )
        yield link_correlated(
            reduce(Moments.plus, block_moments), min_shared, threshold
        )

    # Mean-centring preserves correlations and avoids precision loss in the sums.
    centred_df = join_lookup(cells_df, members_df, ["group", "member"]).selectExpr(
        "group", "member", "hour", "value - centre AS value"
    )
    block_schema = f"{cells_df.select('group').schema.toDDL()}, low bigint, high bigint, moments binary"
    links_df = materialize(
        join_lookup(centred_df, _plan_tiles(members_df, max_cells), ["group"])
        .withColumn("tile", pmod(xxhash64("member"), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .withColumn("block", floor(col("hour") / col("block_hours")))
        .drop("tiles", "partner", "block_hours")
        .groupBy("group", "low", "high", "block")
        .applyInPandas(compute_block_moments, block_schema)
        .groupBy("group", "low", "high")
        .applyInPandas(find_links, "member bigint, links bigint, root bigint")
    )
    link_counts_df = links_df.groupBy(col("member").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return link_counts_df.join(
        component_roots(links_df, "member", "root"), "node", "left"
    ).select(
        col("node").alias(member_col),
        col("links").alias("link_count"),
        coalesce("root", "node").alias("root"),
    )


def _plan_tiles(members_df: DataFrame, max_cells: int) -> DataFrame:
    """Choose each group's tile count and hours per block so that the matrices fit in a task."""
    num_tiles = ceil(count("*") / math.isqrt(max_cells))
    block_hours = ceil(max_cells * num_tiles / count("*")).alias("block_hours")
    return materialize(
        members_df.groupBy("group").agg(num_tiles.alias("tiles"), block_hours)
    )
