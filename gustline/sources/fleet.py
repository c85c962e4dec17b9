"""The register of turbines that are expected to report."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from gustline.functions.stats import ceil_div
from gustline.operators.lookup import (
    estimate_size_bytes,
    join_lookup,
    measure_size_bytes,
)
from gustline.session import BROADCAST_BYTES, configure


def source_group(turbines_per_file: int) -> Column:
    """Return the expected source group of a row's turbine: ids 1 to n form group 1, and so on."""
    return ceil_div(col("turbine_id"), turbines_per_file)


class Fleet:
    """A fleet backed by a register table with one row per `turbine_id`.

    The register grows with the fleet, so its size is measured once to decide whether to broadcast.
    """

    def __init__(self, register: DataFrame) -> None:
        configure(register.sparkSession)
        self.register = register

    @staticmethod
    def numbered(spark: SparkSession, count: int) -> "Fleet":
        """Create a fleet with turbine ids 1 to `count`."""
        if count < 0:
            raise ValueError(f"a fleet cannot have {count} turbines")
        return _NumberedFleet(spark, count)

    def unmeasured(self) -> "Fleet":
        """Return an equivalent fleet that uses Spark's size estimate to avoid triggering a job."""
        return _UnsizedFleet(self.register)

    def describe(
        self, df: DataFrame, *columns: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join register columns to `df`, dropping unregistered turbines unless `how` is 'left'."""
        lookup = self.register.select("turbine_id", *columns)
        return join_lookup(
            df, lookup, ["turbine_id"], how, lookup_bytes=self._register_bytes
        )

    def mark_listed(self, df: DataFrame) -> DataFrame:
        """Add an `is_listed` flag indicating whether each row's turbine is in the register."""
        flagged = self.describe(df, lit(True).alias("is_listed"), how="left")
        return flagged.fillna({"is_listed": False})

    @cached_property
    def _register_bytes(self) -> int:
        return measure_size_bytes(self.register)


class _UnsizedFleet(Fleet):
    def describe(
        self, df: DataFrame, *columns: Column | str, how: str = "inner"
    ) -> DataFrame:
        lookup = self.register.select("turbine_id", *columns)
        can_broadcast = estimate_size_bytes(lookup) <= BROADCAST_BYTES.of(
            df.sparkSession
        )
        return df.join(
            broadcast(lookup) if can_broadcast else lookup, "turbine_id", how
        )


class _NumberedFleet(Fleet):
    """A fleet with consecutive ids, where membership is a range check instead of a join."""

    def __init__(self, spark: SparkSession, count: int) -> None:
        super().__init__(spark.range(1, count + 1).toDF("turbine_id"))
        self._count = count

    def unmeasured(self) -> Fleet:
        return self

    def mark_listed(self, df: DataFrame) -> DataFrame:
        in_range = col("turbine_id").between(1, self._count)
        return df.withColumn("is_listed", coalesce(in_range, lit(False)))
