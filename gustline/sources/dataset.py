"""A directory of input tables, each stored as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gustline.session import configure
from gustline.sources.fleet import Fleet


class Dataset:
    """The input tables of one fleet, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def fleet(self) -> Fleet:
        """The turbines that are expected to report, with farm, model and rated power."""
        return Fleet(self.table("turbines"))

    @cached_property
    def landing_files(self) -> DataFrame:
        """Every version of every landing CSV file, with its full content."""
        return self.table("landing_files")

    @cached_property
    def raw(self) -> DataFrame:
        """All ingested CSV rows, as strings, with lineage columns."""
        return self.table("turbine_raw")

    @cached_property
    def backfill(self) -> DataFrame:
        """Raw rows recovered from loggers' memory cards, without lineage timestamps."""
        return self.table("turbine_backfill")

    @cached_property
    def readings(self) -> DataFrame:
        """Typed, archived readings: at most one row per turbine-hour, with nulls not imputed."""
        return self.table("turbine_readings")

    @cached_property
    def limits(self) -> DataFrame:
        """Each turbine's operating wind speed range, where known."""
        return self.table("turbine_limits")

    @cached_property
    def inspections(self) -> DataFrame:
        """Service inspections and whether each found a fault."""
        return self.table("inspections")
