"""The bronze, silver and gold tables that the jobs publish."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

from gustline.session import configure
from gustline.sources import storage
from gustline.sources.scratch import register_cleanup, create_scratch_folder
from gustline.sources.tables import Table, quote_identifier


@dataclass(frozen=True)
class Warehouse:
    """Names and locations of the tables.

    Attributes:
        root: The root directory. Each table is stored under it at `<schema>/<table>`.
        bronze: The schema for raw data.
        silver: The schema for cleaned data.
        gold: The schema for reports.
        catalog: The catalog that contains the schemas.
    """

    spark: SparkSession
    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    catalog: str = "spark_catalog"

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("a warehouse needs a root folder")
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, uniquely named warehouse for a one-off run.

        Its schemas are dropped when its directory is cleaned up, if the session is still active.
        """
        prefix = f"scratch_{uuid4().hex[:12]}"
        schemas = {layer: f"{prefix}_{layer}" for layer in ("bronze", "silver", "gold")}
        warehouse = cls(spark, create_scratch_folder(spark), **schemas)

        def drop_schemas() -> None:
            if SparkSession.getActiveSession():
                for schema in schemas.values():
                    spark.sql(
                        f"DROP SCHEMA IF EXISTS {quote_identifier(warehouse.catalog, schema)} CASCADE"
                    )

        register_cleanup(drop_schemas)
        return warehouse

    def create_schemas(self) -> None:
        """Create each layer's schema if it doesn't exist."""
        for schema in (self.bronze, self.silver, self.gold):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.catalog, schema)} LOCATION :folder",
                args={"folder": f"{self._location}/{schema}"},
            )

    def table(self, schema: str, name: str) -> Table:
        location = f"{self._location}/{schema}/{name}"
        return Table(self.spark, quote_identifier(self.catalog, schema, name), location)

    @cached_property
    def _location(self) -> str:
        """The fully qualified root. The catalog resolves relative paths under its own directory."""
        return storage.qualified_path(self.spark, self.root)

    @property
    def raw(self) -> Table:
        """Every ingested line, as text, with its lineage."""
        return self.table(self.bronze, "turbine_raw")

    @property
    def loaded_files(self) -> Table:
        """The file versions ingested into the raw table."""
        return self.table(self.bronze, "loaded_files")

    @property
    def unreadable_files(self) -> Table:
        """The file versions that the last ingest couldn't read, with the reason."""
        return self.table(self.bronze, "unreadable_files")

    @property
    def measurements(self) -> Table:
        """One valid, complete row per turbine-hour."""
        return self.table(self.silver, "measurements")

    @property
    def rejects(self) -> Table:
        """Every raw row excluded from the measurements, with its rejection reasons."""
        return self.table(self.silver, "rejects")

    @property
    def gaps(self) -> Table:
        """Every expected turbine-hour without a measurement."""
        return self.table(self.silver, "gaps")

    @property
    def merged_loads(self) -> Table:
        """The raw loads merged into the silver tables, with the days that they cover."""
        return self.table(self.silver, "merged_loads")

    @property
    def revisions(self) -> Table:
        """The turbine-hours changed by each merged load."""
        return self.table(self.silver, "revisions")

    @property
    def power_summary(self) -> Table:
        """Power statistics and completeness per turbine and window."""
        return self.table(self.gold, "power_summary")

    @property
    def power_anomalies(self) -> Table:
        """Each turbine's average power per window, scored against all turbines."""
        return self.table(self.gold, "power_anomalies")
