"""Parquet catalog tables with idempotent writes that preserve existing data on failure."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gustline.operators.turbine_days import TurbineDaySet
from gustline.sources import storage
from gustline.sources.scratch import scratch_scope
from gustline.sources.staging import Staging
from gustline.telemetry import DATE_COLUMN, LOAD_ID_COLUMN

# Globs for the entries in a table directory: all that Spark would read, and those that it writes.
_VISIBLE_ENTRY_GLOB = "[!_.]*"
_TABLE_ENTRY_GLOB = "{part-*.parquet,*=*}"
# Placeholder partition values, by type, for the schema-only file of an empty table.
_PLACEHOLDERS = {"date": "1970-01-01", "int": "0", "string": "none"}

# 4,096 consecutive turbine IDs share a partition. Range numbers wrap around at 256, which caps
# the number of partitions per day even when IDs are sparse.
_RANGE_COLUMN = "turbine_range"
_RANGE_BITS, _RANGES = 12, 256

# A block is one such run of IDs. Shuffling by block and day aligns rows with table partitions.
BLOCK_COLUMN = "turbine_block"
BLOCK_DAY_KEY = [BLOCK_COLUMN, DATE_COLUMN]


def quote_identifier(*parts: str) -> str:
    """Build a multi-part SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def collect_days(rows: DataFrame) -> list[date]:
    """Collect the distinct dates in sorted order. The result is small regardless of fleet size."""
    return sorted(
        row[DATE_COLUMN] for row in rows.select(DATE_COLUMN).distinct().collect()
    )


def with_block(rows: DataFrame) -> DataFrame:
    """Add a column with each row's turbine block number."""
    return rows.withColumn(BLOCK_COLUMN, shiftright("turbine_id", _RANGE_BITS))


def repartition_by_block_day(rows: DataFrame) -> DataFrame:
    """Repartition by block and day to restore the clustering lost in a join."""
    return with_block(rows).hint("rebalance", *BLOCK_DAY_KEY).drop(BLOCK_COLUMN)


def collect_partition_paths(
    rows: DataFrame, by: Sequence[str] = (DATE_COLUMN,)
) -> list[str]:
    """The parts in which rows belong, such as `measurement_date=2025-03-10/turbine_range=0`."""
    df, partition_columns = _with_partition_columns(rows, by)
    return sorted(
        path for (path,) in df.select(_folder(partition_columns)).distinct().collect()
    )


@dataclass(frozen=True)
class Table:
    """An external catalog table stored at a fixed location.

    A table is either overwritten in full, written one load at a time, or updated by partition.
    It can be partitioned by day or load and, if it has a `turbine_id`, by turbine range. A failed
    write leaves the existing data unchanged. Only one writer at a time is supported.
    """

    spark: SparkSession
    name: str
    location: str

    def exists(self) -> bool:
        """Return whether the table exists, registering an earlier session's files if needed."""
        return self.spark.catalog.tableExists(self.name) or self._register_files()

    def open_for_update(self) -> bool:
        """Complete any interrupted commit and return whether the table exists. For writers only."""
        self._recover()
        return self.exists()

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._stored().drop(_RANGE_COLUMN)

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the given days, pruning all other partitions."""
        return self.read().filter(col(DATE_COLUMN).isin(list(days)))

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the partitions returned by `collect_partition_paths`, pruning all others."""
        if not parts:
            return self.read().limit(0)
        specs = list(map(_parse_partition_spec, parts))
        leading_column, *_ = partition_columns = list(specs[0])
        # The filter on the leading partition column can be pushed down to the metastore.
        pruned_df = self._stored().filter(
            col(leading_column).isin({spec[leading_column] for spec in specs})
        )
        return pruned_df.filter(_folder(partition_columns).isin(list(parts))).drop(
            _RANGE_COLUMN
        )

    def read_ranges_of(self, rows: DataFrame) -> DataFrame:
        """Read every turbine range that contains a turbine from `rows`."""
        range_ids = [
            range_id
            for (range_id,) in rows.select(_turbine_range()).distinct().collect()
        ]
        return (
            self._stored()
            .filter(col(_RANGE_COLUMN).isin(range_ids))
            .drop(_RANGE_COLUMN)
        )

    def partition_values(self) -> list[str]:
        """Return the catalog's partition values for a table partitioned by load."""
        if not self.exists():
            return []
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(name.partition("=")[2] for (name,) in partitions)

    def loads(self, exclude: Iterable[str] = ()) -> list[str]:
        """Return each `load_id` that has rows, skipping those in `exclude` without reading them."""
        candidate_ids = set(self.partition_values()).difference(exclude)
        if not candidate_ids:
            return []
        load_ids_df = (
            self.read()
            .filter(col(LOAD_ID_COLUMN).isin(candidate_ids))
            .select(LOAD_ID_COLUMN)
            .distinct()
        )
        return sorted(load_id for (load_id,) in load_ids_df.collect())

    def append(self, rows: DataFrame) -> None:
        """Append rows to an unpartitioned table. Unlike the other writes, this isn't idempotent."""
        if self.open_for_update():
            rows.write.insertInto(self.name)
        else:
            self._save(rows, [])

    def overwrite(
        self, rows: DataFrame, *, by: Sequence[str] = (), grouped: bool = False
    ) -> None:
        """Overwrite the table's data and schema. `by` partitions it for incremental updates.

        Args:
            grouped: Whether the rows are already clustered by partition and need no shuffle.
        """
        df, partition_columns = _with_partition_columns(rows, by)
        skip_shuffle = grouped or not by
        self._save(
            df if skip_shuffle else df.hint("rebalance", *partition_columns),
            partition_columns,
        )

    def put_load(
        self, rows: DataFrame, partition_column: str, load_id: int | str
    ) -> None:
        """Write one load as a partition, overwriting any earlier attempt at the same load.

        Columns are matched by name. New columns are added to the table and read as null in
        existing rows, which aren't rewritten. Columns missing from `rows` are written as null.
        """
        # Later sessions infer the partition column's type from the directory names.
        if isinstance(load_id, str) and not re.fullmatch(
            r"[A-Za-z][A-Za-z0-9_.-]*", load_id
        ):
            raise ValueError(
                f"{load_id!r} must be a letter followed by letters, digits or any of _.-"
            )
        if not self.open_for_update():
            self._save(
                rows.withColumn(partition_column, lit(load_id)), [partition_column]
            )
            return
        session = rows.sparkSession
        existing_columns = {name.lower() for name in session.table(self.name).columns}
        new_columns = StructType(
            [
                field
                for field in rows.schema
                if field.name.lower() not in existing_columns
            ]
        )
        if new_columns.fields:
            session.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
            )
        session.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION ({quote_identifier(partition_column)} = :load)"
            " BY NAME SELECT * FROM {rows}",
            args={"load": str(load_id)},
            rows=rows,
        )

    def replace_parts(
        self,
        rows: DataFrame,
        *,
        by: Sequence[str] = (DATE_COLUMN,),
        covering: Iterable[str] = (),
        grouped: bool = False,
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving all other files untouched.

        Args:
            rows: The full new contents of these partitions. May be derived from this table.
            covering: Partitions to truncate if `rows` has no data for them.
            grouped: Whether the rows are already clustered by partition and need no shuffle.
        """
        if not self.open_for_update():
            self.overwrite(rows, by=by, grouped=grouped)
            return
        df, partition_columns = _with_partition_columns(rows, by)
        if mismatched_columns := set(df.columns) ^ set(self._stored().columns):
            raise ValueError(
                f"rows and table {self.name} differ in {', '.join(sorted(mismatched_columns))}"
            )
        with self._staging.attempt(whole=False) as staging_path:
            clustered_df = df if grouped else df.hint("rebalance", *partition_columns)
            partition_paths = self._write(clustered_df, partition_columns, staging_path)
            for partition_path in sorted(set(covering).difference(partition_paths)):
                if partition_paths:
                    storage.create_folder(
                        self.spark, f"{staging_path}/{partition_path}"
                    )
                else:
                    self._write_no_rows(
                        df.drop(*partition_columns), f"{staging_path}/{partition_path}"
                    )
                partition_paths.append(partition_path)
        with self._staging.moving_in(is_own=True):
            if partition_paths:
                partition_clauses = " ".join(map(_partition_clause, partition_paths))
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
                )

    @scratch_scope()
    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        delete_if: Column | None = None,
        grouped: bool = False,
    ) -> None:
        """Upsert `rows` by key. Rows that match `delete_if` delete their key instead.

        Only the affected partitions are rewritten. `rows` is evaluated more than once.

        Args:
            grouped: Whether `rows` is clustered by partition and each key belongs to a single
                turbine-day. If so, only existing rows of the affected turbine-days are shuffled.
        """
        upserts_df = rows if delete_if is None else rows.filter(~delete_if)
        if not self.open_for_update():
            self.replace_parts(upserts_df)
        elif partition_paths := collect_partition_paths(rows):
            existing_df = self.read_parts(partition_paths)
            # Force a sort-merge join: keys compress so well that Spark, estimating from file size,
            # would broadcast millions of them.
            incoming_keys_df = rows.select(*keys).hint("merge")
            if grouped:
                affected_df, unaffected_df = TurbineDaySet(rows).split(existing_df)
                retained_df = repartition_by_block_day(
                    affected_df.join(incoming_keys_df, list(keys), "left_anti")
                ).unionByName(unaffected_df)
            else:
                retained_df = existing_df.join(
                    incoming_keys_df, list(keys), "left_anti"
                )
            self.replace_parts(
                upserts_df.unionByName(retained_df),
                covering=partition_paths,
                grouped=grouped,
            )

    def clear(self) -> None:
        """Truncate the table if it exists, preserving its schema and partitioning."""
        if self.open_for_update():
            self._save(self._stored().limit(0), self._partitions())

    @property
    def _staging(self) -> Staging:
        return Staging(self.spark, self.location)

    def _stored(self) -> DataFrame:
        if self._staging.is_ready():
            raise LookupError(
                f"table {self.name} is being swapped; retry, or repeat its job"
            )
        if not self.exists():
            raise LookupError(f"table {self.name} has not been written yet")
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _partitions(self) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def _write(
        self, rows: DataFrame, partition_columns: Sequence[str], path: str
    ) -> list[str]:
        rows.write.partitionBy(*partition_columns).parquet(path, compression="zstd")
        return self._staging.partitions(path)

    def _write_no_rows(self, template_df: DataFrame, path: str) -> None:
        """Write an empty Parquet file so that later sessions can infer an empty table's schema."""
        self.spark.createDataFrame([], template_df.schema).limit(0).write.parquet(path)

    def _save(self, rows: DataFrame, partition_columns: Sequence[str]) -> None:
        self._recover()
        count_matching = partial(storage.count_entries, self.spark, self.location)
        if count_matching(_VISIBLE_ENTRY_GLOB) > count_matching(_TABLE_ENTRY_GLOB):
            raise FileExistsError(
                f"{self.location} holds files that don't belong to a table"
            )
        with self._staging.attempt(whole=True) as staging_path:
            if (
                not self._write(rows, partition_columns, staging_path)
                and partition_columns
            ):
                column_types = dict(rows.dtypes)
                placeholder_path = "/".join(
                    f"{name}={_PLACEHOLDERS[column_types[name]]}"
                    for name in partition_columns
                )
                self._write_no_rows(
                    rows.drop(*partition_columns), f"{staging_path}/{placeholder_path}"
                )

        partition_ddl = (
            f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_columns))})"
            if partition_columns
            else ""
        )
        with self._staging.moving_in(is_own=True):
            # The table is external, so this drops only its catalog entry.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(
                f"CREATE TABLE {self.name} ({rows.schema.toNullable().toDDL()})"
                f" USING parquet {partition_ddl} LOCATION :folder",
                args={"folder": self.location},
            )
            if partition_columns:
                self.spark.catalog.recoverPartitions(self.name)

    def _recover(self) -> None:
        if self._staging.is_ready():
            with self._staging.moving_in(is_own=False):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                self._register_files()

    def _register_files(self) -> bool:
        """Register existing files in the catalog, which doesn't persist without a metastore."""
        if not storage.count_entries(self.spark, self.location, _TABLE_ENTRY_GLOB):
            return False
        try:
            self.spark.catalog.createTable(
                self.name, self.location, "parquet", mergeSchema="true"
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        if self._partitions():
            self.spark.catalog.recoverPartitions(self.name)
        return True


def _turbine_range() -> Column:
    block_id = shiftright(zeroifnull("turbine_id").cast("long"), _RANGE_BITS)
    return pmod(block_id, lit(_RANGES)).cast("int")


def _with_partition_columns(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with all partition columns added, and the names of those columns."""
    if by and "turbine_id" in rows.columns:
        return rows.withColumn(_RANGE_COLUMN, _turbine_range()), [*by, _RANGE_COLUMN]
    return rows, list(by)


def _folder(partition_columns: Sequence[str]) -> Column:
    segments = (
        concat(lit(f"{name}="), col(name).cast("string")) for name in partition_columns
    )
    return concat_ws("/", *segments)


def _parse_partition_spec(part: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in part.split("/"))


def _partition_clause(part: str) -> str:
    assignments = (
        f"{quote_identifier(name)} = '{value}'"
        for name, value in _parse_partition_spec(part).items()
    )
    return f"PARTITION ({', '.join(assignments)})"
