"""Read CSV files from a landing directory, matching columns by header name.

Spark's CSV reader matches columns by position, so it would silently swap the readings of a file
whose columns are reordered. Files are therefore read as lines, which keeps large files splittable,
and each line is joined to the column layout inferred from its file's header.
"""

import math
import os
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    count,
    exists,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    url_decode,
    validate_utf8,
    when,
)

from gustline.functions.csv_text import header_names, split_fields
from gustline.operators.lookup import join_lookup
from gustline.sources import storage
from gustline.sources.listing import list_mounted_files, read_mounted_files
from gustline.sources.scratch import cached
from gustline.sources.storage import escape_glob
from gustline.telemetry import RESCUED_COLUMN, TEXT_FIELDS

FILE_VERSION_KEY = ["source_file", "source_file_modified_at"]


class LandingFolder:
    """A directory tree where loggers write CSV files and may later overwrite them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._prefix = storage.absolute_path(spark, path).rstrip("/") + "/"
        self._address = storage.qualified_path(spark, path).rstrip("/") + "/"

    def read_versions(self, versions: DataFrame) -> DataFrame | None:
        """Read the lines of the files in materialized `versions` rows, or return None if empty.

        Spark's reader collects every file's status on the driver, and loggers send many files.
        Small, uncompressed files in a mounted directory are therefore read directly by tasks. The
        few that `read_mounted_files` skips yield no lines here and must be read with `read_lines`.
        """
        conf = self.spark._jconf
        max_partition_bytes = conf.filesMaxPartitionBytes()
        is_small = (
            lit(self._is_mounted())
            & (col("length") <= min(conf.filesOpenCostInBytes(), max_partition_bytes))
            & lower("source_file").endswith(".csv")
        )
        small_files = versions.filter(is_small)
        line_dfs = []
        file_count, total_bytes = small_files.agg(count("*"), F.sum("length")).first()
        if file_count:
            num_tasks = max(
                math.ceil(total_bytes / max_partition_bytes),
                self.spark.sparkContext.defaultParallelism,
            )
            files = read_mounted_files(
                small_files.select("source_file"),
                self._prefix,
                min(num_tasks, file_count),
            )
            line_columns = _whole_file_lines(col("content").cast("string"))
            line_dfs.append(
                files.toDF(*FILE_VERSION_KEY, "content").select(
                    *FILE_VERSION_KEY, *line_columns
                )
            )
        if paths := [
            path for (path,) in versions.filter(~is_small).select("path").collect()
        ]:
            line_dfs.append(self.read_lines(paths))
        return reduce(DataFrame.union, line_dfs) if line_dfs else None

    def read_lines(self, paths: Sequence[str]) -> DataFrame:
        """Read the lines of the files at `paths`, taken from the `path` column of `versions`."""
        return self._lines(self.spark.read.text([escape_glob(path) for path in paths]))

    def read_plain_lines(self, path: str) -> DataFrame:
        """Load a whole UTF-8 file whose name breaks Spark's text reader, and return its lines.

        The text reader infers compression from a name such as `a.csv.gz`. A colon in a name
        breaks Hadoop's glob matching and its local checksum file lookup.
        """
        literal_path_options = {
            "__globPaths__": "false",
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
        file_df = self.spark.read.load(path, "binaryFile", **literal_path_options)
        text = validate_utf8(col("content").cast("string"))
        return file_df.select(*self._version(), *_whole_file_lines(text))

    def versions(self) -> DataFrame:
        """List the current version and `length` of every non-empty file without reading it.

        The listing of a mounted directory stays on the executors. Other storage is only accessible
        through Spark's readers, which collect the listing on the driver.
        """
        if self._is_mounted():
            files = list_mounted_files(self.spark, self._prefix).toDF(
                *FILE_VERSION_KEY, "length"
            )
            return files.withColumn("path", concat(lit(self._address), "source_file"))
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(escape_glob(self.path)).select(
            *self._version(), "length", "path"
        )

    def _is_mounted(self) -> bool:
        return self._address.startswith("file:") and os.path.isdir(self._prefix)

    def _lines(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            *self._version(),
            (col("_metadata.file_block_start") == 0).alias("in_first_block"),
            col("value").alias("line"),
        )

    def _version(self) -> list[Column]:
        """Return columns for a file's decoded relative path and its modification time."""
        encoded_path = regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
        decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return [
            substr(decoded_path, lit(len(self._prefix) + 1)).alias("source_file"),
            col("_metadata.file_modification_time").alias("source_file_modified_at"),
        ]


def numbered(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Add a `line_id` that increases in read order, cached to stay stable within a `with` block.

    Each action would otherwise recompute the file splits based on the number of live executors.
    """
    return cached(lines.withColumn("line_id", monotonically_increasing_id()))


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the header line id and column layout of each file version in `numbered` lines.

    `positions` holds the index of each known field, or -1. `spare_names` holds, for each header
    column, its key in the rescued data, or null if it is a known field.
    """
    headers = (
        lines.filter("in_first_block")
        .groupBy(*FILE_VERSION_KEY)
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line", "line_id").alias("header"),
        )
        .withColumn("names", header_names(col("header")))
    )

    def get_rescued_name(name: Column, index: Column) -> Column:
        is_ambiguous = (array_position("names", name) != index + 1) | name.rlike(
            r"\A(_c\d+)?\z"
        )
        return when(is_ambiguous, _positional_name(index)).when(
            ~name.isin(*TEXT_FIELDS), name
        )

    return headers.select(
        *FILE_VERSION_KEY,
        "header_id",
        array(*(array_position("names", name) - 1 for name in TEXT_FIELDS)).alias(
            "positions"
        ),
        transform("names", get_rescued_name).alias("spare_names"),
    ).withColumn("has_spare_names", exists("spare_names", isnotnull))


def parse_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each non-empty data line of the file versions in `layouts` into string columns.

    Empty and missing fields are null. Non-empty fields under an unknown name or beyond the header
    are kept in `_rescued_data`, as a JSON object. `layouts` must be inferred from the same `lines`.
    """
    split_lines = (
        join_lookup(lines, layouts, FILE_VERSION_KEY)
        .filter((col("line_id") != col("header_id")) & (col("line") != ""))
        .withColumn("fields", split_fields(col("line")))
    )
    known_columns = [
        nullif(get("fields", col("positions")[index].cast("int")), lit("")).alias(name)
        for index, name in enumerate(TEXT_FIELDS)
    ]
    return split_lines.select(
        *known_columns, _rescued_fields().alias(RESCUED_COLUMN), *FILE_VERSION_KEY
    )


def _whole_file_lines(text: Column) -> list[Column]:
    lines = split(regexp_replace(text, r"\A\uFEFF", ""), r"\r\n?|\n")
    return [lit(True).alias("in_first_block"), explode(lines).alias("line")]


def _rescued_fields() -> Column:
    header_width = size("spare_names")

    def to_map_entry(value: Column, index: Column) -> Column:
        name = when(index < header_width, get("spare_names", index)).otherwise(
            _positional_name(index)
        )
        return when(name.isNotNull() & (value != ""), struct(name, value))

    rescued_json = to_json(
        map_from_entries(array_compact(transform("fields", to_map_entry)))
    )
    may_have_extra_fields = col("has_spare_names") | (size("fields") > header_width)
    return when(may_have_extra_fields, nullif(rescued_json, lit("{}")))


def _positional_name(index: Column) -> Column:
    return concat(lit("_c"), index.cast("string"))
